"""The Merkle manifest against a tree that is built in one place."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from flatload.llm import manifest


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def levels(nodes: list[str]) -> list[list[str]]:
    out = [nodes]
    while len(out[-1]) > 1:
        out.append([digest("".join(out[-1][i : i + 16])) for i in range(0, len(out[-1]), 16)])
    return out


def siblings(tree: list[list[str]], i: int) -> str:
    out = ""
    for level in tree[:-1]:
        start = i // 16 * 16
        out += "".join(level[start:i] + level[i + 1 : start + 16])
        i //= 16
    return out


def test_swapped_roots_equal_one_tree(spark):
    sizes = [1, 2, 16, 17, 33, 256, 257, 300]
    nodes = [(size, i, size, digest(f"{size} {i}")) for size in sizes for i in range(size)]
    out = manifest.swap_roots(spark.createDataFrame(nodes, "tree long, place long, total long, digest string")).collect()
    assert len(out) == len(nodes)
    trees = {size: levels([d for t, _, _, d in nodes if t == size]) for size in sizes}
    for row in out:
        assert row.digest == trees[row.tree][-1][0]
        assert "".join(s.left + s.right for s in row.steps) == siblings(trees[row.tree], row.place)


@pytest.mark.parametrize("block_levels", [3, 1])
def test_rows_are_proved_and_changed_rows_found(spark, block_levels):
    sources = [None, "", "a", *(f"s{i}" for i in range(20))]
    rows = [(i, sources[min(22, i % 40)], digest(str(i)), digest(str(i if i % 3 else -i))) for i in range(600)]
    rows += [(None, "a", digest("n"), digest("n")), (5, sources[5], digest("again"), digest("again"))]
    out = manifest.prove_rows(spark.createDataFrame(rows, "doc_id long, source string, leaf string, presented string").repartition(7), block_levels).collect()
    rows.sort(key=lambda r: (r[1] is not None, r[1] or "", r[0] is not None, r[0] or 0, r[2]))
    trees = {s: levels([r[2] for r in rows if r[1] == s]) for s in dict.fromkeys(r[1] for r in rows)}
    top = levels([t[-1][0] for t in trees.values()])
    expected = set()
    for n, (source, tree) in enumerate(trees.items()):
        for i, (doc_id, _, leaf, presented) in enumerate(r for r in rows if r[1] == source):
            expected.add((doc_id, leaf, tree[-1][0], top[-1][0], digest(siblings(tree, i) + siblings(top, n)), leaf == presented))
    assert {(r.doc_id, r.leaf, r.subroot, r.root, r.proof_sha256, r.verified) for r in out} == expected and len(out) == len(rows)


def test_leaf_frames_values_and_an_empty_table_has_no_rows(spark):
    row = spark.createDataFrame([(12, None, "é|")], "a long, b string, c string")
    assert row.select(manifest.leaf([F.col(c) for c in "abc"])).first()[0] == digest("2:12-3:é|")
    empty = spark.createDataFrame([], "doc_id long, source string, leaf string, presented string")
    assert manifest.prove_rows(empty).count() == 0

"""Removal of repeated lines against counting every line."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from flatload.llm import lines

LOWER = {c: c + 32 for c in range(65, 91)}


@pytest.mark.parametrize("most_bits, keep_first, shortest", [(1 << 30, False, 1), (1 << 16, True, 3)])
def test_lines_equal_counting_all(spark, monkeypatch, most_bits, keep_first, shortest):
    monkeypatch.setattr(lines, "MOST_BITS", most_bits)
    rng = random.Random(0)
    pool = ["Same Line", " same line\t", "É", "é", "ab", "", " ", "x" * 5000, *(f"line {i}" for i in range(200))]
    texts = ["\n".join(rng.choices(pool, [1 / (i + 1) for i in range(208)], k=rng.randint(1, 12))) for _ in range(150)] + [None, "", "\n\n"]
    key = lambda line: line.strip(" \t\n\v\f\r").translate(LOWER)
    held = Counter(k for t in texts for k in {key(line) for line in (t or "").split("\n")})
    expected, seen = {}, set()
    for i, text in enumerate(texts):
        kept = []
        for line in (text or "").split("\n"):
            repeated = len(key(line)) >= shortest and held[key(line)] >= 5
            if not repeated or keep_first and key(line) not in seen:
                kept.append(line)
            if repeated:
                seen.add(key(line))
        expected[i] = ((text or "").count("\n") + 1, "\n".join(kept))
    rows = spark.createDataFrame([(i, t, "extra") for i, t in enumerate(texts)], "doc_id long, text string, key string").repartition(5)
    out = lines.drop_repeated_lines(rows, 5, shortest, keep_first).collect()
    assert {r.doc_id: (r.n_lines, r.kept) for r in out} == expected
    assert all(r.n_dropped == r.n_lines - (r.kept.count("\n") + 1) for r in out if r.kept)


def test_null_and_repeated_ids_and_no_rows(spark):
    rows = [(None, "a\nb"), (None, "a"), (2**60 + 1, "A"), (2**60 + 1, "c")]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    out = lines.drop_repeated_lines(table, 3).collect()
    assert sorted((str(r.doc_id), r.n_dropped, r.kept) for r in out) == [(str(2**60 + 1), 0, "c"), (str(2**60 + 1), 1, ""), ("None", 1, ""), ("None", 1, "b")]
    assert lines.drop_repeated_lines(table.limit(0)).count() == 0

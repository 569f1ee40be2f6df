"""A Merkle tree over a dataset, by butterfly exchange.

Every row is a leaf. Leaves are numbered within their source and cut into aligned blocks,
each of which hashes its own subtree. Then groups of ``FANOUT`` blocks swap their roots,
round by round: in each round a block meets those that differ from it in one digit of their
number, and all of them hash the same parent. So every block ends with the root and with the
siblings on its way there, and nothing has to be handed down again. The roots of the sources
are joined in the same way.
"""

from __future__ import annotations

import hashlib

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flatload.llm.folds import fold
from flatload.llm.tables import read_table, written

#: Consecutive nodes that have one parent, and levels of the tree within a block.
FANOUT, BLOCK_LEVELS = 16, 3

#: The columns that a leaf covers, in this order.
COVERED = ("doc_id", "source", "lang", "n_chars", "text")

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def leaf(values: list[Column]) -> Column:
    """The digest of a row: every value with its length in bytes, ``-`` for a null."""
    framed = []
    for value in values:
        text = value.cast("string")
        framed.append(F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")))
    return F.sha2(F.concat(*framed), 256)


def number_rows(rows: DataFrame, group: str, *order: str) -> DataFrame:
    """Adds ``place``, each row's number from 0 within its ``group``, and the group's size as ``total``.

    Rows are sorted across all tasks and counted per task and group, so that a group of any
    size is numbered without meeting in one task. Nulls are a group and come first.
    """
    ordered = rows.repartitionByRange(group, *order).sortWithinPartitions(group, *order)
    ordered = written(ordered.select("*", F.spark_partition_id().alias("task"), F.monotonically_increasing_id().alias("row")), "ordered-rows")
    runs = ordered.groupBy("task", group).agg(F.min("row").alias("first_row"), F.count("*").alias("rows"))
    everything = Window.partitionBy(group)
    before = everything.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.select(
        F.col("task").alias("of_task"), F.col(group).alias("of_group"),
        (F.coalesce(F.sum("rows").over(before), F.lit(0)) - F.col("first_row")).alias("shift"), F.sum("rows").over(everything).alias("total"))
    numbered = ordered.join(runs, (F.col("task") == F.col("of_task")) & F.col(group).eqNullSafe(F.col("of_group")))
    return numbered.select(*rows.columns, (F.col("row") + F.col("shift")).alias("place"), "total")


def _parent(digests: list[str]) -> str:
    return hashlib.sha256("".join(digests).encode()).hexdigest()


def _subtree(block: pd.DataFrame, most: int) -> list[list[str]]:
    """The nodes of a sorted block, leaves first: ``most`` levels above them, or up to the root of a smaller tree."""
    out, total = [block["leaf"].tolist()], block["total"].iloc[0]
    for level in range(most):
        if FANOUT**level < total:
            out.append([_parent(out[-1][i : i + FANOUT]) for i in range(0, len(out[-1]), FANOUT)])
    return out


def swap_roots(nodes: DataFrame) -> DataFrame:
    """Joins nodes to one root per ``tree``, by butterfly exchange.

    ``nodes`` has ``tree``, ``place``, ``total`` and ``digest``. ``digest`` becomes the
    root, and ``steps`` lists, from the bottom, what stands left and right of the node's
    ancestor in its parent. Each round is one shuffle in which at most ``FANOUT`` rows meet.
    """
    nodes = nodes.withColumn("steps", F.expr("cast(array() as array<struct<left: string, right: string>>)"))
    largest, span = nodes.agg(F.max("total")).first()[0] or 0, 1
    while span < largest:
        digit = F.floor(F.col("place") / span) % FANOUT
        lane = F.col("place") % span
        # A subtree that is not full answers for the lanes that it lacks as well.
        width = F.least(F.lit(span), F.col("total") - F.col("place") + lane)
        lanes = F.when(digit == 0, F.array(lane)).otherwise(F.sequence(lane, F.lit(span - 1).cast("long"), width))
        met = nodes.select("*", digit.alias("digit"), lane.alias("own_lane"), F.explode(lanes).alias("lane"))
        group = Window.partitionBy("tree", F.floor(F.col("place") / (span * FANOUT)), "lane")
        met = met.withColumn("near", F.array_sort(F.collect_list(F.struct("digit", "digest")).over(group))).where("lane = own_lane")
        side = lambda test: F.array_join(F.transform(F.filter("near", test), lambda n: n["digest"]), "")
        left, right = side(lambda n: n["digit"] < F.col("digit")), side(lambda n: n["digit"] > F.col("digit"))
        met = met.withColumn("step", F.struct(left.alias("left"), right.alias("right")))
        grows = F.col("total") > span
        parent = F.sha2(F.concat("step.left", "digest", "step.right"), 256)
        nodes = met.select(
            "tree", "place", "total", F.when(grows, parent).otherwise(F.col("digest")).alias("digest"),
            F.when(grows, F.concat("steps", F.array("step"))).otherwise(F.col("steps")).alias("steps"))
        span *= FANOUT
    return nodes


def _fold(block: pd.DataFrame, most: int) -> pd.DataFrame:
    """Proofs of a block's leaves, and the root that each presented leaf leads to."""
    block = block.sort_values("place")
    nodes = _subtree(block, most)
    above = [(s["left"], s["right"]) for s in block["steps"].iloc[0]]
    upper = "".join(left + right for left, right in above)
    out = []
    for i, digest in enumerate(block["presented"]):
        proof = []
        for level in nodes[:-1]:
            start = i // FANOUT * FANOUT
            left, right = "".join(level[start:i]), "".join(level[i + 1 : start + FANOUT])
            proof += left, right
            digest, i = _parent([left, digest, right]), i // FANOUT
        for left, right in above:
            digest = _parent([left, digest, right])
        out.append((_parent([*proof, upper]), digest))
    return block[["doc_id", "leaf", "subroot", "root"]].assign(proof_sha256=[p for p, _ in out], folded_root=[d for _, d in out])


def prove_rows(rows: DataFrame, block_levels: int = BLOCK_LEVELS) -> DataFrame:
    """The tree over ``doc_id``, ``source``, ``leaf`` and ``presented``, proved row by row.

    ``leaf`` is a row's digest when the tree is built, ``presented`` the digest that is
    checked against it. Returns ``doc_id``, ``leaf``, ``subroot``, ``root``,
    ``proof_sha256`` (of all siblings from the leaf up), ``folded_root`` and ``verified``.
    Leaves go by ``doc_id`` within their source and sources by name, null first; rows that
    share an id go by their digest. A task hashes blocks of ``FANOUT ** block_levels`` leaves.
    An empty table gives no rows.
    """
    size = FANOUT**block_levels
    # Ids travel as text, which keeps long ones exact beside nulls.
    numbered = number_rows(rows.select("source", F.col("doc_id").cast("long").alias("doc_id"), "leaf", "presented"), "source", "doc_id", "leaf")
    numbered = numbered.select(
        "source", F.col("doc_id").cast("string").alias("doc_id"), "leaf", "presented", "place", "total", F.floor(F.col("place") / size).alias("block"))
    leaves = written(numbered, "leaves")
    roots = leaves.select("source", "block", "place", "total", "leaf").groupBy("source", "block").applyInPandas(
        lambda block: block[["source", "block", "total"]][:1].assign(digest=_subtree(block.sort_values("place"), block_levels)[-1][0]),
        "source string, block long, total long, digest string")
    blocks = swap_roots(roots.select(
        F.struct("source").alias("tree"), F.col("block").alias("place"), F.ceil(F.col("total") / size).alias("total"), "digest"))
    blocks = written(blocks.select("tree.source", F.col("place").alias("block"), F.col("digest").alias("subroot"), "steps"), "blocks")

    sources = number_rows(blocks.where("block = 0").select(F.lit(0).alias("tree"), "source", F.col("subroot").alias("digest")), "tree", "source")
    joined = swap_roots(sources.select("tree", "place", "total", "digest"))
    top = sources.select("source", "place").join(joined.select("place", F.col("digest").alias("root"), F.col("steps").alias("top_steps")), "place")
    top = top.select(F.col("source").alias("top_source"), "root", "top_steps")
    known = blocks.join(top, F.col("source").eqNullSafe(F.col("top_source"))).select(
        F.col("source").alias("in_source"), F.col("block").alias("in_block"), "subroot", "root", F.concat("steps", "top_steps").alias("steps"))
    together = leaves.join(known, (F.col("block") == F.col("in_block")) & F.col("source").eqNullSafe(F.col("in_source")))
    folded = together.select("source", "block", "doc_id", "leaf", "presented", "place", "total", "subroot", "root", "steps").groupBy("source", "block").applyInPandas(
        lambda block: _fold(block, block_levels), "doc_id string, leaf string, subroot string, root string, proof_sha256 string, folded_root string")
    return folded.select(F.col("doc_id").cast("long").alias("doc_id"), "leaf", "subroot", "root", "proof_sha256", "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))


def verified_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The manifest of all documents, checked against copies of which one fold in five has its text in lower case."""
    documents = read_table(spark, base_dir, "documents", *COVERED)
    original = {c: F.col(c) for c in COVERED}
    changed = original | {"text": F.translate("text", UPPER, LOWER)}
    presented = F.when(fold(F.col("doc_id"), 5) == 0, leaf(list(changed.values()))).otherwise(F.col("leaf"))
    rows = documents.withColumn("leaf", leaf(list(original.values()))).withColumn("presented", presented)
    return prove_rows(rows.select("doc_id", "source", "leaf", "presented"))

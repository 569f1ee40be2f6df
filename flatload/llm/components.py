"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flatload.llm.tables import written


def _toward_smallest(edges: DataFrame, larger_only: bool) -> DataFrame:
    """Link the neighbours of every node to the smallest of them and the node.

    With ``larger_only`` a node passes on its larger neighbours, seen over both
    directions; without, its smaller ones and itself.
    """
    if larger_only:
        near = edges.select(F.col("a").alias("node"), F.col("b").alias("near")).union(edges.select("b", "a"))
    else:
        near = edges.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("near"))
    smallest = near.groupBy(F.col("node").alias("of")).agg(F.min("near").alias("least"))
    smallest = smallest.select("of", F.least("of", "least").alias("least"))
    joined = near.join(smallest, F.col("node") == F.col("of"))
    if larger_only:
        linked = joined.where("near > node").select(F.col("near").alias("a"), F.col("least").alias("b"))
    else:
        linked = joined.select(F.col("near").alias("a"), F.col("least").alias("b")).union(smallest.select("of", "least"))
    return linked.where("a <> b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node reachable from every node that has an edge.

    ``edges`` has two integer columns, ``a`` and ``b``; direction, repeats and
    loops don't matter, and rows with nulls are ignored. Returns ``node`` and
    ``component``. Alternating star steps shrink every component to a star around
    its smallest node; a well-connected node's work is a sum and a join on its
    key, both of which Spark splits.
    """
    stars = written(edges.where("a <> b").select(F.col("a").cast("long").alias("a"), F.col("b").cast("long").alias("b")).distinct(), "edges")
    mark = None
    while True:
        now = stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now[0] == 0 or now == mark:
            return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).union(stars.select("b", "b").distinct())
        mark = now
        stars = written(_toward_smallest(_toward_smallest(stars, True), False), "stars")

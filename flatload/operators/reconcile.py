"""Reconciling what was loaded with its source.

Row comparisons are full outer joins on a key that is unique on each side,
with NULL-safe equality per column. ``compare_buckets`` tells beforehand which
parts of two tables can differ at all, so that only these are joined. Multiset comparisons of whole tables tag
each side, combine them and group by the whole row, so repeated rows are
accounted for without any join or pairing inside a group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def compare_rows(source: DataFrame, target: DataFrame, key: Sequence[str], columns: Sequence[str],
                 with_columns: bool = True) -> DataFrame:
    """Keys that are not identical on both sides.

    ``state`` is 'missing_in_target', 'missing_in_source' or 'changed' (some
    column differs; NULL equals NULL). With ``with_columns`` a
    ``changed_columns`` list names the differing columns in ``columns`` order
    (empty unless changed).
    """
    key = list(key)
    s = source.select(*key, F.struct(*columns).alias("_s"), F.lit(True).alias("_in_s"))
    t = target.select(*key, F.struct(*columns).alias("_t"), F.lit(True).alias("_in_t"))
    j = s.join(t, key, "full_outer")
    diffs = F.filter(
        F.array(*[
            F.when(~F.col("_s").getField(c).eqNullSafe(F.col("_t").getField(c)), F.lit(c))
            for c in columns
        ]),
        lambda x: x.isNotNull(),
    )
    state = (
        F.when(F.col("_in_t").isNull(), "missing_in_target")
        .when(F.col("_in_s").isNull(), "missing_in_source")
        .when(F.size(diffs) > 0, "changed")
    )
    out = j.select(*key, state.alias("state"),
                   F.when(state == "changed", diffs).otherwise(F.array().cast("array<string>")).alias("changed_columns"))
    out = out.where(F.col("state").isNotNull())
    return out if with_columns else out.drop("changed_columns")


#: Parts that tables are compared in. One row for each is all that a comparison keeps.
BUCKETS = 1 << 14


def compare_buckets(source: DataFrame, target: DataFrame, key: Sequence[str], by: Sequence[str] = (),
                    buckets: int = BUCKETS) -> DataFrame:
    """``bucket``, ``source_count``, ``target_count`` and ``same`` for each part of two tables.

    A row's bucket follows from its ``key``. A bucket is the ``same`` when both sides hold the
    same rows in any order, NULL equalling NULL, which sums of row hashes show. Every task
    sums its own rows first, so no rows are shuffled. ``by`` keeps several tables apart.
    """
    columns = [c for c in source.columns if c not in by]
    # The hash skips NULLs, so each value comes with a mark that tells whether it is one.
    marked = F.xxhash64(*[part for c in columns for part in (F.col(c), F.col(c).isNull())])
    bucket = F.pmod(F.xxhash64(*key), F.lit(buckets)).cast("int").alias("bucket")
    side = lambda rows, sign: rows.select(*by, bucket, marked.alias("hash"), F.lit(sign).alias("sign"))
    low, high = F.col("hash").bitwiseAND(F.lit(0xFFFFFFFF)), F.shiftright("hash", 32)
    sums = side(source, 1).unionByName(side(target, -1)).groupBy(*by, "bucket").agg(
        F.count_if(F.col("sign") == 1).alias("source_count"), F.count_if(F.col("sign") == -1).alias("target_count"),
        F.sum(low * F.col("sign")).alias("low"), F.sum(high * F.col("sign")).alias("high"))
    same = (F.col("source_count") == F.col("target_count")) & (F.col("low") == 0) & (F.col("high") == 0)
    return sums.select(*by, "bucket", "source_count", "target_count", same.alias("same"))


def in_buckets(rows: DataFrame, found: DataFrame, key: Sequence[str], by: Sequence[str] = (), buckets: int = BUCKETS) -> DataFrame:
    """The rows in the buckets of ``found``, which has one row for a bucket and so is small."""
    bucket = F.pmod(F.xxhash64(*key), F.lit(buckets)).cast("int")
    return rows.withColumn("bucket", bucket).join(F.broadcast(found.select(*by, "bucket")), [*by, "bucket"], "left_semi").drop("bucket")


def count_report(rows: list[tuple[str, DataFrame, DataFrame]]) -> DataFrame:
    """``table_name, source_count, target_count, difference, matched`` per table.

    Each entry is (name, one-row source count, one-row target count). The
    counts are labelled, combined with ``unionByName`` and summed per table,
    so no join is needed.
    """
    parts = []
    for name, src, tgt in rows:
        parts.append(src.select(F.lit(name).alias("table_name"), F.col(src.columns[0]).cast("long").alias("_s"),
                                F.lit(0).cast("long").alias("_t")))
        parts.append(tgt.select(F.lit(name).alias("table_name"), F.lit(0).cast("long").alias("_s"),
                                F.col(tgt.columns[0]).cast("long").alias("_t")))
    out = parts[0]
    for f in parts[1:]:
        out = out.unionByName(f)
    out = out.groupBy("table_name").agg(F.sum("_s").alias("source_count"), F.sum("_t").alias("target_count"))
    diff = F.col("source_count") - F.col("target_count")
    return out.select("table_name", "source_count", "target_count", diff.alias("difference"),
                      (diff == 0).alias("matched"))


def multiset_difference(left: DataFrame, right: DataFrame) -> DataFrame:
    """One row: ``left_rows``, ``right_rows``, ``only_left``, ``only_right``.

    Rows compare whole (NULL equals NULL) and count with multiplicity. Both
    sides are tagged, combined and grouped by the whole row, so each distinct
    row is compared once however often it repeats, with no join.
    """
    cols = left.columns
    tagged = left.select(*cols, F.lit(1).alias("_l"), F.lit(0).alias("_r")).unionByName(
        right.select(*cols, F.lit(0).alias("_l"), F.lit(1).alias("_r"))
    )
    per_row = tagged.groupBy(*cols).agg(F.sum("_l").alias("_l"), F.sum("_r").alias("_r"))
    l_n, r_n = F.col("_l"), F.col("_r")
    totals = per_row.agg(
        F.sum(l_n).cast("long").alias("left_rows"),
        F.sum(r_n).cast("long").alias("right_rows"),
        F.sum(F.greatest(l_n - r_n, F.lit(0))).cast("long").alias("only_left"),
        F.sum(F.greatest(r_n - l_n, F.lit(0))).cast("long").alias("only_right"),
    )
    return totals.select(*[F.coalesce(F.col(c), F.lit(0)).alias(c)
                           for c in ("left_rows", "right_rows", "only_left", "only_right")])

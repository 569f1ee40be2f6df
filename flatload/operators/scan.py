"""Ordered scans over a whole table, computed without a single-task window.

``running_max_before`` gives, for each distinct value of an ordering column,
the maximum of another column over all rows strictly earlier in that order:
the event-time watermark of a feed at each arrival. A window over the whole
table would put every row in one task. Instead, rows are first collapsed per
ordering value, the ordering values are cut into buckets at approximate
quantiles computed once on the driver (so the cut points are literals and
every recomputation assigns the same buckets), each bucket is scanned by its
own window task, and each bucket's maximum is carried forward over the
bucket table, whose size is the bucket count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flatload.operators.quality import ntz_micros


def _order_key(df: DataFrame, column: str) -> Column:
    dtype = df.schema[column].dataType
    if isinstance(dtype, (T.TimestampNTZType, T.TimestampType)):
        return ntz_micros(F.col(column))
    return F.col(column).cast("double")


def _bucket(key: Column, cuts: list[float], lo: int = 0, hi: int | None = None) -> Column:
    """Bucket i holds keys in [cuts[i-1], cuts[i]): a balanced binary search over the cuts.

    A row takes about log2(len(cuts)) comparisons, however many buckets there are.
    """
    hi = len(cuts) + 1 if hi is None else hi
    if hi - lo == 1:
        return F.lit(lo)
    mid = (lo + hi) // 2
    return F.when(key >= F.lit(cuts[mid - 1]), _bucket(key, cuts, mid, hi)).otherwise(_bucket(key, cuts, lo, mid))


def running_max_before(df: DataFrame, order_column: str, value_column: str, out_column: str,
                       buckets: int | None = None, relative_error: float = 0.001) -> DataFrame:
    """``order_column, out_column``: per distinct order value, the max of ``value_column``
    over rows with a strictly smaller order value (NULL when there is none)."""
    spark = df.sparkSession
    n = buckets or int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    relative_error = min(relative_error, 1 / (4 * n))
    per_value = (
        df.where(F.col(order_column).isNotNull())
        .groupBy(order_column).agg(F.max(value_column).alias("_m"))
        .withColumn("_k", _order_key(df, order_column))
    )
    cuts = sorted(set(per_value.approxQuantile("_k", [i / n for i in range(1, n)], relative_error))) if n > 1 else []
    bucketed = per_value.withColumn("_b", _bucket(F.col("_k"), cuts))
    within = Window.partitionBy("_b").orderBy("_k").rowsBetween(Window.unboundedPreceding, -1)
    local = bucketed.withColumn("_local", F.max("_m").over(within))
    # One row per bucket: safe to order in one task and to broadcast.
    across = Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    carry = (
        bucketed.groupBy("_b").agg(F.max("_m").alias("_bm"))
        .select("_b", F.max("_bm").over(across).alias("_carry"))
    )
    return local.join(F.broadcast(carry), "_b").select(
        order_column, F.greatest(F.col("_local"), F.col("_carry")).alias(out_column)
    )

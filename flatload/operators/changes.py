"""Change feeds: reduce to the latest change per key.

A change feed may repeat a delivery, deliver changes out of order and hold
several changes per key. ``latest_per_key`` reduces it with one grouped
aggregation, or two if it also counts changes. They pre-combine map-side, so
a key that changes very often is not gathered into one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flatload.operators.quality import newest_first


def latest_per_key(changes: DataFrame, key: Sequence[str], time_column: str, id_column: str,
                   columns: Sequence[str], count_name: str | None = None) -> DataFrame:
    """Per key, ``columns`` of its latest change: greatest ``time_column``, then greatest id.

    Repeated deliveries of a change (same id) count once. With
    ``count_name`` the result also counts each key's distinct change ids.
    """
    key = list(key)
    payload_cols = [c for c in columns if c not in key]
    rank = F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(newest_first(time_column))],
                    (-F.col(id_column)).alias("_id"))
    best = F.min_by(F.struct(*[F.col(c) for c in payload_cols]), rank).alias("_best")
    if not count_name:
        return changes.groupBy(*key).agg(best).select(*key, *[F.col(f"_best.{c}").alias(c) for c in payload_cols])
    carried = [c for c in dict.fromkeys([*payload_cols, time_column]) if c != id_column]
    once = changes.groupBy(*key, id_column).agg(
        F.any_value(F.struct(*[F.col(c) for c in carried])).alias("_c")
    )
    once = once.select(*key, id_column, "_c.*")
    counted = once.groupBy(*key).agg(best, F.count(F.lit(1)).alias(count_name))
    return counted.select(*key, *[F.col(f"_best.{c}").alias(c) for c in payload_cols], count_name)


def assert_unique_keys(df: DataFrame, key: Sequence[str], what: str = "change table") -> None:
    """Fail when ``df`` holds a NULL key part or a key more than once."""
    null_key = F.lit(False)
    for k in key:
        null_key = null_key | F.col(k).isNull()
    bad = (
        df.groupBy(*key).agg(F.count(F.lit(1)).alias("_n"))
        .where((F.col("_n") > 1) | null_key)
        .limit(1)
        .collect()
    )
    if bad:
        raise ValueError(f"{what} has a NULL or repeated key: {bad[0].asDict()}")

"""Constraint checks and de-duplication, run before a load.

The target database would reject these rows in the middle of a load; here
they are found first, as DataFrames of the offending rows or keys. Every
check is a narrow filter, a grouped aggregation (with map-side partial
aggregation, so a hot key is pre-combined in every task before the shuffle)
or an anti join against the distinct parent keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def missing(col: str | Column, empty_is_null: bool = True) -> Column:
    """True when a value is NULL, or '' when the target stores '' as NULL."""
    c = F.col(col) if isinstance(col, str) else col
    if empty_is_null:
        return c.isNull() | (c.cast("string") == "")
    return c.isNull()


def check_not_null(df: DataFrame, required: Sequence[str], keep: Sequence[str],
                   empty_is_null: bool = True) -> DataFrame:
    """One row per (row, required column) whose value is missing.

    Result: the ``keep`` columns of the row and ``column_name``.
    """
    flagged = F.filter(
        F.array(*[F.when(missing(c, empty_is_null), F.lit(c)) for c in required]),
        lambda x: x.isNotNull(),
    )
    return (
        df.select(*keep, flagged.alias("_missing"))
        .where(F.size("_missing") > 0)
        .select(*keep, F.explode("_missing").alias("column_name"))
    )


def check_primary_key(df: DataFrame, key: Sequence[str], count_name: str = "row_count") -> DataFrame:
    """Keys held by more than one row, with their row counts (NULL parts group together)."""
    return df.groupBy(*key).agg(F.count(F.lit(1)).alias(count_name)).where(F.col(count_name) > 1)


def distinct_keys(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """The distinct non-NULL keys of ``df``."""
    cond = F.lit(True)
    for k in key:
        cond = cond & F.col(k).isNotNull()
    return df.where(cond).select(*key).distinct()


def check_foreign_key(child: DataFrame, parent: DataFrame, key: Sequence[str]) -> DataFrame:
    """Child rows whose key has no parent row; rows with a NULL key part are skipped.

    The parent side is reduced to its distinct keys first. Neither side is
    hinted for broadcast: both grow with the data, and adaptive execution
    switches to a broadcast at run time only when the measured size allows.
    """
    cond = F.lit(True)
    for k in key:
        cond = cond & F.col(k).isNotNull()
    return child.where(cond).join(distinct_keys(parent, key), list(key), "left_anti")


def utf8_length(col: str | Column) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.octet_length(c)


def string_columns(df: DataFrame, columns: Sequence[str] | None = None) -> list[str]:
    names = columns or df.columns
    return [n for n in names if isinstance(df.schema[n].dataType, T.StringType)]


def too_long_any(df: DataFrame, max_bytes: int, columns: Sequence[str] | None = None) -> Column:
    """True when any string column of the row exceeds ``max_bytes`` UTF-8 bytes."""
    cond = F.lit(False)
    for n in string_columns(df, columns):
        cond = cond | F.coalesce(utf8_length(n) > max_bytes, F.lit(False))
    return cond


def check_max_length(df: DataFrame, key: Sequence[str], max_bytes: int,
                     columns: Sequence[str] | None = None) -> DataFrame:
    """One row per (row, string column) whose value exceeds ``max_bytes`` UTF-8 bytes.

    Result: the key, ``column_name``, ``byte_length`` and ``char_length``.
    NULL values are never too long; white space counts.
    """
    cols = string_columns(df, columns)
    entries = F.array(
        *[
            F.when(
                utf8_length(n) > max_bytes,
                F.struct(
                    F.lit(n).alias("column_name"),
                    utf8_length(n).cast("int").alias("byte_length"),
                    F.char_length(n).cast("int").alias("char_length"),
                ),
            )
            for n in cols
        ]
    )
    found = F.filter(entries, lambda x: x.isNotNull())
    return (
        df.select(*key, found.alias("_long"))
        .where(F.size("_long") > 0)
        .select(*key, F.inline("_long"))
    )


def ntz_micros(col: str | Column) -> Column:
    """Microseconds since 1970-01-01 of a wall-clock timestamp, without any zone."""
    c = F.col(col) if isinstance(col, str) else col
    day = F.unix_date(F.to_date(c)).cast("long")
    secs = F.hour(c) * 3600 + F.minute(c) * 60
    frac = (F.date_part(F.lit("SECOND"), c) * 1_000_000).cast("long")
    return day * 86_400_000_000 + secs.cast("long") * 1_000_000 + frac


def newest_first(ts: str | Column) -> list[Column]:
    """Sort-key parts putting the newest timestamp first and NULL last, for ``min``."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return [F.when(c.isNull(), 1).otherwise(0), -ntz_micros(c)]


def keep_one_per_key(df: DataFrame, key: Sequence[str], order: Sequence[Column],
                     columns: Sequence[str] | None = None) -> DataFrame:
    """One row per key: the row whose ``order`` parts are smallest.

    Implemented as ``min_by`` over a struct, a grouped aggregation with
    map-side partial aggregation, so even a key holding a large share of the
    rows is reduced in every task before the shuffle and never lands whole in
    one task. NULL key parts group together. ``order`` must break all ties
    that matter; rows equal in ``order`` are equal candidates.
    """
    columns = list(columns or df.columns)
    payload = F.struct(*[F.col(c) for c in columns if c not in key])
    rank = F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order)])
    best = df.groupBy(*key).agg(F.min_by(payload, rank).alias("_best"))
    return best.select(*[F.col(c) if c in key else F.col(f"_best.{c}") for c in columns])


def drop_exact_copies(df: DataFrame) -> DataFrame:
    """Keep one of each set of identical rows (NULL equals NULL)."""
    return df.dropDuplicates()


def dedup_counts(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """``rows_before``, ``rows_after`` (distinct keys, NULL parts grouped) and ``rows_removed``."""
    per_key = df.groupBy(*key).agg(F.count(F.lit(1)).alias("_n"))
    return per_key.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("rows_before"),
        F.count(F.lit(1)).cast("long").alias("rows_after"),
    ).select(
        "rows_before", "rows_after", (F.col("rows_before") - F.col("rows_after")).alias("rows_removed")
    )


def key_copies(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Keys held by more than one row: ``copies`` (rows) and ``versions`` (distinct rows).

    Two aggregations: first by whole row (collapsing exact copies), then by
    key. Both pre-aggregate map-side, so a hot key stays cheap.
    """
    by_row = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    return (
        by_row.groupBy(*key)
        .agg(F.sum("_n").cast("long").alias("copies"), F.count(F.lit(1)).cast("long").alias("versions"))
        .where(F.col("copies") > 1)
    )

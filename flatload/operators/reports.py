"""Counts, profiles and previews for validating a load.

Counting the tables a nested source forms does not need the tables
themselves: a child's row count is the sum of its list sizes. So every report
over the source here is one scan with one partial-then-final aggregation,
however many tables it covers. Top-k reports use ``orderBy().limit()``, which
Spark plans as a per-partition top-k followed by one small merge.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flatload.spec import NestedSpec


def list_size(column: str | Column) -> Column:
    """Number of elements, NULL ones included; NULL for a NULL list.

    Explicit about NULL, so the result does not depend on the session's
    legacy ``size(NULL) = -1`` setting.
    """
    col = F.col(column) if isinstance(column, str) else column
    return F.when(col.isNotNull(), F.size(col)).cast("int")


def list_sizes(nested: DataFrame, spec: NestedSpec, names: dict[str, str] | None = None) -> DataFrame:
    """Each row's key with the size of each of its lists (NULL for a NULL list)."""
    names = names or {}
    return nested.select(
        *spec.key,
        *[list_size(c.list_column).alias(names.get(c.list_column, f"{c.list_column}_size"))
          for c in spec.children],
    )


def count_rows(df: DataFrame, name: str = "record_count") -> DataFrame:
    """One row: the number of rows of ``df``."""
    return df.agg(F.count(F.lit(1)).alias(name))


def unpivot(aggregated: DataFrame, rows: list[tuple[str, list[Column]]], columns: list[str]) -> DataFrame:
    # One input row with all measures -> one output row per label.
    structs = [
        F.struct(F.lit(label).alias(columns[0]), *[v.alias(n) for v, n in zip(values, columns[1:])])
        for label, values in rows
    ]
    return aggregated.select(F.inline(F.array(*structs)))


def formed_table_counts(nested: DataFrame, spec: NestedSpec) -> DataFrame:
    """Row count of each table the source forms for loading, in one pass.

    The parent has one row per source row; a child has one row per element of
    its list, NULL elements included, and none for a NULL or empty list.
    Result: ``table_name, record_count`` ordered by table name.
    """
    aggs = [F.count(F.lit(1)).alias(spec.parent_table)]
    aggs += [
        F.coalesce(F.sum(F.coalesce(list_size(c.list_column), F.lit(0)).cast("long")), F.lit(0)).alias(c.table)
        for c in spec.children
    ]
    totals = nested.agg(*aggs)
    rows = [(t, [F.col(t).cast("long")]) for t in spec.table_names()]
    return unpivot(totals, rows, ["table_name", "record_count"]).orderBy("table_name")


def table_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """``table_name, record_count`` for each named table, ordered by name.

    Each table is counted by its own aggregation; the one-row results are
    combined with ``unionByName``. An empty table reports 0.
    """
    parts = [
        df.agg(F.count(F.lit(1)).alias("record_count")).select(
            F.lit(name).alias("table_name"), "record_count"
        )
        for name, df in tables.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.orderBy("table_name")


def profile_list_sizes(nested: DataFrame, spec: NestedSpec) -> DataFrame:
    """Per list column: NULL, empty and filled lists, elements, NULL elements, longest list."""
    aggs: list[Column] = []
    for c in spec.children:
        col = F.col(c.list_column)
        size = list_size(col)
        n = c.list_column
        aggs += [
            F.count_if(col.isNull()).alias(f"{n}__null"),
            F.count_if(size == 0).alias(f"{n}__empty"),
            F.count_if(size > 0).alias(f"{n}__filled"),
            F.coalesce(F.sum(size.cast("long")), F.lit(0)).alias(f"{n}__elements"),
            F.coalesce(
                F.sum(list_size(F.filter(col, lambda e: e.isNull())).cast("long")), F.lit(0)
            ).alias(f"{n}__null_elements"),
            F.coalesce(F.max(size), F.lit(0)).alias(f"{n}__max"),
        ]
    totals = nested.agg(*aggs)
    rows = []
    for c in spec.children:
        n = c.list_column
        rows.append((n, [F.col(f"{n}__{m}").cast("long") for m in ("null", "empty", "filled", "elements", "null_elements")]
                     + [F.col(f"{n}__max").cast("int")]))
    return unpivot(
        totals, rows,
        ["list_name", "null_lists", "empty_lists", "filled_lists", "elements", "null_elements", "max_length"],
    )


def latest_rows(df: DataFrame, date_column: str, key: list[str], n: int, nulls_first: bool,
                columns: list[str]) -> DataFrame:
    """The ``n`` newest rows by ``date_column``, ties broken by ``key`` ascending.

    ``nulls_first`` puts undated rows before all dates, as a bare descending
    sort does in some databases; otherwise they come last.
    """
    order = F.col(date_column).desc_nulls_first() if nulls_first else F.col(date_column).desc_nulls_last()
    return df.orderBy(order, *[F.col(k).asc_nulls_first() for k in key]).limit(n).select(*columns)


def preview_rows(df: DataFrame, key: list[str], n: int = 5) -> DataFrame:
    """The ``n`` rows with the smallest key, for a person to inspect."""
    return df.orderBy(*[F.col(k).asc_nulls_first() for k in key]).limit(n)

"""Turn a nested table into flat parent and child tables.

Every operator here is a narrow transformation: a projection, a filter or a
``posexplode`` of one list column. None of them shuffles, so forming all six
tables of a snapshot costs one scan per table and no exchange.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flatload.spec import ChildSpec, NestedSpec


def project_parent(nested: DataFrame, spec: NestedSpec, target_only: bool = False) -> DataFrame:
    """Parent rows: the nested rows without their list columns.

    With ``target_only`` the result holds just the target columns, in target
    order (this also drops source-only scalars such as a search-index column).
    """
    if target_only:
        return nested.select(*spec.target_columns)
    return nested.select(*spec.scalar_source_columns)


def unnest_list(nested: DataFrame, spec: NestedSpec, child: ChildSpec, keep_empty: bool = True) -> DataFrame:
    """One row per list element: the parent key, its 0-based position and its fields.

    Positions follow list order and repeated elements are kept. A NULL element
    keeps its position with NULL fields. With ``keep_empty`` a NULL or empty
    list gives one placeholder row whose position and fields are NULL
    (``posexplode_outer``); without it such a list gives no row, which is what
    a load into a table with a NOT NULL position needs.
    """
    explode = F.posexplode_outer if keep_empty else F.posexplode
    exploded = nested.select(
        *spec.key, explode(child.list_column).alias(spec.position, "_element")
    )
    if child.scalar_name is not None:
        fields = [F.col("_element").alias(child.scalar_name)]
    else:
        fields = [F.col("_element").getField(n).alias(n) for n in child.field_names]
    return exploded.select(
        *spec.key, F.col(spec.position).cast("int").alias(spec.position), *fields
    )


def form_tables(nested: DataFrame, spec: NestedSpec, keep_empty: bool = False) -> dict[str, DataFrame]:
    """The target tables of a nested source, parent first.

    The parent holds the target columns. Children hold one row per element
    (``keep_empty=False``, the loadable form) or also a placeholder row per
    NULL or empty list (``keep_empty=True``, the profiling form).
    """
    tables = {spec.parent_table: project_parent(nested, spec, target_only=True)}
    for child in spec.children:
        tables[child.table] = unnest_list(nested, spec, child, keep_empty=keep_empty)
    return tables


def nest_tables(tables: dict[str, DataFrame], spec: NestedSpec) -> DataFrame:
    """The nested table that ``form_tables`` would form ``tables`` from.

    Elements stand in the order of their positions, whose gaps are closed. An order without
    rows in a child table has a NULL list. Child rows without an order are left out; see
    ``orphans``. Source columns that the target does not keep are missing.
    """
    nested = tables[spec.parent_table].select(*spec.target_columns)
    for child in spec.children:
        element = F.col(child.scalar_name) if child.scalar_name else F.struct(*child.field_names)
        placed = F.array_sort(F.collect_list(F.struct(spec.position, element.alias("element"))))
        lists = tables[child.table].groupBy(*spec.key).agg(F.transform(placed, lambda e: e["element"]).alias(child.list_column))
        nested = nested.join(lists, list(spec.key), "left")
    return nested.select(*(c for c in spec.source_type if c in nested.columns))


def conform_to_target(df: DataFrame, spec: NestedSpec, lenient: bool = True) -> DataFrame:
    """Select, order and type the target columns of the parent.

    Columns the target lacks are dropped. A value that cannot take its target
    type becomes NULL when ``lenient`` (``try_cast``); otherwise the cast fails
    the job, as an ANSI-mode cast does.
    """
    out = []
    for field in spec.target_schema().fields:
        col = F.col(field.name)
        if df.schema[field.name].dataType == field.dataType:
            out.append(col.alias(field.name))
        elif lenient:
            out.append(col.try_cast(field.dataType).alias(field.name))
        else:
            out.append(col.cast(field.dataType).alias(field.name))
    return df.select(*out)


def ntz_literal(value: dt.datetime) -> Column:
    """A wall-clock timestamp literal with no time zone, independent of the session zone."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def date_range_predicate(
    column: str | Column, start: dt.date | None, end: dt.date | None
) -> Column:
    """True when ``column`` falls on a day from ``start`` to ``end``, both included.

    Either bound may be open. The comparison is a plain range on the column,
    so a Parquet or connector scan can push it down; NULL dates never match.
    """
    col = F.col(column) if isinstance(column, str) else column
    cond = col.isNotNull()
    if start is not None:
        cond = cond & (col >= ntz_literal(dt.datetime.combine(start, dt.time())))
    if end is not None:
        cond = cond & (col < ntz_literal(dt.datetime.combine(end + dt.timedelta(days=1), dt.time())))
    return cond


def filter_date_range(
    df: DataFrame, column: str, start: dt.date | None, end: dt.date | None
) -> DataFrame:
    """Keep rows whose ``column`` lies in the posting-date range, both days included."""
    return df.where(date_range_predicate(column, start, end))

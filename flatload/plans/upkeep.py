"""Keeping loaded tables in line with their source: compare, repair, upsert, catch up.

The tables of a load are compared together: their rows are stacked into one wide
frame. Sums of row hashes show which parts differ, and one join over these finds every
difference in all tables. Changes are made per order: all rows of an order go and its new
rows come, so a list that has become shorter leaves no old rows behind. Only the folders
of changed orders are written, and readers get all tables of a new version at once.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flatload.operators.changes import assert_unique_keys, latest_per_key
from flatload.operators.normalize import form_tables, project_parent, unnest_list
from flatload.operators.reconcile import compare_buckets, in_buckets
from flatload.operators.reports import table_counts
from flatload.plans import staging
from flatload.plans.ingest import ingest_exact
from flatload.plans.load import read_once, snapshot
from flatload.session import run_folder
from flatload.sinks.keyed import Draft, KeyedTables
from flatload.spec import NestedSpec

DIFFERENCES_TABLE = "_differences"

#: Stands for the position of parent rows, which have none, while rows are paired.
PARENT_POSITION = -1


def stack(tables: dict[str, DataFrame]) -> DataFrame:
    """The rows of all tables with their ``table_name``; columns that a table lacks are NULL."""
    named = [df.select(F.lit(name).alias("table_name"), "*") for name, df in tables.items()]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), named)


def comparable(tables: dict[str, DataFrame], spec: NestedSpec) -> DataFrame:
    """The rows of all tables in one shape: ``table_name``, key, position and the other columns by name.

    Empty text becomes NULL, as the target stores it; parent rows get a position of their own.
    """
    rows = stack(tables)
    key = ["table_name", *spec.key]
    position = F.coalesce(spec.position, F.lit(PARENT_POSITION)) if spec.position in rows.columns else F.lit(PARENT_POSITION)
    values = [
        (F.nullif(F.col(c), F.lit("")) if kind == "string" else F.col(c)).alias(c)
        for c, kind in sorted(rows.dtypes) if c not in (*key, spec.position)
    ]
    return rows.select(*key, position.alias(spec.position), *values)


def compared(source: dict[str, DataFrame], target: dict[str, DataFrame], spec: NestedSpec) -> DataFrame:
    """The buckets of all tables with their counts and whether they are the same; computed once."""
    buckets = compare_buckets(comparable(source, spec), comparable(target, spec), spec.key, ["table_name"])
    spark = buckets.sparkSession
    return snapshot(spark, buckets, f"{run_folder(spark, 'buckets')}/compared")


def differences(source: dict[str, DataFrame], target: dict[str, DataFrame], spec: NestedSpec,
                buckets: DataFrame | None = None) -> DataFrame:
    """Rows that are not the same on both sides, in any of the tables.

    Gives ``table_name``, the key, the position (NULL for the parent) and ``state``:
    'missing_in_target', 'missing_in_source' or 'changed'. Empty text equals NULL. Only rows
    in buckets that differ (see ``compared``) are joined; when none does, no row is.
    """
    buckets = compared(source, target, spec) if buckets is None else buckets
    key = ["table_name", *spec.child_key()]
    differing = buckets.where("not same")
    if differing.isEmpty():
        return comparable(source, spec).select(*key, F.lit("").alias("state")).limit(0)

    def side(tables: dict[str, DataFrame], name: str) -> DataFrame:
        rows = in_buckets(comparable(tables, spec), differing, spec.key, ["table_name"])
        return rows.select(*key, F.struct(*[c for c in rows.columns if c not in key]).alias(name))

    state = (
        F.when(F.col("_target").isNull(), "missing_in_target")
        .when(F.col("_source").isNull(), "missing_in_source")
        .when(F.col("_source") != F.col("_target"), "changed")
    )
    paired = side(source, "_source").join(side(target, "_target"), key, "full_outer")
    position = F.nullif(F.col(spec.position), F.lit(PARENT_POSITION)).alias(spec.position)
    return paired.select("table_name", *spec.key, position, state.alias("state")).where("state is not null")


def reconcile_rows(nested: DataFrame, loaded: dict[str, DataFrame], spec: NestedSpec, report_to) -> DataFrame:
    """Compare all loaded tables with the source row by row; one report row per table.

    The differing keys are written to ``report_to`` as ``_differences``. The report has
    ``table_name``, ``source_count``, ``target_count``, ``missing_count`` (keys only in the
    source), ``unexpected_count`` (only in the target), ``changed_count`` and ``matched``.
    """
    source = form_tables(read_once(nested), spec, keep_empty=False)
    buckets = compared(source, loaded, spec)
    report_to.replace(DIFFERENCES_TABLE, differences(source, loaded, spec, buckets))
    states = {"missing_count": "missing_in_target", "unexpected_count": "missing_in_source", "changed_count": "changed"}
    found = report_to.read(DIFFERENCES_TABLE).groupBy("table_name").agg(
        *(F.count_if(F.col("state") == state).alias(name) for name, state in states.items()))
    counts = buckets.groupBy("table_name").agg(*(F.sum(c).alias(c) for c in ("source_count", "target_count")))
    names = nested.sparkSession.createDataFrame([(name,) for name in spec.table_names()], "table_name string")
    none = F.lit(0).cast("long")
    return names.join(counts, "table_name", "left").join(found, "table_name", "left").select(
        "table_name", *(F.coalesce(c, none).alias(c) for c in ("source_count", "target_count", *states)),
        F.col("changed_count").isNull().alias("matched"),
    ).orderBy("table_name")


def assert_all_matched(report: DataFrame) -> None:
    """Fail, naming the tables, when a report holds any that is not matched."""
    bad = [r["table_name"] for r in report.where("not matched").select("table_name").collect()]
    if bad:
        raise RuntimeError(f"loaded tables differ from their source: {', '.join(bad)}")


def orders_to_repair(source: dict[str, DataFrame], loaded: dict[str, DataFrame], spec: NestedSpec) -> DataFrame:
    """Orders that differ in any table: the key, ``action`` and ``changed_tables``.

    ``action`` is 'delete' for an order that the source lacks, 'insert' for one that only
    the source has, else 'update'.
    """
    key = list(spec.key)
    tables = F.array_sort(F.collect_set("table_name")).alias("changed_tables")
    differing = differences(source, loaded, spec).groupBy(*key).agg(tables)
    held = lambda side, name: side[spec.parent_table].select(*key, F.lit(True).alias(name))
    marked = differing.join(held(source, "_source"), key, "left").join(held(loaded, "_loaded"), key, "left")
    action = F.when(F.col("_source").isNull(), "delete").when(F.col("_loaded").isNull(), "insert").otherwise("update")
    return marked.select(*key, action.alias("action"), "changed_tables")


def repair(nested: DataFrame, store: KeyedTables, spec: NestedSpec) -> DataFrame:
    """Publish a version of the stored tables in which every differing order is as the source has it.

    Only the folders of these orders are written. Returns the repaired orders as
    ``orders_to_repair`` gives them; without any, the version stays.
    """
    spark = nested.sparkSession
    nested = read_once(nested)
    orders = orders_to_repair(form_tables(nested, spec, keep_empty=False), store.tables(), spec)
    orders = snapshot(spark, orders, f"{run_folder(spark, 'repair')}/orders")
    if not orders.isEmpty():
        wanted = nested.join(orders.select(*spec.key), list(spec.key), "left_semi")
        replace_orders(orders, wanted, store, spec)
    return orders


def replace_orders(keys: DataFrame, nested: DataFrame, store: KeyedTables, spec: NestedSpec) -> int:
    """Publish a version in which the orders in ``keys`` have the rows that ``nested`` gives them.

    All tables that the store holds are kept in step. Returns the version's number.
    """
    draft = store.draft()
    rows = {spec.parent_table: lambda: project_parent(nested, spec, target_only=True)}
    rows |= {c.table: partial(unnest_list, nested, spec, c, keep_empty=False) for c in spec.children}
    draft.replace_keys(keys, {name: rows[name]() for name in spec.table_names() if draft.exists(name)})
    return draft.publish()


def apply_changes(latest: DataFrame, store: KeyedTables, spec: NestedSpec) -> int:
    """Upsert changed orders into all stored tables, as one new version.

    ``latest`` has one row per changed order; a NULL or repeated key is an error. Applying
    the same changes again gives the same rows.
    """
    assert_unique_keys(latest, spec.key)
    return replace_orders(latest, latest, store, spec)


def version_report(store: KeyedTables, versions: Sequence[int]) -> DataFrame:
    """``version``, ``table_name``, ``record_count`` (read back) and ``is_current``."""
    current = store.current()
    counts = [
        table_counts(store.tables(v)).select(F.lit(v).alias("version"), "table_name", "record_count", F.lit(v == current).alias("is_current"))
        for v in versions
    ]
    return reduce(DataFrame.unionByName, counts)


def catch_up(feed: DataFrame, store: KeyedTables, spec: NestedSpec, time_column: str = "lastupdateddate") -> DataFrame:
    """Apply the changes that are newer than the stored orders, as a new version.

    The latest change of an order applies if the parent table lacks the order or holds it
    with no update time or an earlier one; so a repeated run changes nothing. The report has
    ``table_name``, ``first_count``, ``removed_count``, ``added_count`` and ``final_count``
    (read back). The run fails if these do not add up.
    """
    spark, key = feed.sparkSession, list(spec.key)
    tables = store.tables()
    latest = latest_per_key(feed, key, "changed_at", "change_id", ["changed_at", *(c for c, _ in spec.source_columns)])
    held = tables[spec.parent_table].select(*key, F.col(time_column).alias("_held"), F.lit(True).alias("_known"))
    newer = latest.join(held, key, "left").where("_known is null or _held is null or _held < changed_at")
    newer = snapshot(spark, newer.drop("_held", "_known"), f"{run_folder(spark, 'catch-up')}/changes")
    apply_changes(newer, store, spec)

    removed = {name: df.join(newer.select(*key), key, "left_semi") for name, df in tables.items()}
    sides = {"first_count": tables, "removed_count": removed, "added_count": form_tables(newer, spec, keep_empty=False), "final_count": store.tables()}
    counts = [table_counts(side).withColumnRenamed("record_count", name) for name, side in sides.items()]
    rows = reduce(lambda a, b: a.join(b, "table_name"), counts).orderBy("table_name").collect()
    bad = [r.asDict() for r in rows if r["final_count"] != r["first_count"] - r["removed_count"] + r["added_count"]]
    if bad:
        raise RuntimeError(f"counts do not add up after the catch-up: {bad}")
    return spark.createDataFrame(rows, "table_name string, first_count long, removed_count long, added_count long, final_count long")


def migrate_with_catch_up(spark: SparkSession, nested: DataFrame, feed: DataFrame, spec: NestedSpec, staging_root: str,
                          store: KeyedTables) -> DataFrame:
    """Stage one copy of the source as files, ingest them as a version of ``store``, then catch up."""
    staging.stage_tables(staging.staged_tables(read_once(nested), spec), staging_root)
    first = Draft(store, {})
    ingest_exact(spark, staging_root, spec, first)
    first.publish()
    return catch_up(feed, store, spec)

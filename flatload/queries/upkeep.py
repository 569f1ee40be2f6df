"""Queries that keep all six loaded tables in line with their source and keep order history."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flatload.operators.normalize import form_tables
from flatload.plans import upkeep
from flatload.queries import read_table
from flatload.queries.changes import KEY, LATEST_CHANGES_CTE, written_changes
from flatload.queries.nested import read_source
from flatload.session import run_folder
from flatload.sinks.keyed import KeyedTables
from flatload.sinks.targets import ParquetTarget
from flatload.spec import TRANSFER_ORDER as SPEC

#: The loaded copy of each target table.
LOADED = {
    "STOCKTRANSFERORDER": "loaded_orders",
    "DELIVERYORDER_LIST": "loaded_delivery_orders",
    "NONSERIALIZEDMATERIAL_LIST": "loaded_bulk_materials",
    "SERIALIZEDMATERIAL_LIST": "loaded_serial_numbers",
    "STOLINEITEM_LIST": "loaded_line_items",
    "TRACKINGNUMBER_LIST": "loaded_tracking_numbers",
}
CHILD_FIELDS = list(dict.fromkeys(f for c in SPEC.children for f in c.field_names))


def loaded_tables(spark: SparkSession, base_dir: str) -> dict[str, DataFrame]:
    return {name: read_table(spark, base_dir, path) for name, path in LOADED.items()}


def stored_tables(spark: SparkSession, base_dir: str, name: str, tables: Sequence[str] = tuple(LOADED)) -> KeyedTables:
    """The loaded tables as the first version of a store in a new run folder."""
    store = KeyedTables(spark, run_folder(spark, name), KEY)
    loaded = loaded_tables(spark, base_dir)
    store.publish({t: loaded[t] for t in tables})
    return store


def all_latest_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """The latest change of every changed order, with all that the target tables need."""
    return written_changes(read_table(spark, base_dir, "order_changes"), [*SPEC.target_columns, *SPEC.list_columns])


def reconcile_all_children(spark: SparkSession, base_dir: str) -> DataFrame:
    """List positions that differ between source and loaded rows in any child table, for orders on both sides."""
    nested, loaded = read_source(spark, base_dir), loaded_tables(spark, base_dir)
    parent = loaded.pop(SPEC.parent_table).select(*KEY)
    source = form_tables(nested.join(parent, KEY, "left_semi"), SPEC, keep_empty=False)
    del source[SPEC.parent_table]
    both = nested.select(*KEY).join(parent, KEY, "left_semi")
    return upkeep.differences(source, {name: df.join(both, KEY, "left_semi") for name, df in loaded.items()}, SPEC)


def formed_children_sql(relation: str) -> str:
    """The rows of all child tables, formed from the lists of ``relation``."""
    parts = []
    for child in SPEC.children:
        item = f"t.{child.list_column}[g.i]"
        fields = ", ".join(f"{item if child.scalar_name else f'{item}.{f}'} AS {f}" for f in child.field_names)
        parts.append(f"""
  SELECT '{child.table}' AS table_name, t.stonumber, t.destinationpoint, CAST(g.i - 1 AS INTEGER) AS sequence_id, {fields}
  FROM {relation} t, LATERAL (SELECT unnest(range(1, len(t.{child.list_column}) + 1)) AS i) g""")
    return " UNION ALL BY NAME ".join(parts)


LOADED_CHILDREN_SQL = " UNION ALL BY NAME ".join(
    f"SELECT '{name}' AS table_name, * FROM {path}" for name, path in LOADED.items() if name != SPEC.parent_table)

DIFFERENCES_CTE = f"""
source_rows AS (
  {formed_children_sql('transfer_orders')}
  UNION ALL BY NAME SELECT '{SPEC.parent_table}' AS table_name, -1 AS sequence_id, {", ".join(SPEC.target_columns)} FROM transfer_orders
), target_rows AS (
  {LOADED_CHILDREN_SQL}
  UNION ALL BY NAME SELECT '{SPEC.parent_table}' AS table_name, -1 AS sequence_id, {", ".join(SPEC.target_columns)} FROM loaded_orders
), differences AS (
  SELECT table_name, stonumber, destinationpoint, sequence_id,
         CASE WHEN t.in_target IS NULL THEN 'missing_in_target' WHEN s.in_source IS NULL THEN 'missing_in_source' ELSE 'changed' END AS state
  FROM (SELECT *, 1 AS in_source FROM source_rows) s FULL OUTER JOIN (SELECT *, 1 AS in_target FROM target_rows) t
    USING (table_name, stonumber, destinationpoint, sequence_id)
  WHERE t.in_target IS NULL OR s.in_source IS NULL
     OR {" OR ".join(f"NULLIF(CAST(s.{c} AS VARCHAR), '') IS DISTINCT FROM NULLIF(CAST(t.{c} AS VARCHAR), '')" for c in [*SPEC.target_columns[2:], *CHILD_FIELDS])}
)"""

RECONCILE_ALL_CHILDREN_SQL = f"""
WITH {DIFFERENCES_CTE}
SELECT d.* FROM differences d
SEMI JOIN transfer_orders USING (stonumber, destinationpoint)
SEMI JOIN loaded_orders USING (stonumber, destinationpoint)
WHERE table_name <> '{SPEC.parent_table}'
"""


def job_reconcile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts of missing, unexpected and changed rows in each loaded table.

    ``python -m flatload reconcile`` runs the same comparison and fails on a difference.
    """
    report_to = ParquetTarget(spark, run_folder(spark, "reconcile"))
    return upkeep.reconcile_rows(read_source(spark, base_dir), loaded_tables(spark, base_dir), SPEC, report_to)


JOB_RECONCILE_SQL = f"""
WITH {DIFFERENCES_CTE},
s AS (SELECT table_name, COUNT(*) AS source_count FROM source_rows GROUP BY ALL),
t AS (SELECT table_name, COUNT(*) AS target_count FROM target_rows GROUP BY ALL),
d AS (SELECT table_name, COUNT(*) FILTER (state = 'missing_in_target') AS missing, COUNT(*) FILTER (state = 'missing_in_source') AS unexpected,
             COUNT(*) FILTER (state = 'changed') AS changed FROM differences GROUP BY ALL)
SELECT n.table_name, COALESCE(source_count, 0) AS source_count, COALESCE(target_count, 0) AS target_count,
       COALESCE(missing, 0) AS missing_count, COALESCE(unexpected, 0) AS unexpected_count, COALESCE(changed, 0) AS changed_count,
       d.table_name IS NULL AS matched
FROM (SELECT unnest({list(LOADED)}) AS table_name) n
LEFT JOIN s USING (table_name) LEFT JOIN t USING (table_name) LEFT JOIN d ON d.table_name = n.table_name
"""


def repair_target_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders whose loaded rows differ from the source, after writing tables in which they no longer do."""
    return upkeep.repair(read_source(spark, base_dir), stored_tables(spark, base_dir, "repaired"), SPEC)


REPAIR_TARGET_TABLES_SQL = f"""
WITH {DIFFERENCES_CTE}
SELECT d.stonumber, d.destinationpoint,
       CASE WHEN ANY_VALUE(s.stonumber) IS NULL THEN 'delete' WHEN ANY_VALUE(l.stonumber) IS NULL THEN 'insert' ELSE 'update' END AS action,
       list_sort(list(DISTINCT table_name)) AS changed_tables
FROM differences d
LEFT JOIN transfer_orders s ON s.stonumber = d.stonumber AND s.destinationpoint = d.destinationpoint
LEFT JOIN loaded_orders l ON l.stonumber = d.stonumber AND l.destinationpoint = d.destinationpoint
GROUP BY d.stonumber, d.destinationpoint
"""


def upsert_child_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """All five loaded child tables with each changed order's rows replaced by its latest lists."""
    store = stored_tables(spark, base_dir, "upsert-children", list(LOADED)[1:])
    upkeep.apply_changes(all_latest_changes(spark, base_dir), store, SPEC)
    return upkeep.stack(store.tables()).select("table_name", *SPEC.child_key(), *UPSERT_FIELDS)


UPSERT_FIELDS = ["deliveryordernumber", "deliveryorderstatus", "materialcode", "quantity", "serialnumber", "lineitemid", "uom", "trackingnumber"]

UPSERT_CHILD_TABLES_SQL = f"""
WITH {LATEST_CHANGES_CTE}, children AS (
  SELECT * FROM ({LOADED_CHILDREN_SQL}) ANTI JOIN latest USING (stonumber, destinationpoint)
  UNION ALL BY NAME {formed_children_sql('latest')}
)
SELECT table_name, stonumber, destinationpoint, sequence_id, {", ".join(UPSERT_FIELDS)} FROM children
"""


def build_order_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every version of each order in the change feed, with the time span in which it held.

    One shuffle by order key serves both the removal of repeated deliveries and the
    numbering, which reads each order's changes as a sorted stream.
    """
    feed = read_table(spark, base_dir, "order_changes").select("change_id", *SPEC.target_columns, "changed_at")
    once = feed.repartition(*KEY).dropDuplicates([*KEY, "change_id"])
    in_order = Window.partitionBy(*KEY).orderBy("changed_at", "change_id")
    following = F.lead(F.struct("changed_at")).over(in_order)
    history = once.withColumn("version", F.row_number().over(in_order)).withColumn("_next", following).select(
        "change_id", *SPEC.target_columns, "version", F.col("changed_at").alias("valid_from"),
        F.col("_next.changed_at").alias("valid_to"), F.col("_next").isNull().alias("is_current"),
    )
    target = ParquetTarget(spark, run_folder(spark, "order-history"))
    target.replace("ORDER_HISTORY", history)
    return target.read("ORDER_HISTORY")


BUILD_ORDER_HISTORY_SQL = f"""
SELECT change_id, {", ".join(SPEC.target_columns)}, CAST(row_number() OVER w AS INTEGER) AS version, changed_at AS valid_from,
       lead(changed_at) OVER w AS valid_to, lead(change_id) OVER w IS NULL AS is_current
FROM (SELECT DISTINCT ON (change_id) * FROM order_changes)
WINDOW w AS (PARTITION BY stonumber, destinationpoint ORDER BY changed_at, change_id)
"""


def migrate_with_catch_up(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load all six tables from one staged copy of the source, then apply newer changes; rows per step."""
    folder = run_folder(spark, "migrate-catch-up")
    return upkeep.migrate_with_catch_up(
        spark, read_source(spark, base_dir), read_table(spark, base_dir, "order_changes"), SPEC,
        f"{folder}/staging", KeyedTables(spark, f"{folder}/target", KEY))


MIGRATE_WITH_CATCH_UP_SQL = f"""
WITH {LATEST_CHANGES_CTE}, applied AS (
  SELECT l.* FROM latest l LEFT JOIN transfer_orders t ON t.stonumber = l.stonumber AND t.destinationpoint = l.destinationpoint
  WHERE t.stonumber IS NULL OR t.lastupdateddate IS NULL OR t.lastupdateddate < l.changed_at
), first_rows AS (
  {formed_children_sql('transfer_orders')} UNION ALL BY NAME SELECT '{SPEC.parent_table}' AS table_name, stonumber, destinationpoint FROM transfer_orders
), added AS (
  {formed_children_sql('applied')} UNION ALL BY NAME SELECT '{SPEC.parent_table}' AS table_name, stonumber, destinationpoint FROM applied
), counts AS (
  SELECT table_name, 1 AS f, 0 AS r, 0 AS a FROM first_rows
  UNION ALL SELECT table_name, 0, 1, 0 FROM first_rows SEMI JOIN applied USING (stonumber, destinationpoint)
  UNION ALL SELECT table_name, 0, 0, 1 FROM added
)
SELECT table_name, SUM(f) AS first_count, SUM(r) AS removed_count, SUM(a) AS added_count, SUM(f) - SUM(r) + SUM(a) AS final_count
FROM counts GROUP BY table_name
"""


def publish_order_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Row counts of all six tables before and after the change feed, which readers see applied at once."""
    store = stored_tables(spark, base_dir, "publish-changes")
    before = store.current()
    after = upkeep.apply_changes(all_latest_changes(spark, base_dir), store, SPEC)
    return upkeep.version_report(store, [before, after])


PUBLISH_ORDER_CHANGES_SQL = f"""
WITH {LATEST_CHANGES_CTE}, loaded AS (
  {LOADED_CHILDREN_SQL} UNION ALL BY NAME SELECT '{SPEC.parent_table}' AS table_name, stonumber, destinationpoint FROM loaded_orders
), rows_of AS (
  SELECT 1 AS version, table_name FROM loaded
  UNION ALL SELECT 2, table_name FROM loaded ANTI JOIN latest USING (stonumber, destinationpoint)
  UNION ALL SELECT 2, table_name FROM ({formed_children_sql('latest')})
  UNION ALL SELECT 2, '{SPEC.parent_table}' FROM latest
)
SELECT CAST(version AS INTEGER) AS version, table_name, COUNT(*) AS record_count, version = 2 AS is_current FROM rows_of GROUP BY version, table_name
"""

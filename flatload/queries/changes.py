"""Queries over the order change feed and the loaded target: upserts and reconciliation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flatload.operators import changes as ch
from flatload.operators import normalize, reconcile
from flatload.operators.reports import list_size
from flatload.plans import upkeep
from flatload.plans.load import snapshot
from flatload.queries import read_table
from flatload.queries.nested import read_source
from flatload.session import run_folder
from flatload.sinks.keyed import KeyedTables
from flatload.spec import TRANSFER_ORDER as SPEC

KEY = list(SPEC.key)


def latest_changes(feed: DataFrame, columns: list[str], count_name: str | None = None) -> DataFrame:
    """Latest change of each order key: greatest ``changed_at``, then greatest ``change_id``."""
    return ch.latest_per_key(feed, KEY, "changed_at", "change_id", columns, count_name)


def written_changes(feed: DataFrame, columns: list[str]) -> DataFrame:
    """The latest change of each key, computed once: written to a new run folder and read back."""
    spark = feed.sparkSession
    return snapshot(spark, latest_changes(feed, columns), f"{run_folder(spark, 'latest-changes')}/changes")


def latest_change_per_key(spark: SparkSession, base_dir: str) -> DataFrame:
    """The latest change of each order key, with the key's number of distinct changes."""
    feed = read_table(spark, base_dir, "order_changes")
    return latest_changes(feed, ["change_id", "changed_at", "status"], "change_count")


LATEST_CHANGES_CTE = """
latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY stonumber, destinationpoint
                                 ORDER BY changed_at DESC, change_id DESC) AS rn
    FROM order_changes
  ) WHERE rn = 1
)"""

LATEST_CHANGE_PER_KEY_SQL = f"""
WITH {LATEST_CHANGES_CTE},
counts AS (SELECT stonumber, destinationpoint, COUNT(DISTINCT change_id) AS change_count
           FROM order_changes GROUP BY ALL)
SELECT l.stonumber, l.destinationpoint, l.change_id, l.changed_at, l.status, c.change_count
FROM latest l JOIN counts c USING (stonumber, destinationpoint)
"""


def upserted_orders(store: KeyedTables, latest: DataFrame) -> DataFrame:
    """The stored parent after an upsert of ``latest``, each row with its ``action``."""
    held = store.tables()[SPEC.parent_table].select(*KEY, F.lit("updated").alias("_held"))
    actions = latest.select(*KEY).join(held, KEY, "left").select(*KEY, F.coalesce("_held", F.lit("inserted")).alias("action"))
    upkeep.apply_changes(latest, store, SPEC)
    merged = store.tables()[SPEC.parent_table].join(actions, KEY, "left")
    return merged.select(*SPEC.target_columns, F.coalesce("action", F.lit("unchanged")).alias("action"))


def merge_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    """The loaded parent upserted with the latest change per key, each row with its action."""
    store = KeyedTables(spark, run_folder(spark, "merge-upsert"), KEY)
    store.publish({SPEC.parent_table: read_table(spark, base_dir, "loaded_orders").select(*SPEC.target_columns)})
    return upserted_orders(store, written_changes(read_table(spark, base_dir, "order_changes"), list(SPEC.target_columns)))


TARGET_COLS = ", ".join(SPEC.target_columns)
MERGE_UPSERT_SQL = f"""
WITH {LATEST_CHANGES_CTE}
SELECT {", ".join(f"CASE WHEN l.stonumber IS NOT NULL THEN l.{c} ELSE t.{c} END AS {c}" for c in SPEC.target_columns)},
       CASE WHEN l.stonumber IS NOT NULL AND t.stonumber IS NOT NULL THEN 'updated'
            WHEN l.stonumber IS NOT NULL THEN 'inserted' ELSE 'unchanged' END AS action
FROM loaded_orders t FULL OUTER JOIN latest l
  ON t.stonumber = l.stonumber AND t.destinationpoint = l.destinationpoint
"""


def upsert_transfer_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """The loaded parent and line items with the change feed applied; returns the new parent."""
    store = KeyedTables(spark, run_folder(spark, "upsert-orders"), KEY)
    items = SPEC.child("STOLINEITEM_LIST")
    store.publish({SPEC.parent_table: read_table(spark, base_dir, "loaded_orders").select(*SPEC.target_columns),
                   items.table: read_table(spark, base_dir, "loaded_line_items")})
    latest = written_changes(read_table(spark, base_dir, "order_changes"), [*SPEC.target_columns, items.list_column])
    upkeep.apply_changes(latest, store, SPEC)
    return store.tables()[SPEC.parent_table]


UPSERT_TRANSFER_ORDERS_SQL = f"""
WITH {LATEST_CHANGES_CTE}
SELECT {", ".join(f"CASE WHEN l.stonumber IS NOT NULL THEN l.{c} ELSE t.{c} END AS {c}" for c in SPEC.target_columns)}
FROM loaded_orders t FULL OUTER JOIN latest l
  ON t.stonumber = l.stonumber AND t.destinationpoint = l.destinationpoint
"""


def reconcile_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Source and loaded row counts of the parent and line-item tables, flagged when they differ."""
    src = read_source(spark, base_dir)
    items = F.coalesce(F.sum(F.coalesce(list_size("stolineitem"), F.lit(0)).cast("long")), F.lit(0))
    return reconcile.count_report([
        (SPEC.parent_table, src.agg(F.count(F.lit(1))),
         read_table(spark, base_dir, "loaded_orders").agg(F.count(F.lit(1)))),
        ("STOLINEITEM_LIST", src.agg(items),
         read_table(spark, base_dir, "loaded_line_items").agg(F.count(F.lit(1)))),
    ])


RECONCILE_COUNTS_SQL = """
WITH c AS (
  SELECT 'STOCKTRANSFERORDER' AS table_name, (SELECT COUNT(*) FROM transfer_orders) AS source_count,
         (SELECT COUNT(*) FROM loaded_orders) AS target_count
  UNION ALL
  SELECT 'STOLINEITEM_LIST', (SELECT COALESCE(SUM(len(stolineitem)), 0) FROM transfer_orders),
         (SELECT COUNT(*) FROM loaded_line_items)
)
SELECT table_name, source_count, target_count, source_count - target_count AS difference,
       source_count = target_count AS matched FROM c
"""


def reconcile_parent_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every order key missing on one side or differing in value, with the differing columns."""
    src = read_source(spark, base_dir).select(*SPEC.target_columns)
    tgt = read_table(spark, base_dir, "loaded_orders").select(*SPEC.target_columns)
    values = [c for c in SPEC.target_columns if c not in KEY]
    return reconcile.compare_rows(src, tgt, KEY, values)


RECONCILE_PARENT_ROWS_SQL = f"""
SELECT COALESCE(s.stonumber, t.stonumber) AS stonumber,
       COALESCE(s.destinationpoint, t.destinationpoint) AS destinationpoint,
       CASE WHEN t.stonumber IS NULL THEN 'missing_in_target'
            WHEN s.stonumber IS NULL THEN 'missing_in_source' ELSE 'changed' END AS state,
       CASE WHEN t.stonumber IS NULL OR s.stonumber IS NULL THEN []::VARCHAR[]
            ELSE list_filter([{", ".join(f"CASE WHEN s.{c} IS DISTINCT FROM t.{c} THEN '{c}' END" for c in SPEC.target_columns[2:])}],
                             lambda x: x IS NOT NULL) END AS changed_columns
FROM transfer_orders s FULL OUTER JOIN loaded_orders t
  ON s.stonumber = t.stonumber AND s.destinationpoint = t.destinationpoint
WHERE t.stonumber IS NULL OR s.stonumber IS NULL
   OR {" OR ".join(f"s.{c} IS DISTINCT FROM t.{c}" for c in SPEC.target_columns[2:])}
"""


def reconcile_child_lists(spark: SparkSession, base_dir: str) -> DataFrame:
    """Line-item positions that differ between source lists and loaded rows, for orders on both sides."""
    src = read_source(spark, base_dir)
    loaded = read_table(spark, base_dir, "loaded_orders")
    both = src.select(*KEY).join(loaded.select(*KEY), KEY, "left_semi")
    child = SPEC.child("STOLINEITEM_LIST")
    source_rows = normalize.unnest_list(src.join(both, KEY, "left_semi"), SPEC, child, keep_empty=False)
    target_rows = read_table(spark, base_dir, "loaded_line_items").join(both, KEY, "left_semi")
    return reconcile.compare_rows(source_rows, target_rows, SPEC.child_key(), child.field_names,
                                  with_columns=False)


RECONCILE_CHILD_LISTS_SQL = """
WITH both_keys AS (
  SELECT stonumber, destinationpoint FROM transfer_orders
  INTERSECT SELECT stonumber, destinationpoint FROM loaded_orders
), s AS (
  SELECT t.stonumber, t.destinationpoint, CAST(g.i - 1 AS INTEGER) AS sequence_id,
         t.stolineitem[g.i].lineitemid AS lineitemid, t.stolineitem[g.i].materialcode AS materialcode,
         t.stolineitem[g.i].quantity AS quantity, t.stolineitem[g.i].uom AS uom
  FROM transfer_orders t JOIN both_keys USING (stonumber, destinationpoint),
       LATERAL (SELECT unnest(range(1, len(t.stolineitem) + 1)) AS i) g
), l AS (
  SELECT i.* FROM loaded_line_items i JOIN both_keys USING (stonumber, destinationpoint)
)
SELECT COALESCE(s.stonumber, l.stonumber) AS stonumber, COALESCE(s.destinationpoint, l.destinationpoint) AS destinationpoint,
       COALESCE(s.sequence_id, l.sequence_id) AS sequence_id,
       CASE WHEN l.stonumber IS NULL THEN 'missing_in_target'
            WHEN s.stonumber IS NULL THEN 'missing_in_source' ELSE 'changed' END AS state
FROM s FULL OUTER JOIN l
  ON s.stonumber = l.stonumber AND s.destinationpoint = l.destinationpoint AND s.sequence_id = l.sequence_id
WHERE l.stonumber IS NULL OR s.stonumber IS NULL
   OR s.lineitemid IS DISTINCT FROM l.lineitemid OR s.materialcode IS DISTINCT FROM l.materialcode
   OR s.quantity IS DISTINCT FROM l.quantity OR s.uom IS DISTINCT FROM l.uom
"""


def stale_loaded_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """Loaded orders whose latest change in the feed is newer than their loaded update time.

    These are the keys the next upsert must touch. A loaded row with no
    update time counts as older than any change.
    """
    loaded = read_table(spark, base_dir, "loaded_orders").select(*KEY, "lastupdateddate")
    latest = latest_changes(read_table(spark, base_dir, "order_changes"), ["change_id", "changed_at", "status"])
    joined = loaded.join(latest, KEY, "inner")
    return joined.where(F.col("lastupdateddate").isNull() | (F.col("changed_at") > F.col("lastupdateddate"))).select(
        *KEY, F.col("lastupdateddate").alias("loaded_updated_at"), "change_id", "changed_at", "status")


STALE_LOADED_ORDERS_SQL = f"""
WITH {LATEST_CHANGES_CTE}
SELECT t.stonumber, t.destinationpoint, t.lastupdateddate AS loaded_updated_at, l.change_id, l.changed_at, l.status
FROM loaded_orders t JOIN latest l ON t.stonumber = l.stonumber AND t.destinationpoint = l.destinationpoint
WHERE t.lastupdateddate IS NULL OR l.changed_at > t.lastupdateddate
"""

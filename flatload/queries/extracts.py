"""Queries that extract all source tables, take the orders back to their source form, and follow devices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flatload.operators import devices, normalize
from flatload.plans.dated import DatedTable, extract_in_range
from flatload.queries import read_table
from flatload.queries.devices import DEVICE_RANGE_END, DEVICE_RANGE_START
from flatload.queries.upkeep import loaded_tables
from flatload.session import run_folder
from flatload.sinks.targets import ParquetTarget
from flatload.spec import TRANSFER_ORDER as SPEC

#: Every source table with the target it is loaded into.
SOURCES = {
    "device_history": DatedTable("serializeddevicehistory_v2", ("history_id",), "postingdate", "history_id"),
    "dual_imei_info": DatedTable("dualimeiinfo_by_primary_imei", ("primary_imei",), "postingdate", "record_id"),
    "serialized_material": DatedTable("serializedmaterial", ("serialnumber",), "postingdate", "record_id"),
    "stock_on_hand": DatedTable("stockonhand", ("location", "materialcode"), "postingdate", "record_id"),
    "transfer_orders": DatedTable("stocktransferorder", SPEC.key, "createddate", nested=SPEC),
}


def job_extract_all_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load all five source tables within the date range; what became of every source row, per table."""
    sources = [(table, read_table(spark, base_dir, name)) for name, table in SOURCES.items()]
    return extract_in_range(spark, sources, DEVICE_RANGE_START, DEVICE_RANGE_END, ParquetTarget(spark, run_folder(spark, "extract-all")))


JOB_EXTRACT_ALL_TABLES_SQL = " UNION ALL ".join(f"""
SELECT '{t.name}' AS table_name, COUNT(*) AS source_count, COUNT(*) FILTER (dated IS NULL) AS undated_count,
       COUNT(*) FILTER (dated IS NOT NULL AND NOT inside) AS outside_count,
       COUNT(*) FILTER (inside) - COUNT(DISTINCT k) FILTER (inside) AS superseded_count, COUNT(DISTINCT k) FILTER (inside) AS loaded_count
FROM (SELECT {t.date_column} AS dated, ({", ".join(t.key)}, 0) AS k,
             {t.date_column} >= TIMESTAMP '2024-01-01' AND {t.date_column} < TIMESTAMP '2024-07-01' AS inside FROM {name})
""" for name, t in SOURCES.items())


def rebuild_nested_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """The nested orders as the six loaded tables have them; child rows without an order are written apart."""
    tables, target = loaded_tables(spark, base_dir), ParquetTarget(spark, run_folder(spark, "rebuilt-orders"))
    target.replace("NESTED", normalize.nest_tables(tables, SPEC))
    orders = tables[SPEC.parent_table].select(*SPEC.key)
    for child in SPEC.children:
        target.replace(f"{child.table}_ORPHANS", tables[child.table].join(orders, list(SPEC.key), "left_anti"))
    return target.read("NESTED")


def build_device_stays(spark: SparkSession, base_dir: str) -> DataFrame:
    """From when to when each device was at each location."""
    target = ParquetTarget(spark, run_folder(spark, "device-stays"))
    target.replace("DEVICE_STAYS", devices.stays(read_table(spark, base_dir, "device_history"), "serialnumber", "postingdate", "history_id", "location"))
    return target.read("DEVICE_STAYS")


BUILD_DEVICE_STAYS_SQL = """
WITH marked AS (
  SELECT *, lag(location) OVER w IS DISTINCT FROM location AS begins FROM device_history WHERE postingdate IS NOT NULL
  WINDOW w AS (PARTITION BY serialnumber ORDER BY postingdate, history_id)
), numbered AS (
  SELECT *, CAST(SUM(CAST(begins AS INTEGER)) OVER (PARTITION BY serialnumber ORDER BY postingdate, history_id) AS INTEGER) AS stay_number FROM marked
), found AS (
  SELECT serialnumber, stay_number, ANY_VALUE(location) AS location, MIN(postingdate) AS arrived_at, MAX(postingdate) AS last_seen_at, COUNT(*) AS event_count
  FROM numbered GROUP BY serialnumber, stay_number
)
SELECT serialnumber, stay_number, location, arrived_at, last_seen_at,
       lead(arrived_at) OVER (PARTITION BY serialnumber ORDER BY stay_number) AS left_at, event_count FROM found
"""

"""Queries over the nested transfer-order source: read, unnest, profile, count."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flatload.functions.columns import list_to_text
from flatload.operators import normalize, reports
from flatload.queries import read_table
from flatload.sources.nested import query_registered, read_nested
from flatload.session import table_path
from flatload.spec import TRANSFER_ORDER as SPEC

SOURCE = "transfer_orders"


def read_source(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_nested(spark, table_path(base_dir, SOURCE))


def scan_nested_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each order's key with the size of each of its five lists."""
    names = {
        "deliveryorderlist": "deliveryorder_count",
        "nonserializedmateriallist": "bulkmaterial_count",
        "serializedmateriallist": "serial_count",
        "stolineitem": "lineitem_count",
        "trackingnumberlist": "tracking_count",
    }
    return reports.list_sizes(read_source(spark, base_dir), SPEC, names)


SCAN_NESTED_TABLE_SQL = """
SELECT stonumber, destinationpoint,
       CAST(len(deliveryorderlist) AS INTEGER) AS deliveryorder_count,
       CAST(len(nonserializedmateriallist) AS INTEGER) AS bulkmaterial_count,
       CAST(len(serializedmateriallist) AS INTEGER) AS serial_count,
       CAST(len(stolineitem) AS INTEGER) AS lineitem_count,
       CAST(len(trackingnumberlist) AS INTEGER) AS tracking_count
FROM transfer_orders
"""

ORDERS_PER_WAREHOUSE = """
SELECT sourcepoint,
       COUNT(*) AS order_count,
       COALESCE(SUM(CASE WHEN stolineitem IS NULL THEN 0 ELSE size(stolineitem) END), 0) AS line_item_count
FROM transfer_orders
GROUP BY sourcepoint
"""


def scan_catalog_sql(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders and line items per source warehouse, answered in SQL over the named source."""
    out = query_registered(spark, {SOURCE: read_source(spark, base_dir)}, ORDERS_PER_WAREHOUSE)
    return out.select("sourcepoint", F.col("order_count").cast("long"), F.col("line_item_count").cast("long"))


SCAN_CATALOG_SQL_SQL = """
SELECT sourcepoint, COUNT(*) AS order_count,
       CAST(COALESCE(SUM(COALESCE(len(stolineitem), 0)), 0) AS BIGINT) AS line_item_count
FROM transfer_orders GROUP BY sourcepoint
"""


def project_parent(spark: SparkSession, base_dir: str) -> DataFrame:
    """Parent rows: the 16 non-list columns in source order."""
    return normalize.project_parent(read_source(spark, base_dir), SPEC)


PROJECT_PARENT_SQL = """
SELECT stonumber, destinationpoint, actualreceivedstore, boxnumber, createdby, createddate,
       deliverymethod, frontend, lastupdatedby, lastupdateddate, solr_query, sourcepoint, status,
       storelocationidentifier, transtype, varianceindicator
FROM transfer_orders
"""


def _unnest(spark: SparkSession, base_dir: str, table: str) -> DataFrame:
    return normalize.unnest_list(read_source(spark, base_dir), SPEC, SPEC.child(table), keep_empty=True)


def unnest_delivery_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per delivery order with its position; a placeholder for orders without."""
    return _unnest(spark, base_dir, "DELIVERYORDER_LIST")


def unnest_bulk_materials(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per non-serialized material with its position; a placeholder for orders without."""
    return _unnest(spark, base_dir, "NONSERIALIZEDMATERIAL_LIST")


def unnest_serial_numbers(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per serialized material with its position; a placeholder for orders without."""
    return _unnest(spark, base_dir, "SERIALIZEDMATERIAL_LIST")


def unnest_line_items(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per line item with its position; a placeholder for orders without."""
    return _unnest(spark, base_dir, "STOLINEITEM_LIST")


def unnest_tracking_numbers(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per tracking number with its position; a placeholder for orders without."""
    return _unnest(spark, base_dir, "TRACKINGNUMBER_LIST")


def _unnest_sql(list_column: str, fields: list[str] | None, scalar: str | None = None) -> str:
    if scalar:
        values = f"t.{list_column}[g.i] AS {scalar}"
    else:
        values = ", ".join(f"t.{list_column}[g.i].{f} AS {f}" for f in fields)
    return f"""
SELECT t.stonumber, t.destinationpoint, CAST(g.i - 1 AS INTEGER) AS sequence_id, {values}
FROM transfer_orders t
LEFT JOIN LATERAL (SELECT unnest(range(1, len(t.{list_column}) + 1)) AS i) g ON TRUE
"""


UNNEST_DELIVERY_ORDERS_SQL = _unnest_sql("deliveryorderlist", ["deliveryordernumber", "deliveryorderstatus"])
UNNEST_BULK_MATERIALS_SQL = _unnest_sql("nonserializedmateriallist", ["materialcode", "quantity"])
UNNEST_SERIAL_NUMBERS_SQL = _unnest_sql("serializedmateriallist", ["serialnumber"])
UNNEST_LINE_ITEMS_SQL = _unnest_sql("stolineitem", ["lineitemid", "materialcode", "quantity", "uom"])
UNNEST_TRACKING_NUMBERS_SQL = _unnest_sql("trackingnumberlist", None, scalar="trackingnumber")

# The configured posting-date range: start and end day, both included.
POSTING_DATE_START = dt.date(2019, 1, 1)
POSTING_DATE_END = dt.date(2025, 5, 13)


def filter_date_range(spark: SparkSession, base_dir: str) -> DataFrame:
    """Parent rows created within the configured posting-date range."""
    src = read_source(spark, base_dir).select("stonumber", "destinationpoint", "createddate", "status")
    return normalize.filter_date_range(src, "createddate", POSTING_DATE_START, POSTING_DATE_END)


FILTER_DATE_RANGE_SQL = """
SELECT stonumber, destinationpoint, createddate, status FROM transfer_orders
WHERE createddate >= TIMESTAMP '2019-01-01 00:00:00' AND createddate < TIMESTAMP '2025-05-14 00:00:00'
"""


def lists_to_strings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five lists of each order as comma-separated text."""
    src = read_source(spark, base_dir)
    return src.select(
        *SPEC.key, *[list_to_text(c.list_column, c).alias(c.list_column) for c in SPEC.children]
    )


def list_text_sql(col: str, fields: list[str] | None) -> str:
    # A list of only NULL elements gives '' (NULL elements are skipped).
    if fields is None:
        text = f"array_to_string({col}, ',')"
    else:
        parts = ", ".join(f"COALESCE(CAST(e.{f} AS VARCHAR), '')" for f in fields)
        text = (f"array_to_string(list_transform({col}, lambda e: CASE WHEN e IS NULL THEN NULL "
                f"ELSE concat_ws(':', {parts}) END), ',')")
    return f"CASE WHEN {col} IS NULL THEN NULL ELSE COALESCE({text}, '') END"


LISTS_TO_STRINGS_SQL = f"""
SELECT stonumber, destinationpoint,
  {list_text_sql('deliveryorderlist', ['deliveryordernumber', 'deliveryorderstatus'])} AS deliveryorderlist,
  {list_text_sql('nonserializedmateriallist', ['materialcode', 'quantity'])} AS nonserializedmateriallist,
  {list_text_sql('serializedmateriallist', ['serialnumber'])} AS serializedmateriallist,
  {list_text_sql('stolineitem', ['lineitemid', 'materialcode', 'quantity', 'uom'])} AS stolineitem,
  {list_text_sql('trackingnumberlist', None)} AS trackingnumberlist
FROM transfer_orders
"""


def count_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number of rows of the nested order source."""
    return reports.count_rows(read_source(spark, base_dir))


COUNT_ROWS_SQL = "SELECT COUNT(*) AS record_count FROM transfer_orders"


def row_count_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """One labelled row count per target table the source forms, sorted by name."""
    return reports.formed_table_counts(read_source(spark, base_dir), SPEC)


ROW_COUNT_REPORT_SQL = """
SELECT * FROM (
  SELECT 'STOCKTRANSFERORDER' AS table_name, COUNT(*) AS record_count FROM transfer_orders
  UNION ALL SELECT 'DELIVERYORDER_LIST', COALESCE(SUM(len(deliveryorderlist)), 0) FROM transfer_orders
  UNION ALL SELECT 'NONSERIALIZEDMATERIAL_LIST', COALESCE(SUM(len(nonserializedmateriallist)), 0) FROM transfer_orders
  UNION ALL SELECT 'SERIALIZEDMATERIAL_LIST', COALESCE(SUM(len(serializedmateriallist)), 0) FROM transfer_orders
  UNION ALL SELECT 'STOLINEITEM_LIST', COALESCE(SUM(len(stolineitem)), 0) FROM transfer_orders
  UNION ALL SELECT 'TRACKINGNUMBER_LIST', COALESCE(SUM(len(trackingnumberlist)), 0) FROM transfer_orders
) ORDER BY table_name
"""


def profile_list_sizes(spark: SparkSession, base_dir: str) -> DataFrame:
    """NULL, empty and filled lists, element totals and the longest list, per list column."""
    return reports.profile_list_sizes(read_source(spark, base_dir), SPEC)


def _profile_sql(col: str) -> str:
    return f"""
  SELECT '{col}' AS list_name,
    COUNT(*) FILTER (WHERE {col} IS NULL) AS null_lists,
    COUNT(*) FILTER (WHERE len({col}) = 0) AS empty_lists,
    COUNT(*) FILTER (WHERE len({col}) > 0) AS filled_lists,
    COALESCE(SUM(len({col})), 0) AS elements,
    COALESCE(SUM(len(list_filter({col}, lambda e: e IS NULL))), 0) AS null_elements,
    CAST(COALESCE(MAX(len({col})), 0) AS INTEGER) AS max_length
  FROM transfer_orders"""


PROFILE_LIST_SIZES_SQL = "\nUNION ALL".join(
    _profile_sql(c) for c in ["deliveryorderlist", "nonserializedmateriallist", "serializedmateriallist",
                              "stolineitem", "trackingnumberlist"]
)


def latest_nulls_first(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five newest loaded orders by creation date, undated orders first."""
    loaded = read_table(spark, base_dir, "loaded_orders")
    return reports.latest_rows(loaded, "createddate", list(SPEC.key), 5, True,
                               ["stonumber", "destinationpoint", "status", "createddate"])


LATEST_NULLS_FIRST_SQL = """
SELECT stonumber, destinationpoint, status, createddate FROM loaded_orders
ORDER BY createddate DESC NULLS FIRST, stonumber, destinationpoint LIMIT 5
"""


def latest_nulls_last(spark: SparkSession, base_dir: str) -> DataFrame:
    """The three newest loaded orders by creation date, undated orders last."""
    loaded = read_table(spark, base_dir, "loaded_orders")
    return reports.latest_rows(loaded, "createddate", list(SPEC.key), 3, False,
                               ["stonumber", "destinationpoint", "status", "createddate"])


LATEST_NULLS_LAST_SQL = """
SELECT stonumber, destinationpoint, status, createddate FROM loaded_orders
ORDER BY createddate DESC NULLS LAST, stonumber, destinationpoint LIMIT 3
"""


def preview_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Five whole rows of the loaded parent, smallest keys first."""
    return reports.preview_rows(read_table(spark, base_dir, "loaded_orders"), list(SPEC.key), 5)


PREVIEW_ROWS_SQL = "SELECT * FROM loaded_orders ORDER BY stonumber, destinationpoint LIMIT 5"

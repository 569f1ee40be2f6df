"""Streaming queries: the change feed and device events read as streams.

Each query streams its table from ``base_dir``, runs the streaming job until the data
available now is processed, and returns the job's resulting table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from flatload.functions.columns import recode_by_substring
from flatload.queries import read_table
from flatload.queries.devices import RECODE_BY_SUBSTRING_SQL, rules
from flatload.session import run_folder, table_path
from flatload.spec import TRANSFER_ORDER as SPEC
from flatload.streaming import feeds

KEY = ["stonumber", "destinationpoint"]
LATE_AFTER = dt.timedelta(hours=1)


def table_stream(spark: SparkSession, base_dir: str, name: str, files_per_batch: int | None = None) -> DataFrame:
    """Table ``name`` of ``base_dir`` read as a stream of its Parquet files.

    The table may be one file or a folder of files. Spark streams a single file only from
    a path with a pattern, so the name is given as one that nothing else matches.
    """
    schema = read_table(spark, base_dir, name).schema
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(table_path(base_dir, f"{{{name}}}"))


def stream_order_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """The latest change per order key, kept by a stream that survives restarts and repeats."""
    folder = run_folder(spark, "order-change-stream")
    feeds.upsert_changes(table_stream(spark, base_dir, "order_changes"), KEY, "changed_at", "change_id",
                         [c for c in SPEC.target_columns if c not in KEY], f"{folder}/STOCKTRANSFERORDER", f"{folder}/checkpoint")
    return feeds.current_rows(spark, f"{folder}/STOCKTRANSFERORDER", KEY).select(
        *KEY, "change_id", "changed_at", "status")


STREAM_ORDER_CHANGES_SQL = """
SELECT stonumber, destinationpoint, change_id, changed_at, status FROM (
  SELECT *, row_number() OVER (PARTITION BY stonumber, destinationpoint
                               ORDER BY changed_at DESC, change_id DESC) AS rn
  FROM order_changes
) WHERE rn = 1
"""


def stream_late_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Changes arriving more than an hour behind the feed's event-time watermark."""
    folder = run_folder(spark, "late-change-stream")
    columns = ["change_id", *KEY, "changed_at", "received_at"]
    feeds.late_change_stream(table_stream(spark, base_dir, "order_changes"), "received_at", "changed_at",
                             "change_id", LATE_AFTER, columns, folder, f"{folder}/checkpoint")
    late = spark.read.parquet(f"{folder}/late").drop("batch_id").dropDuplicates(["change_id"])
    return late.select(*columns, "watermark")


STREAM_LATE_CHANGES_SQL = """
WITH per_arrival AS (
  SELECT received_at, MAX(changed_at) AS m FROM order_changes GROUP BY received_at
), seen AS (
  SELECT received_at, MAX(m) OVER (ORDER BY received_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS w
  FROM per_arrival
), flagged AS (
  SELECT DISTINCT c.change_id, c.stonumber, c.destinationpoint, c.changed_at, c.received_at,
         s.w - INTERVAL 1 HOUR AS watermark
  FROM order_changes c JOIN seen s USING (received_at)
  WHERE c.changed_at < s.w - INTERVAL 1 HOUR
)
SELECT * FROM flagged
"""


def stream_device_history_cycles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Device events per clock quarter hour of posting and recoded API name, up to an hour late."""
    folder = run_folder(spark, "device-cycle-stream")
    group = recode_by_substring("outboundapiname", rules(spark, base_dir))
    feeds.window_count_stream(table_stream(spark, base_dir, "device_history"), group, "postingdate",
                              "ingested_at", LATE_AFTER, folder, f"{folder}/checkpoint")
    return feeds.window_totals(spark, folder)


STREAM_DEVICE_HISTORY_CYCLES_SQL = f"""
WITH recoded AS ({RECODE_BY_SUBSTRING_SQL}),
e AS (
  SELECT time_bucket(INTERVAL 15 MINUTE, d.postingdate) AS window_start, r.recoded AS api_group, d.ingested_at
  FROM device_history d JOIN recoded r USING (history_id)
  WHERE d.postingdate IS NOT NULL
)
SELECT window_start, window_start + INTERVAL 15 MINUTE AS window_end, api_group, COUNT(*) AS event_count
FROM e WHERE ingested_at <= window_start + INTERVAL 75 MINUTE
GROUP BY ALL
"""

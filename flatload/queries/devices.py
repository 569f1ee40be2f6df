"""Queries over serialized device history: recoding, cycles, exports, estimates."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flatload.functions import columns as C
from flatload.operators import devices, normalize
from flatload.queries import read_table
from flatload.session import run_folder
from flatload.sinks import files

# The configured posting-date range of the device-history extract, both days included.
DEVICE_RANGE_START = dt.date(2024, 1, 1)
DEVICE_RANGE_END = dt.date(2024, 6, 30)
# The default posting-date range of the other extracts, both days included.
DEFAULT_RANGE_START = dt.date(2019, 1, 1)
DEFAULT_RANGE_END = dt.date(2025, 5, 13)
# Run time of the cycle export: the end of the exported quarter hour.
EXPORT_RUN_TIME = dt.datetime(2024, 6, 15, 10, 7, 30)


def history(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "device_history")


def rules(spark: SparkSession, base_dir: str) -> list[tuple[str, str]]:
    return C.load_rules(read_table(spark, base_dir, "recode_rules"))


def recode_by_substring(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw API names and their recoded names under the ordered substring rules."""
    return history(spark, base_dir).select(
        "history_id", "outboundapiname",
        C.recode_by_substring("outboundapiname", rules(spark, base_dir)).alias("recoded"),
    )


RECODE_BY_SUBSTRING_SQL = """
WITH RECURSIVE ordered AS (
  SELECT match_text, replacement, row_number() OVER (ORDER BY rule_order) AS step FROM recode_rules
), walk AS (
  SELECT history_id, outboundapiname AS raw, outboundapiname AS v, 0 AS step FROM device_history
  UNION ALL
  SELECT w.history_id, w.raw,
         CASE WHEN contains(lower(w.v), lower(o.match_text)) THEN o.replacement ELSE w.v END,
         w.step + 1
  FROM walk w JOIN ordered o ON o.step = w.step + 1
)
SELECT history_id, raw AS outboundapiname, v AS recoded FROM walk
WHERE step = (SELECT COUNT(*) FROM recode_rules)
"""


def cycle_number(spark: SparkSession, base_dir: str) -> DataFrame:
    """Slot of the day, 0 to 95, of the 15-minute interval ending at each posting."""
    return history(spark, base_dir).select(
        "history_id", "postingdate", C.cycle_number("postingdate").alias("cycle_no")
    )


CYCLE_NUMBER_SQL = """
SELECT history_id, postingdate,
       CAST((hour(postingdate - INTERVAL 15 MINUTE) * 60 + minute(postingdate - INTERVAL 15 MINUTE)) // 15 AS INTEGER) AS cycle_no
FROM device_history
"""


def cycle_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bounds, file stamp and day of the 15-minute interval ending at each posting."""
    labels = C.cycle_labels("postingdate")
    return history(spark, base_dir).select(
        "history_id", *[labels[n].alias(n) for n in ("start_date", "end_date", "file_date", "date_cycle")]
    )


CYCLE_LABELS_SQL = """
SELECT history_id,
       strftime(postingdate - INTERVAL 15 MINUTE, '%d-%m-%Y %H:%M:%S') AS start_date,
       strftime(postingdate, '%d-%m-%Y %H:%M:%S') AS end_date,
       strftime(postingdate - INTERVAL 15 MINUTE, '%Y%m%d%H%M%S') AS file_date,
       strftime(postingdate - INTERVAL 15 MINUTE, '%Y%m%d') AS date_cycle
FROM device_history
"""


def hour_pair(spark: SparkSession, base_dir: str) -> DataFrame:
    """The previous and current hour of each posting, for picking hourly partitions."""
    return history(spark, base_dir).select("history_id", C.hour_pair("postingdate").alias("hours"))


HOUR_PAIR_SQL = """
SELECT history_id,
       CASE WHEN postingdate IS NULL THEN NULL
            WHEN hour(postingdate) BETWEEN 1 AND 23
              THEN [CAST(hour(postingdate) - 1 AS INTEGER), CAST(hour(postingdate) AS INTEGER)]
            ELSE [0, 0]::INTEGER[] END AS hours
FROM device_history
"""


def write_and_read(spark: SparkSession, df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as Parquet and return what was written, read back with the same schema."""
    files.write_parquet(df, path, partition_by=partition_by)
    return spark.read.schema(df.schema).parquet(path).select(*df.columns)


def extract_device_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Device events posted in the configured range, API names recoded, written for loading."""
    events = normalize.filter_date_range(history(spark, base_dir), "postingdate",
                                         DEVICE_RANGE_START, DEVICE_RANGE_END)
    out = events.select(
        "history_id", "serialnumber", "postingdate",
        C.recode_by_substring("outboundapiname", rules(spark, base_dir)).alias("outboundapiname"),
        "location",
    )
    return write_and_read(spark, out, f"{run_folder(spark, 'device-history-extract')}/device_history")


EXTRACT_DEVICE_HISTORY_SQL = f"""
WITH recoded AS ({RECODE_BY_SUBSTRING_SQL})
SELECT d.history_id, d.serialnumber, d.postingdate, r.recoded AS outboundapiname, d.location
FROM device_history d JOIN recoded r USING (history_id)
WHERE d.postingdate >= TIMESTAMP '2024-01-01' AND d.postingdate < TIMESTAMP '2024-07-01'
"""


def export_cycle(spark: SparkSession, events: DataFrame, rule_list: list[tuple[str, str]],
                 run_time: dt.datetime, out_root: str) -> DataFrame:
    """Export the cycle ending at ``run_time`` to a file set named with its file stamp."""
    stamp = (run_time - devices.CYCLE).strftime("%Y%m%d%H%M%S")
    out = devices.events_in_cycle(events, run_time).select(
        "history_id", "serialnumber", "postingdate", "location",
        C.recode_by_substring("outboundapiname", rule_list).alias("outboundapiname"),
    )
    return write_and_read(spark, out, f"{out_root}/device_history_{stamp}")


def export_current_cycle(spark: SparkSession, base_dir: str) -> DataFrame:
    """The device events of the quarter hour ending at the run time, as seen then."""
    return export_cycle(spark, history(spark, base_dir), rules(spark, base_dir), EXPORT_RUN_TIME,
                        run_folder(spark, "cycle-export"))


EXPORT_CURRENT_CYCLE_SQL = f"""
WITH recoded AS ({RECODE_BY_SUBSTRING_SQL})
SELECT d.history_id, d.serialnumber, d.postingdate, d.location, r.recoded AS outboundapiname
FROM device_history d JOIN recoded r USING (history_id)
WHERE d.postingdate >= TIMESTAMP '2024-06-15 09:52:30' AND d.postingdate < TIMESTAMP '2024-06-15 10:07:30'
  AND d.ingested_at <= TIMESTAMP '2024-06-15 10:07:30'
"""


def backfill_late_cycle_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Events a quarter-hour export missed because they arrived after its run, exported per cycle."""
    missed = devices.missed_by_cycle(history(spark, base_dir)).select(
        "history_id", "postingdate", "ingested_at", "cycle_end", "file_date"
    )
    # One folder per cycle stamp, so a catch-up run exports each cycle's folder.
    files.write_parquet(missed, f"{run_folder(spark, 'cycle-backfill')}/missed", partition_by=["file_date"])
    return missed


BACKFILL_LATE_CYCLE_EVENTS_SQL = """
WITH c AS (
  SELECT history_id, postingdate, ingested_at,
         time_bucket(INTERVAL 15 MINUTE, postingdate) + INTERVAL 15 MINUTE AS cycle_end
  FROM device_history WHERE postingdate IS NOT NULL
)
SELECT history_id, postingdate, ingested_at, cycle_end,
       strftime(cycle_end - INTERVAL 15 MINUTE, '%Y%m%d%H%M%S') AS file_date
FROM c WHERE ingested_at > cycle_end
"""


def dedup_device_postings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Device events posted twice under different ids, collapsed to one with the first id."""
    out = devices.collapse_double_postings(history(spark, base_dir))
    return out.select("history_id", "serialnumber", "postingdate", "outboundapiname", "postings")


DEDUP_DEVICE_POSTINGS_SQL = """
SELECT MIN(history_id) AS history_id, serialnumber, postingdate, outboundapiname, COUNT(*) AS postings
FROM device_history
GROUP BY serialnumber, postingdate, outboundapiname, eventtype, location, stonumber, materialcode, details
"""


def approx_distinct_serials(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct serial numbers per location (within 5% of the exact count)."""
    return devices.approx_distinct_per_group(history(spark, base_dir), "location", "serialnumber",
                                             name="approx_serials")


def serialized_material(events: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Current state of each serial number: its latest event posted in the range."""
    in_range = normalize.filter_date_range(events, "postingdate", start, end)
    return devices.latest_state(
        in_range, ["serialnumber"], "postingdate", "history_id",
        ["history_id", "materialcode", "location", "eventtype", "postingdate"],
    )


def extract_serialized_material(spark: SparkSession, base_dir: str) -> DataFrame:
    """Serialized material records (latest state per serial in the posting-date range), loaded."""
    out = serialized_material(history(spark, base_dir), DEFAULT_RANGE_START, DEFAULT_RANGE_END)
    return write_and_read(spark, out, f"{run_folder(spark, 'serialized-material')}/serializedmaterial")


EXTRACT_SERIALIZED_MATERIAL_SQL = """
SELECT serialnumber, history_id, materialcode, location, eventtype, postingdate FROM (
  SELECT *, row_number() OVER (PARTITION BY serialnumber ORDER BY postingdate DESC, history_id DESC) AS rn
  FROM device_history
  WHERE postingdate >= TIMESTAMP '2019-01-01' AND postingdate < TIMESTAMP '2025-05-14'
) WHERE rn = 1
"""


#: Events after which a device is no longer in stock where they were posted.
STOCK_REMOVING_EVENTS = ("SHIPPED", "ACTIVATED")


def extract_stock_on_hand(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stock on hand: serials per location and material whose latest in-range event left them there, loaded."""
    state = serialized_material(history(spark, base_dir), DEFAULT_RANGE_START, DEFAULT_RANGE_END)
    state = state.where(F.coalesce(~F.col("eventtype").isin(*STOCK_REMOVING_EVENTS), F.lit(True)))
    out = state.groupBy("location", "materialcode").agg(
        F.count(F.lit(1)).alias("serial_count"), F.max("postingdate").alias("last_posting")
    )
    return write_and_read(spark, out, f"{run_folder(spark, 'stock-on-hand')}/stockonhand")


EXTRACT_STOCK_ON_HAND_SQL = f"""
SELECT location, materialcode, COUNT(*) AS serial_count, MAX(postingdate) AS last_posting
FROM ({EXTRACT_SERIALIZED_MATERIAL_SQL}) WHERE eventtype IS NULL OR eventtype NOT IN {STOCK_REMOVING_EVENTS} GROUP BY location, materialcode
"""


def extract_dual_imei_info(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dual-IMEI devices, one row per primary IMEI: its latest record posted in the range, loaded.

    Padding around the primary IMEI is removed first, so its records come together.
    """
    records = normalize.filter_date_range(read_table(spark, base_dir, "dual_imei_info"), "postingdate",
                                          DEFAULT_RANGE_START, DEFAULT_RANGE_END)
    out = devices.latest_state(
        records.withColumn("primary_imei", F.trim("primary_imei")), ["primary_imei"], "postingdate", "record_id",
        ["record_id", "secondary_imei", "serialnumber", "materialcode", "postingdate"],
    )
    return write_and_read(spark, out, f"{run_folder(spark, 'dual-imei')}/dualimeiinfo")


EXTRACT_DUAL_IMEI_INFO_SQL = """
SELECT trim(primary_imei) AS primary_imei, record_id, secondary_imei, serialnumber, materialcode, postingdate FROM (
  SELECT *, row_number() OVER (PARTITION BY trim(primary_imei) ORDER BY postingdate DESC, record_id DESC) AS rn
  FROM dual_imei_info
  WHERE postingdate >= TIMESTAMP '2019-01-01' AND postingdate < TIMESTAMP '2025-05-14'
) WHERE rn = 1
"""


def ingest_device_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load device history into the target: double postings collapsed, API names recoded.

    Each posting keeps its smallest id and earliest ingestion time, with the
    raw and recoded API name and how many copies were collapsed into it; the
    target is split into one folder per posting day.
    """
    events = history(spark, base_dir)
    collapsed = events.groupBy(*devices.POSTING_COLUMNS).agg(
        F.min("history_id").alias("history_id"),
        F.min("ingested_at").alias("ingested_at"),
        F.count(F.lit(1)).alias("postings"),
    )
    out = collapsed.select(
        "history_id", "serialnumber", "postingdate", "ingested_at",
        C.recode_by_substring("outboundapiname", rules(spark, base_dir)).alias("api_group"),
        "outboundapiname", "eventtype", "location", "stonumber", "materialcode", "details", "postings",
        F.to_date("postingdate").alias("posting_day"),
    )
    return write_and_read(spark, out, f"{run_folder(spark, 'device-history-ingest')}/serializeddevicehistory",
                          partition_by=["posting_day"])

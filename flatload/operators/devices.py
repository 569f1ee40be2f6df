"""Device-history operators: quarter-hour cycles, double postings, serial state.

Device events carry a posting time (when the event happened) and an
ingestion time (when it reached the store). Cycle exports select by posting
time but can only see what was ingested by their run time; these operators
express the export, the catch-up of what it missed, and the reduction of
events to one current state per serial number, all as filters and grouped
aggregations that pre-combine map-side.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flatload.functions.columns import format_file_stamp, quarter_hour_floor
from flatload.operators.normalize import ntz_literal
from flatload.operators.quality import newest_first
from flatload.session import run_folder
from flatload.sinks.files import write_parquet

CYCLE = dt.timedelta(minutes=15)

# Columns that identify one posting; the id and ingestion time do not.
POSTING_COLUMNS = (
    "serialnumber", "postingdate", "outboundapiname", "eventtype",
    "location", "stonumber", "materialcode", "details",
)


def events_in_cycle(events: DataFrame, run_time: dt.datetime, posted: str = "postingdate",
                    ingested: str = "ingested_at") -> DataFrame:
    """Events of the cycle [run_time - 15 min, run_time) that were ingested by ``run_time``."""
    start, end = ntz_literal(run_time - CYCLE), ntz_literal(run_time)
    return events.where(
        (F.col(posted) >= start) & (F.col(posted) < end) & (F.col(ingested) <= end)
    )


def cycle_end(ts: str | Column) -> Column:
    """End of the clock quarter hour holding ``ts`` (10:07 gives 10:15)."""
    return quarter_hour_floor(ts) + F.expr("INTERVAL 15 MINUTES")


def missed_by_cycle(events: DataFrame, posted: str = "postingdate", ingested: str = "ingested_at") -> DataFrame:
    """Events ingested after the run of the quarter-hour cycle holding their posting time.

    Adds ``cycle_end`` (the run time E) and ``file_date`` (E - 15 minutes as
    ``yyyyMMddHHmmss``). Events without a posting time are in no cycle.
    """
    end = cycle_end(posted)
    return (
        events.where(F.col(posted).isNotNull())
        .withColumn("cycle_end", end)
        .where(F.col(ingested) > F.col("cycle_end"))
        .withColumn("file_date", format_file_stamp(F.col("cycle_end") - F.expr("INTERVAL 15 MINUTES")))
    )


def collapse_double_postings(events: DataFrame, id_column: str = "history_id",
                             same: Sequence[str] = POSTING_COLUMNS) -> DataFrame:
    """One row per posting: the columns in ``same``, the smallest id and ``postings``.

    Rows equal in every column of ``same`` (NULL equal to NULL) are one
    posting. A grouped aggregation; hot groups are pre-combined map-side.
    """
    return events.groupBy(*same).agg(
        F.min(id_column).alias(id_column), F.count(F.lit(1)).alias("postings")
    )


def approx_distinct_per_group(events: DataFrame, group: str, value: str, size_log2: int = 14,
                              name: str = "approx_distinct") -> DataFrame:
    """Sketched estimate of distinct non-NULL ``value`` per ``group``.

    A sketch of 2^14 slots has a standard error below 1% and counts small groups
    exactly. Its size is fixed whatever the count, and partial sketches merge
    map-side, so a hot group costs no more than others.
    """
    sketch = F.hll_sketch_agg(value, F.lit(size_log2))
    return events.groupBy(group).agg(F.coalesce(F.hll_sketch_estimate(sketch), F.lit(0)).cast("double").alias(name))


def latest_state(events: DataFrame, key: Sequence[str], time_column: str, id_column: str,
                 columns: Sequence[str]) -> DataFrame:
    """Per key, the ``columns`` of its latest event (ties to the greatest id).

    A ``min_by`` aggregation, so a key with very many events is reduced in
    every task before the shuffle.
    """
    rank = F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(newest_first(time_column))],
                    (-F.col(id_column)).alias("_id"))
    payload = F.struct(*[F.col(c) for c in columns])
    best = events.groupBy(*key).agg(F.min_by(payload, rank).alias("_s"))
    return best.select(*key, *[F.col(f"_s.{c}").alias(c) for c in columns])


def stays(events: DataFrame, device: str, time: str, event_id: str, place: str) -> DataFrame:
    """Each device's stays: the longest runs of its successive events at one place.

    Gives the device, ``stay_number`` from 1, the place, ``arrived_at``, ``last_seen_at``,
    ``left_at`` (the next arrival elsewhere, NULL for the last stay) and ``event_count``.
    Undated events are ignored. Events are sorted across all tasks. Each task numbers the
    stays that begin in it, and one row per task and device carries the count on, so a
    device with a large share of all events is not gathered in one task.
    """
    spark = events.sparkSession
    dated = events.where(F.col(time).isNotNull()).select(device, F.col(time).alias("at"), F.col(event_id).alias("id"), F.col(place).alias("place"))
    ordered = dated.repartitionByRange(device, "at", "id").sortWithinPartitions(device, "at", "id")
    path = f"{run_folder(spark, 'stays')}/ordered"
    write_parquet(ordered.select("*", F.spark_partition_id().alias("task"), F.monotonically_increasing_id().alias("row")), path)
    ordered = spark.read.parquet(path)

    here = Window.partitionBy("task", device).orderBy("row")
    # The first event of a task begins a stay unless the task before ended at the same place.
    begins = F.coalesce(F.lag("place").over(here) != F.col("place"), F.lit(False)).cast("long")
    numbered = ordered.withColumn("begins", begins).withColumn("number", F.sum("begins").over(here))
    tasks = numbered.groupBy("task", device).agg(
        F.max("number").alias("more"), F.min_by("place", "row").alias("first"), F.max_by("place", "row").alias("last"))
    across = Window.partitionBy(device).orderBy("task")
    moved = F.coalesce(F.lag("last").over(across) != F.col("first"), F.lit(True)).cast("long")
    tasks = tasks.withColumn("moved", moved).select("task", device, (F.sum(F.col("moved") + F.col("more")).over(across) - F.col("more")).alias("before"))
    found = numbered.join(tasks, ["task", device]).groupBy(device, (F.col("number") + F.col("before")).cast("int").alias("stay_number")).agg(
        F.any_value("place").alias(place), F.min("at").alias("arrived_at"), F.max("at").alias("last_seen_at"), F.count("*").alias("event_count"))
    following = found.select(device, (F.col("stay_number") - 1).alias("stay_number"), F.col("arrived_at").alias("left_at"))
    return found.join(following, [device, "stay_number"], "left").select(
        device, "stay_number", place, "arrived_at", "last_seen_at", "left_at", "event_count")

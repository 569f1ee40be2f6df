"""Structured Streaming jobs over change feeds, device events and arriving files.

Every job keeps its progress in a checkpoint folder, so a restart resumes
after the last committed micro-batch: the source offsets (or processed file
list) come from the checkpoint and each batch's output is written to a
folder named by its batch id in overwrite mode. A batch that is replayed
after a failure therefore rewrites the same output instead of adding to it,
which gives exactly-once results on top of Spark's at-least-once replay.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flatload.functions.columns import quarter_hour_floor
from flatload.operators.scan import running_max_before
from flatload.sinks.files import read_if_there

log = logging.getLogger(__name__)


def run_available(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str,
                  output_mode: str = "append", trigger: dict | None = None) -> None:
    """Run ``handler`` on each micro-batch until the data available now is processed.

    ``trigger`` defaults to ``availableNow``; pass e.g. ``{"processingTime":
    "1 minute"}`` for a job that keeps running (it then returns at once and
    runs in the background).
    """
    writer = (
        stream.writeStream.foreachBatch(handler)
        .outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
    )
    query = writer.start()
    if not trigger:
        query.awaitTermination()


def write_batch(df: DataFrame, root: str, batch_id: int) -> None:
    """Write one batch's output to ``root/batch_id=<id>``, replacing any earlier attempt."""
    df.write.mode("overwrite").parquet(f"{root.rstrip('/')}/batch_id={batch_id}")


def previous_batch(spark: SparkSession, root: str, batch_id: int) -> DataFrame | None:
    """What the batch before ``batch_id`` wrote under ``root``, or None for the first batch.

    Only that batch's folder is read, however long the stream has run.
    """
    return spark.read.parquet(f"{root}/batch_id={batch_id - 1}") if batch_id else None


def last_batch(spark: SparkSession, root: str) -> int:
    """The number of the last batch that wrote under ``root``; -1 before the first.

    Batches are numbered without gaps, so a few probes find the last one among any number.
    All of them must still be there.
    """
    there = lambda batch_id: read_if_there(spark, f"{root}/batch_id={batch_id}") is not None
    first_missing = 1
    while there(first_missing - 1):
        first_missing *= 2
    low, high = first_missing // 2 - 1, first_missing - 1
    while high - low > 1:
        middle = (low + high) // 2
        low, high = (middle, high) if there(middle) else (low, middle)
    return low


# -- latest change per key ---------------------------------------------------

#: Batches after which the update sets are folded into a snapshot.
COMPACT_EVERY = 100


def upsert_changes(stream: DataFrame, key: Sequence[str], time_column: str, id_column: str,
                   values: Sequence[str], table_root: str, checkpoint: str, trigger: dict | None = None,
                   compact_every: int = COMPACT_EVERY) -> None:
    """Keep ``table_root`` up to date with the latest change per key from ``stream``.

    Each batch is reduced on its own to the latest change of the keys it touches
    (greatest time, then greatest id) and written as one update set. ``current_rows``
    resolves the update sets to one row per key, so a change that arrives after a newer
    one never replaces it and a repeated delivery changes nothing. Every
    ``compact_every`` batches the update sets are folded into a snapshot.
    """
    latest = F.max(F.struct(F.col(time_column), F.col(id_column), *[F.col(v) for v in values])).alias("latest")

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.groupBy(*key).agg(latest), f"{table_root}/updates", batch_id)
        if (batch_id + 1) % compact_every == 0:
            compact_updates(batch.sparkSession, table_root, key, batch_id)

    run_available(stream, handle, checkpoint, trigger=trigger)


def _resolved(spark: SparkSession, table_root: str, key: Sequence[str], upto: int) -> DataFrame:
    # The newest snapshot of an earlier batch, and the update sets from there to ``upto``.
    snapshots, since = read_if_there(spark, f"{table_root}/snapshots"), -1
    if snapshots is not None:
        since = snapshots.where(F.col("upto") < upto).agg(F.coalesce(F.max("upto"), F.lit(-1))).first()[0]
    rows = spark.read.parquet(*[f"{table_root}/updates/batch_id={i}" for i in range(since + 1, upto + 1)])
    if since >= 0:
        rows = rows.unionByName(spark.read.parquet(f"{table_root}/snapshots/upto={since}"))
    return rows.groupBy(*key).agg(F.max("latest").alias("latest"))


def _last_batch(spark: SparkSession, table_root: str) -> int:
    # Update sets that a snapshot holds may have been deleted, so they are listed, not probed.
    return spark.read.parquet(f"{table_root}/updates").agg(F.coalesce(F.max("batch_id"), F.lit(-1))).first()[0]


def current_rows(spark: SparkSession, table_root: str, key: Sequence[str]) -> DataFrame:
    """One row per key: its latest change, from the newest snapshot and the update sets after it."""
    return _resolved(spark, table_root, key, _last_batch(spark, table_root)).select(*key, "latest.*")


def compact_updates(spark: SparkSession, table_root: str, key: Sequence[str], upto: int | None = None) -> int:
    """Fold the update sets up to batch ``upto`` (default: all) into a new snapshot; returns that batch.

    Reads then take the newest snapshot and only the update sets after it,
    so their cost stays bounded by the number of keys plus recent changes,
    not by the length of the stream's history. Safe to run while the stream
    runs: update sets written later are simply not folded yet.
    """
    upto = _last_batch(spark, table_root) if upto is None else upto
    _resolved(spark, table_root, key, upto).write.mode("overwrite").parquet(f"{table_root}/snapshots/upto={upto}")
    return upto


# -- late arrivals -------------------------------------------------------------

def late_changes(changes: DataFrame, arrival: str, event: str, id_column: str, delay: dt.timedelta,
                 carry: Column | None = None) -> DataFrame:
    """Changes whose event time is more than ``delay`` behind the feed's watermark at arrival.

    The watermark seen by a change is the greatest event time among changes
    that arrived strictly earlier, minus ``delay``. ``carry`` adds the
    greatest event time of earlier batches, as a column over ``arrival``.
    Adds ``watermark``; copies of a change count once.
    """
    seen = running_max_before(changes, arrival, event, "_seen")
    joined = changes.join(seen, arrival, "left")
    before = F.greatest(F.col("_seen"), carry) if carry is not None else F.col("_seen")
    watermark = before - F.lit(delay)
    return (
        joined.withColumn("watermark", watermark)
        .where(F.col(event) < F.col("watermark"))
        .drop("_seen")
        .dropDuplicates([id_column])
    )


def late_change_stream(stream: DataFrame, arrival: str, event: str, id_column: str, delay: dt.timedelta,
                       columns: Sequence[str], root: str, checkpoint: str) -> None:
    """Write the late changes of each batch to ``root/late`` (a side output).

    The feed arrives in ``arrival`` order. Between batches the job carries,
    in ``root/progress``, the last arrival time seen, the greatest event time
    of strictly earlier arrivals and the greatest event time at that last
    arrival time, so a change's watermark accounts for every earlier batch.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        progress = previous_batch(spark, f"{root}/progress", batch_id)
        prev = progress.first() if progress is not None else None
        if prev is None:
            carry = None
        else:
            last = ts_literal(prev["last_arrival"], batch.schema[arrival].dataType)
            at_last = ts_literal(prev["max_at_last"], batch.schema[event].dataType)
            before_last = ts_literal(prev["max_before_last"], batch.schema[event].dataType)
            carry = F.when(F.col(arrival) > last, F.greatest(before_last, at_last)).otherwise(before_last)
        late = late_changes(batch, arrival, event, id_column, delay, carry)
        write_batch(late.select(*columns, "watermark"), f"{root}/late", batch_id)

        r = _max(batch.agg(F.max(arrival)).first()[0], prev["last_arrival"] if prev is not None else None)
        r_lit = ts_literal(r, batch.schema[arrival].dataType)
        agg = batch.agg(
            F.max(F.when(F.col(arrival) < r_lit, F.col(event))).alias("before"),
            F.max(F.when(F.col(arrival) == r_lit, F.col(event))).alias("at"),
        ).first()
        before, at = agg["before"], agg["at"]
        if prev is not None:
            if prev["last_arrival"] is not None and prev["last_arrival"] < r:
                before = _max(before, prev["max_before_last"], prev["max_at_last"])
            else:
                before = _max(before, prev["max_before_last"])
                at = _max(at, prev["max_at_last"])
        state = spark.createDataFrame(
            [(r, before, at)],
            f"last_arrival {batch.schema[arrival].dataType.simpleString()}, "
            f"max_before_last {batch.schema[event].dataType.simpleString()}, "
            f"max_at_last {batch.schema[event].dataType.simpleString()}",
        )
        write_batch(state, f"{root}/progress", batch_id)

    run_available(stream, handle, checkpoint)


def ts_literal(value: dt.datetime | None, dtype) -> Column:
    """A timestamp literal built from its text, so no Python or session time zone applies."""
    if value is None:
        return F.lit(None).cast(dtype)
    return F.lit(value.isoformat(sep=" ")).cast(dtype)


def _max(*values):
    present = [v for v in values if v is not None]
    return max(present) if present else None


# -- quarter-hour event counts -------------------------------------------------

def counted_events(events: DataFrame, posted: str, ingested: str, lateness: dt.timedelta) -> DataFrame:
    """Events with their clock quarter hour, kept when ingested at most ``lateness`` after it ends."""
    start = quarter_hour_floor(posted)
    return (
        events.where(F.col(posted).isNotNull())
        .withColumn("window_start", start)
        .withColumn("window_end", start + F.expr("INTERVAL 15 MINUTES"))
        .where(F.col(ingested) <= F.col("window_end") + F.lit(lateness))
    )


def window_count_stream(stream: DataFrame, group: Column, posted: str, ingested: str, lateness: dt.timedelta,
                        root: str, checkpoint: str) -> None:
    """Count events per quarter hour of posting time and ``group``, accepting late events.

    A window is final once the stream, read in ingestion order, has passed its end plus
    the allowed lateness. Each batch adds its events to the windows that the batch
    before left open, and writes them to ``root/counts``, the final ones marked. So a
    batch reads only the open windows, not the stream's history. Should an event come
    after its window was final, out of ingestion order, it makes a further row there.
    """
    keys = ["window_start", "window_end", "api_group"]

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        counted = counted_events(batch, posted, ingested, lateness).withColumn("api_group", group)
        counts = counted.groupBy(*keys).agg(F.count(F.lit(1)).alias("event_count"))
        progress = previous_batch(spark, f"{root}/progress", batch_id)
        before = progress.first()["high_water"] if progress is not None else None
        earlier = previous_batch(spark, f"{root}/counts", batch_id)
        if earlier is not None:
            still_open = earlier.where("not is_final").drop("is_final")
            counts = counts.unionByName(still_open).groupBy(*keys).agg(F.sum("event_count").alias("event_count"))

        now = _max(before, batch.agg(F.max(ingested)).first()[0])
        ts_type = batch.schema[ingested].dataType
        passed = ts_literal(now - lateness if now is not None else None, ts_type)
        is_final = F.coalesce(F.col("window_end") < passed, F.lit(False))
        write_batch(counts.withColumn("is_final", is_final), f"{root}/counts", batch_id)
        write_batch(spark.createDataFrame([(now,)], f"high_water {ts_type.simpleString()}"), f"{root}/progress", batch_id)

    run_available(stream, handle, checkpoint)


def final_windows(spark: SparkSession, root: str) -> DataFrame:
    """Counts of the windows that no event can change any more."""
    return spark.read.parquet(f"{root}/counts").where("is_final").drop("is_final", "batch_id")


def window_totals(spark: SparkSession, root: str) -> DataFrame:
    """Counts per window and group over every batch so far, final or not."""
    counts = spark.read.parquet(f"{root}/counts")
    last = counts.agg(F.max("batch_id")).first()[0]
    return (
        counts.where(F.col("is_final") | (F.col("batch_id") == F.lit(last)))
        .groupBy("window_start", "window_end", "api_group")
        .agg(F.sum("event_count").cast("long").alias("event_count"))
    )

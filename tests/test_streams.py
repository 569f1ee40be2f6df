"""Streaming jobs: agreement with SQL, and the same result across batch splits and restarts."""

from __future__ import annotations

import os
import shutil

import duckdb
import pytest

from flatload.queries import streams as q
from flatload.queries.devices import rules
from flatload.functions.columns import recode_by_substring
from flatload.streaming import feeds
from tests.helpers import assert_same_rows, spark_rows

CASES = [
    (q.stream_order_changes, q.STREAM_ORDER_CHANGES_SQL),
    (q.stream_late_changes, q.STREAM_LATE_CHANGES_SQL),
    (q.stream_device_history_cycles, q.STREAM_DEVICE_HISTORY_CYCLES_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_stream_matches_sql(spark, request, folder, query, sql):
    base = request.getfixturevalue(folder)
    assert_same_rows(query(spark, base), sql, base)


@pytest.mark.parametrize("query,sql,table", [
    (q.stream_device_history_cycles, q.STREAM_DEVICE_HISTORY_CYCLES_SQL, "device_history"),
    (q.stream_late_changes, q.STREAM_LATE_CHANGES_SQL, "order_changes"),
    (q.stream_order_changes, q.STREAM_ORDER_CHANGES_SQL, "order_changes"),
])
def test_stream_of_a_table_in_many_files(spark, sf0001, scratch, query, sql, table):
    os.makedirs(f"{scratch}/{table}.parquet")
    split_by_arrival(sf0001, table, "ingested_at" if table == "device_history" else "received_at", 3, f"{scratch}/{table}.parquet")
    shutil.copy2(f"{sf0001}/recode_rules.parquet", scratch)
    # A table whose name starts the same is not part of the stream.
    shutil.copy2(f"{sf0001}/{table}.parquet", f"{scratch}/{table}_old.parquet")
    assert_same_rows(query(spark, scratch), sql, sf0001)


def split_by_arrival(base: str, table: str, order: str, parts: int, out: str) -> list[str]:
    """Write ``table`` as ``parts`` files in arrival order, oldest first (older modification times)."""
    con = duckdb.connect()
    n = con.execute(f"SELECT COUNT(*) FROM '{base}/{table}.parquet'").fetchone()[0]
    size = -(-n // parts)
    paths = []
    for i in range(parts):
        path = os.path.join(out, f"part-{i:04d}.parquet")
        con.execute(
            f"COPY (SELECT * FROM '{base}/{table}.parquet' ORDER BY {order} LIMIT {size} OFFSET {i * size}) "
            f"TO '{path}' (FORMAT PARQUET)"
        )
        os.utime(path, (1_000_000 + i, 1_000_000 + i))
        paths.append(path)
    return paths


def staged_stream(spark, folder: str, schema):
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(folder)


def test_order_changes_across_batches_and_restart(spark, sf001, scratch):
    prepared = os.path.join(scratch, "prepared")
    landing = os.path.join(scratch, "feed")
    os.makedirs(prepared)
    os.makedirs(landing)
    files = split_by_arrival(sf001, "order_changes", "received_at, change_id", 5, prepared)
    schema = q.read_table(spark, sf001, "order_changes").schema
    table, ckpt = os.path.join(scratch, "table"), os.path.join(scratch, "ckpt")
    # The first three files arrive, the job stops; the last two arrive and the job restarts.
    for path in files[:3]:
        shutil.copy2(path, landing)
    feeds.upsert_changes(staged_stream(spark, landing, schema), q.KEY, "changed_at", "change_id", ["status"], table, ckpt)
    for path in files[3:]:
        shutil.copy2(path, landing)
    feeds.upsert_changes(staged_stream(spark, landing, schema), q.KEY, "changed_at", "change_id", ["status"], table, ckpt)
    got = feeds.current_rows(spark, table, q.KEY).select(*q.KEY, "change_id", "changed_at", "status")
    assert_same_rows(got, q.STREAM_ORDER_CHANGES_SQL, sf001)
    batches = {r[0] for r in spark.read.parquet(f"{table}/updates").select("batch_id").distinct().collect()}
    assert batches == {0, 1, 2, 3, 4}


def test_compacted_updates_read_the_same(spark, sf001, scratch):
    prepared = os.path.join(scratch, "prepared")
    landing = os.path.join(scratch, "feed")
    os.makedirs(prepared)
    os.makedirs(landing)
    files = split_by_arrival(sf001, "order_changes", "received_at, change_id", 4, prepared)
    schema = q.read_table(spark, sf001, "order_changes").schema
    table, ckpt = os.path.join(scratch, "table"), os.path.join(scratch, "ckpt")
    for path in files[:2]:
        shutil.copy2(path, landing)
    feeds.upsert_changes(staged_stream(spark, landing, schema), q.KEY, "changed_at", "change_id", ["status"], table, ckpt)
    assert feeds.compact_updates(spark, table, q.KEY) == 1
    for path in files[2:]:
        shutil.copy2(path, landing)
    feeds.upsert_changes(staged_stream(spark, landing, schema), q.KEY, "changed_at", "change_id", ["status"], table, ckpt)
    got = feeds.current_rows(spark, table, q.KEY).select(*q.KEY, "change_id", "changed_at", "status")
    assert_same_rows(got, q.STREAM_ORDER_CHANGES_SQL, sf001)
    assert feeds.compact_updates(spark, table, q.KEY) == 3
    again = feeds.current_rows(spark, table, q.KEY).select(*q.KEY, "change_id", "changed_at", "status")
    assert_same_rows(again, q.STREAM_ORDER_CHANGES_SQL, sf001)


def test_scheduled_compaction_reads_the_same(spark, sf001, scratch):
    landing = os.path.join(scratch, "feed")
    os.makedirs(landing)
    split_by_arrival(sf001, "order_changes", "received_at, change_id", 5, landing)
    schema = q.read_table(spark, sf001, "order_changes").schema
    table = os.path.join(scratch, "table")
    feeds.upsert_changes(staged_stream(spark, landing, schema), q.KEY, "changed_at", "change_id", ["status"], table,
                         os.path.join(scratch, "ckpt"), compact_every=2)
    assert sorted(os.listdir(f"{table}/snapshots")) == ["upto=1", "upto=3"]
    # Update sets that a snapshot holds are not read again.
    for old in range(4):
        shutil.rmtree(f"{table}/updates/batch_id={old}")
    got = feeds.current_rows(spark, table, q.KEY).select(*q.KEY, "change_id", "changed_at", "status")
    assert_same_rows(got, q.STREAM_ORDER_CHANGES_SQL, sf001)


def test_late_changes_across_batches(spark, odd, scratch):
    landing = os.path.join(scratch, "feed")
    os.makedirs(landing)
    split_by_arrival(odd, "order_changes", "received_at, change_id", 4, landing)
    schema = q.read_table(spark, odd, "order_changes").schema
    cols = ["change_id", *q.KEY, "changed_at", "received_at"]
    feeds.late_change_stream(staged_stream(spark, landing, schema), "received_at", "changed_at", "change_id",
                             q.LATE_AFTER, cols, scratch, os.path.join(scratch, "ckpt"))
    got = spark.read.parquet(f"{scratch}/late").drop("batch_id").dropDuplicates(["change_id"]).select(*cols, "watermark")
    assert_same_rows(got, q.STREAM_LATE_CHANGES_SQL, odd)


def test_a_batch_reads_only_the_one_before(spark, scratch):
    for batch in range(3):
        feeds.write_batch(spark.range(batch + 1), scratch, batch)
    read = feeds.previous_batch(spark, scratch, 2)
    assert read.count() == 2 and all("batch_id=1" in f for f in read.inputFiles())
    assert feeds.previous_batch(spark, scratch, 0) is None


def test_device_cycles_across_batches(spark, sf001, scratch):
    landing = os.path.join(scratch, "feed")
    os.makedirs(landing)
    split_by_arrival(sf001, "device_history", "ingested_at, history_id", 4, landing)
    schema = q.read_table(spark, sf001, "device_history").schema
    group = recode_by_substring("outboundapiname", rules(spark, sf001))
    root = os.path.join(scratch, "out")
    feeds.window_count_stream(staged_stream(spark, landing, schema), group, "postingdate", "ingested_at",
                              q.LATE_AFTER, root, os.path.join(scratch, "ckpt"))
    assert_same_rows(feeds.window_totals(spark, root), q.STREAM_DEVICE_HISTORY_CYCLES_SQL, sf001)
    final = feeds.final_windows(spark, root)
    assert final.count() > 0
    # A window is emitted as final at most once, with its total count.
    emitted = spark_rows(final.groupBy("window_start", "api_group").count().where("count > 1"))
    assert emitted == []
    totals = {(r[0], r[2]): r[3] for r in spark_rows(feeds.window_totals(spark, root))}
    for r in spark_rows(final):
        assert totals[(r[0], r[2])] == r[3]

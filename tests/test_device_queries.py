"""Device-history queries and the column functions behind them."""

from __future__ import annotations

import datetime as dt

import duckdb
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flatload.functions import columns as C
from flatload.queries import devices as q
from tests.helpers import assert_same_rows, spark_rows

CASES = [
    (q.recode_by_substring, q.RECODE_BY_SUBSTRING_SQL),
    (q.cycle_number, q.CYCLE_NUMBER_SQL),
    (q.cycle_labels, q.CYCLE_LABELS_SQL),
    (q.hour_pair, q.HOUR_PAIR_SQL),
    (q.extract_device_history, q.EXTRACT_DEVICE_HISTORY_SQL),
    (q.export_current_cycle, q.EXPORT_CURRENT_CYCLE_SQL),
    (q.backfill_late_cycle_events, q.BACKFILL_LATE_CYCLE_EVENTS_SQL),
    (q.dedup_device_postings, q.DEDUP_DEVICE_POSTINGS_SQL),
    (q.extract_serialized_material, q.EXTRACT_SERIALIZED_MATERIAL_SQL),
    (q.extract_stock_on_hand, q.EXTRACT_STOCK_ON_HAND_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_query_matches_sql(spark, request, folder, query, sql):
    base = request.getfixturevalue(folder)
    assert_same_rows(query(spark, base), sql, base)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_approx_distinct_within_five_percent(spark, request, folder):
    base = request.getfixturevalue(folder)
    got = dict(spark_rows(q.approx_distinct_serials(spark, base)))
    exact = dict(
        duckdb.sql(
            f"SELECT location, COUNT(DISTINCT serialnumber) FROM '{base}/device_history.parquet' GROUP BY 1"
        ).fetchall()
    )
    assert set(got) == set(exact)
    for loc, n in exact.items():
        assert abs(got[loc] - n) <= 0.05 * n, (loc, got[loc], n)


def test_ingest_device_history_collapses_copies(spark, sf001):
    out = q.ingest_device_history(spark, sf001)
    raw = q.history(spark, sf001)
    assert out.agg(F.sum("postings")).first()[0] == raw.count()
    assert out.count() == q.dedup_device_postings(spark, sf001).count()


def _frame(spark, values):
    schema = T.StructType([T.StructField("ts", T.TimestampNTZType())])
    return spark.createDataFrame([(v,) for v in values], schema)


def test_time_cycle_edges(spark):
    stamps = [
        dt.datetime(2024, 1, 15, 10, 7, 30),
        dt.datetime(2024, 1, 15, 0, 15, 0),
        dt.datetime(2024, 1, 15, 0, 5, 0),
        dt.datetime(2024, 1, 15, 23, 59, 59),
        dt.datetime(2024, 3, 1, 0, 5, 0),
        dt.datetime(2024, 3, 1, 0, 5, 0, 999999),
        None,
    ]
    labels = C.cycle_labels("ts")
    rows = spark_rows(
        _frame(spark, stamps).select(
            C.cycle_number("ts"), labels["file_date"], labels["start_date"], labels["end_date"],
            labels["date_cycle"], C.hour_pair("ts"),
        )
    )
    assert rows == [
        (39, "20240115095230", "15-01-2024 09:52:30", "15-01-2024 10:07:30", "20240115", (9, 10)),
        (0, "20240115000000", "15-01-2024 00:00:00", "15-01-2024 00:15:00", "20240115", (0, 0)),
        (95, "20240114235000", "14-01-2024 23:50:00", "15-01-2024 00:05:00", "20240114", (0, 0)),
        (94, "20240115234459", "15-01-2024 23:44:59", "15-01-2024 23:59:59", "20240115", (22, 23)),
        (95, "20240229235000", "29-02-2024 23:50:00", "01-03-2024 00:05:00", "20240229", (0, 0)),
        (95, "20240229235000", "29-02-2024 23:50:00", "01-03-2024 00:05:00", "20240229", (0, 0)),
        (None, None, None, None, None, None),
    ]


def test_recode_cascade(spark):
    rules = [("CLICK", "PageView"), ("view", "Browse"), ("sign", "Account"), (".", "Dotted")]
    df = spark.createDataFrame([("click",), ("signup",), ("a.b",), ("error",), (None,), (" Click ",)], "v string")
    got = [r[0] for r in df.select(C.recode_by_substring("v", rules)).collect()]
    assert got == ["Browse", "Account", "Dotted", "error", None, "Browse"]
    empty_match = spark.createDataFrame([("x",), (None,)], "v string")
    assert [r[0] for r in empty_match.select(C.recode_by_substring("v", [("", "All")])).collect()] == ["All", None]


def test_cycle_export_window(spark):
    from flatload.operators import devices

    run = dt.datetime(2024, 6, 15, 10, 7, 30)
    schema = "history_id long, postingdate timestamp_ntz, ingested_at timestamp_ntz"
    rows = [
        (1, dt.datetime(2024, 6, 15, 9, 52, 30), dt.datetime(2024, 6, 15, 9, 53)),  # start included
        (2, dt.datetime(2024, 6, 15, 10, 7, 30), dt.datetime(2024, 6, 15, 10, 7, 30)),  # end excluded
        (3, dt.datetime(2024, 6, 15, 10, 0), dt.datetime(2024, 6, 15, 10, 7, 30)),  # ingested at run time
        (4, dt.datetime(2024, 6, 15, 10, 0), dt.datetime(2024, 6, 15, 10, 7, 31)),  # too late
        (5, None, dt.datetime(2024, 6, 15, 10, 0)),
    ]
    got = devices.events_in_cycle(spark.createDataFrame(rows, schema), run).select("history_id").collect()
    assert sorted(r[0] for r in got) == [1, 3]


def test_cycle_functions_ignore_the_session_time_zone(spark):
    # 02:07:30 on 2024-03-10 does not exist in New York (clocks jump from 02:00 to 03:00).
    stamps = [dt.datetime(2024, 3, 10, 2, 7, 30, 250000), dt.datetime(2024, 11, 3, 1, 44, 59)]
    labels = C.cycle_labels("ts")
    cols = [C.cycle_number("ts"), C.quarter_hour_floor("ts"), labels["file_date"], labels["end_date"],
            C.hour_pair("ts")]
    utc = spark_rows(_frame(spark, stamps).select(*cols))
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        other = spark_rows(_frame(spark, stamps).select(*cols))
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert other == utc
    assert utc[0] == (7, dt.datetime(2024, 3, 10, 2, 0), "20240310015230", "10-03-2024 02:07:30", (1, 2))

"""End-to-end jobs: SQL agreement, round trips, reconciliation laws and reruns."""

from __future__ import annotations

import collections
import datetime as dt

import pytest
from pyspark.sql import functions as F

from flatload.plans import load
from flatload.queries import jobs as q
from flatload.queries import nested, read_table
from flatload.sinks.targets import ParquetTarget
from flatload.spec import TRANSFER_ORDER as SPEC
from tests.helpers import assert_same_rows, duckdb_rows, spark_rows

CASES = [
    (q.snapshot_nested_source, q.SNAPSHOT_NESTED_SOURCE_SQL),
    (q.stage_nested_to_files, q.STAGE_NESTED_TO_FILES_SQL),
    (q.job_extract, q.JOB_EXTRACT_SQL),
    (q.check_not_null, q.CHECK_NOT_NULL_SQL),
    (q.check_max_length, q.CHECK_MAX_LENGTH_SQL),
    (q.quarantine_before_load, q.QUARANTINE_BEFORE_LOAD_SQL),
    (q.incremental_extract_since_mark, q.INCREMENTAL_EXTRACT_SINCE_MARK_SQL),
    (q.sink_parquet_partitioned, q.SINK_PARQUET_PARTITIONED_SQL),
    (q.sink_csv_gzip, q.SINK_CSV_GZIP_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_query_matches_sql(spark, request, folder, query, sql):
    base = request.getfixturevalue(folder)
    assert_same_rows(query(spark, base), sql, base)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_direct_and_staged_routes_agree(spark, request, folder):
    base = request.getfixturevalue(folder)
    rows = {r[0]: r[1:] for r in spark_rows(q.compare_direct_and_staged(spark, base))}
    counts = dict(duckdb_rows(nested.ROW_COUNT_REPORT_SQL, base))
    assert set(rows) == set(SPEC.table_names())
    for name, (direct, staged, only_direct, only_staged) in rows.items():
        assert (direct, staged, only_direct, only_staged) == (counts[name], counts[name], 0, 0), name


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_job_migrate_reconciles(spark, request, folder):
    base = request.getfixturevalue(folder)
    report = {r[0]: r[1:] for r in spark_rows(q.job_migrate(spark, base))}
    counts = dict(duckdb_rows(nested.ROW_COUNT_REPORT_SQL, base))
    rejected = collections.Counter(r[0] for r in duckdb_rows(q.QUARANTINE_BEFORE_LOAD_SQL, base))
    for name in SPEC.table_names():
        source, rej, target = report[name]
        assert source == counts[name]
        assert rej == rejected[name]
        assert source == rej + target


def test_reload_is_repeatable(spark, sf001, scratch):
    target = ParquetTarget(spark, scratch)
    target.replace(SPEC.parent_table, read_table(spark, sf001, "loaded_orders"))
    src = nested.read_source(spark, sf001)
    load.reload(src, SPEC, target)
    first = {t: sorted(spark_rows(target.read(t)), key=repr) for t in SPEC.table_names()}
    load.reload(src, SPEC, target)
    second = {t: sorted(spark_rows(target.read(t)), key=repr) for t in SPEC.table_names()}
    assert first == second
    counts = dict(duckdb_rows(nested.ROW_COUNT_REPORT_SQL, sf001))
    assert {t: len(v) for t, v in first.items()} == counts


def test_restartable_extract_skips_finished_and_rewrites_partial(spark, sf001, scratch):
    target = ParquetTarget(spark, scratch)
    src = nested.read_source(spark, sf001)
    # A stopped run: the parent half written, nothing recorded as finished.
    target.replace(SPEC.parent_table, src.select(*SPEC.target_columns).limit(50))
    assert load.restartable_extract(spark, src.limit(10), SPEC, target, "monday") == SPEC.table_names()
    assert load.restartable_extract(spark, src.limit(10), SPEC, target, "monday") == []
    # The next load starts anew, whatever the one before has finished.
    assert load.restartable_extract(spark, src, SPEC, target, "tuesday") == SPEC.table_names()
    counts = dict(duckdb_rows(nested.ROW_COUNT_REPORT_SQL, sf001))
    for t in SPEC.table_names():
        assert target.read(t).count() == counts[t]


def test_incremental_mark_advances(spark, sf001, scratch):
    src = nested.read_source(spark, sf001)
    start = dt.datetime(2025, 1, 1)
    first = load.incremental_extract(spark, src, SPEC, scratch, "lastupdateddate", start)
    n_first = first.count()
    assert n_first > 0
    latest = src.agg(F.max("lastupdateddate")).first()[0]
    assert load.saved_mark(spark, ParquetTarget(spark, scratch), start) == latest
    second = load.incremental_extract(spark, src, SPEC, scratch, "lastupdateddate", start)
    assert second.count() == 0
    assert load.saved_mark(spark, ParquetTarget(spark, scratch), start) == latest


def test_partitioned_read_lists_one_folder(spark, sf001):
    listed = q.sink_parquet_partitioned(spark, sf001).inputFiles()
    assert listed and all(f"/created_day={q.PARTITION_READ_DAY}/" in path for path in listed)

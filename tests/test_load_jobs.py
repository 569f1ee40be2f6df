"""Loads from one snapshot, exact staging, and the command-line jobs built on them."""

from __future__ import annotations

import os
import threading

import pytest
from pyspark.sql import functions as F

from flatload.__main__ import main
from flatload.operators.changes import latest_per_key
from flatload.operators.normalize import form_tables
from flatload.operators.reports import formed_table_counts, table_counts
from flatload.plans import load, staging
from flatload.queries import read_table
from flatload.sinks import files
from flatload.sinks.targets import ParquetTarget
from flatload.spec import TRANSFER_ORDER as SPEC
from tests.helpers import spark_rows


class ChangingSource(ParquetTarget):
    """A target whose first write coincides with a change of the source."""

    def __init__(self, spark, root, source):
        super().__init__(spark, root)
        self.source, self.changed = source, False

    def append(self, table, df):
        super().append(table, df)
        if not self.changed:
            self.changed = True
            files.write_parquet(self.read(table).limit(1), self.source)


@pytest.mark.parametrize("job", [load.extract, load.reload])
def test_tables_agree_when_the_source_changes_during_the_load(spark, sf0001, scratch, job):
    nested = read_table(spark, sf0001, "transfer_orders")
    expected = spark_rows(formed_table_counts(nested, SPEC))
    source = os.path.join(scratch, "source")
    files.write_parquet(nested, source)
    target = ChangingSource(spark, os.path.join(scratch, "target"), source)
    job(spark.read.parquet(source), SPEC, target)
    assert target.changed
    assert spark_rows(table_counts({t: target.read(t) for t, _ in expected})) == expected


def test_staged_tables_are_ingested_unchanged(spark, sf0001, scratch):
    # Status texts made up for the test: the NULL marker, a line break, a backslash and empty text.
    odd_text = F.element_at(F.array(*map(F.lit, ["\\N", "two\nlines", "\\", ""])), (F.pmod(F.xxhash64("stonumber"), F.lit(4)) + 1).cast("int"))
    nested = read_table(spark, sf0001, "transfer_orders").withColumn("status", F.when(F.col("status").isNotNull(), odd_text))
    staged, target = os.path.join(scratch, "staged"), os.path.join(scratch, "target")
    staging.stage_tables(staging.staged_tables(nested, SPEC), staged)
    assert main(["ingest", "--exact", "--staged", staged, "--target", target]) == 0
    for name, table in form_tables(nested, SPEC, keep_empty=False).items():
        assert sorted(spark_rows(spark.read.parquet(f"{target}/{name}").select(*table.columns)), key=repr) == sorted(spark_rows(table), key=repr)


def test_restart_incremental_and_reconcile_from_the_command_line(spark, sf0001, scratch):
    source, target = os.path.join(sf0001, "transfer_orders.parquet"), os.path.join(scratch, "target")
    assert main(["restart", "--source", source, "--target", target, "--run", "monday"]) == 0
    assert main(["reconcile", "--source", source, "--target", target]) == 0
    few = os.path.join(scratch, "few")
    files.write_parquet(spark.read.parquet(source).limit(10), few)
    assert main(["reconcile", "--source", few, "--target", target]) == 1
    repaired = os.path.join(scratch, "repaired")
    assert main(["repair", "--source", few, "--loaded", target, "--target", repaired]) == 0
    assert main(["reconcile", "--source", few, "--target", repaired]) == 0
    assert main(["rollback", "--target", repaired, "--version", "1"]) == 0
    assert main(["reconcile", "--source", source, "--target", repaired]) == 0
    newer = os.path.join(scratch, "newer")
    for _ in range(2):
        assert main(["incremental", "--source", source, "--target", newer, "--since", "2025-01-01"]) == 0
    assert spark.read.parquet(f"{newer}/{load.MARK_TABLE}").count() == 2


def test_latest_change_takes_one_shuffle(spark, sf0001):
    feed = read_table(spark, sf0001, "order_changes")
    latest = latest_per_key(feed, SPEC.key, "changed_at", "change_id", ["status"])
    assert latest._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1


def test_one_folder_is_read(spark, scratch):
    table = spark.createDataFrame([(1, "a"), (2, "b")], "id int, day string")
    files.write_parquet(table, scratch, partition_by=["day"])
    schema = table.select("id").schema
    day = files.read_folder(spark, scratch, schema, "day", "a")
    assert spark_rows(day) == [(1,)] and all("day=a" in f for f in day.inputFiles())
    assert spark_rows(files.read_folder(spark, scratch, schema, "day", "c")) == []


def test_staged_tables_are_written_at_the_same_time(spark, monkeypatch):
    # Each write waits for the others to begin, and fails if they do not.
    others = threading.Barrier(3, timeout=20)
    monkeypatch.setattr(staging.files, "write_staging_csv", lambda *_, **__: others.wait())
    staging.stage_tables(dict.fromkeys("abc", spark.range(1)), "unused")

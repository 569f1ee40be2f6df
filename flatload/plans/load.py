"""Loading the formed tables into a target: direct, reload, restart, incremental.

Every load writes the parent before its children, so a child never lands
in the target without its parent, and every job reports what it reads back
from the target rather than what it meant to write.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flatload.operators.normalize import form_tables, ntz_literal
from flatload.operators.reports import table_counts
from flatload.session import run_folder, run_together
from flatload.sinks import files
from flatload.sinks.targets import ParquetTarget
from flatload.spec import NestedSpec

log = logging.getLogger(__name__)

PROGRESS_TABLE = "_load_progress"
MARK_TABLE = "_high_water_mark"


def snapshot(spark: SparkSession, nested: DataFrame, path: str) -> DataFrame:
    """Write one consistent columnar copy of the source and return it, read back.

    Every later table of a run reads this copy, so all of them see the same
    rows even when the live source changes, and each child table reads only
    its own list column from it. A lost executor re-reads the copy, not the
    live source.
    """
    files.write_parquet(nested, path)
    return spark.read.parquet(path)


def read_once(nested: DataFrame) -> DataFrame:
    """A snapshot of ``nested`` in a new run folder, so that all tables formed from it agree."""
    spark = nested.sparkSession
    return snapshot(spark, nested, f"{run_folder(spark, 'source')}/nested")


def load_tables(target, tables: dict[str, DataFrame], order: Sequence[str], mode: str = "append") -> None:
    """Write the first table of ``order``, the parent, then all others together: ``append`` or ``replace``."""
    write = target.append if mode == "append" else target.replace

    def load(name: str) -> None:
        log.info("loading %s (%s)", name, mode)
        write(name, tables[name])

    load(order[0])
    run_together([partial(load, name) for name in order[1:]])


def extract(nested: DataFrame, spec: NestedSpec, target) -> DataFrame:
    """Form the parent and child tables of ``nested``, load them parent first, and count them back.

    Result: ``table_name, record_count`` per table, counted from the target.
    """
    tables = form_tables(read_once(nested), spec, keep_empty=False)
    load_tables(target, tables, spec.table_names(), mode="append")
    return table_counts({t: target.read(t) for t in spec.table_names()})


def reload(nested: DataFrame, spec: NestedSpec, target) -> None:
    """Replace the target tables' contents with a fresh extract, keeping their definitions.

    Child tables are emptied before the parent (as foreign keys require),
    then the parent is written before the children. Running it again gives
    the same tables.
    """
    tables = form_tables(read_once(nested), spec, keep_empty=False)
    for name in reversed(spec.table_names()):
        target.replace(name, tables[name].limit(0))
    load_tables(target, tables, spec.table_names(), mode="append")


def finished_tables(spark: SparkSession, target, run: str) -> set[str]:
    """Tables that ``run`` has recorded as completely written."""
    if not target.exists(PROGRESS_TABLE):
        return set()
    rows = target.read(PROGRESS_TABLE).where(F.col("run") == run).select("table_name").distinct().collect()
    return {r["table_name"] for r in rows}


def restartable_extract(spark: SparkSession, nested: DataFrame, spec: NestedSpec, target, run: str) -> list[str]:
    """Load the formed tables so that a stopped run can be resumed without loss or repeats.

    ``run`` names the load, such as its snapshot's date: repeat the name to resume
    it, and use another for the next load. ``nested`` is the snapshot that belongs
    to the run, as a resumed run reads it again. Tables the run has finished are
    skipped; any other table is rewritten completely (whatever a stopped run left
    in it is replaced), then recorded as finished. The parent is written before the children. Returns the
    tables written by this run.
    """
    done = finished_tables(spark, target, run)
    tables = form_tables(nested, spec, keep_empty=False)
    written = []
    for name in spec.table_names():
        if name in done:
            log.info("skipping finished table %s", name)
            continue
        target.replace(name, tables[name])
        record = spark.range(1).select(F.lit(run).alias("run"), F.lit(name).alias("table_name"),
                                       F.current_timestamp().alias("finished_at"))
        target.append(PROGRESS_TABLE, record)
        written.append(name)
    return written


def repeated_keys(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """One row: the number of key values held by more than one row."""
    return (
        df.groupBy(*key).agg(F.count(F.lit(1)).alias("_n"))
        .agg(F.count_if(F.col("_n") > 1).cast("long").alias("repeated_keys"))
    )


def saved_mark(spark: SparkSession, target, initial: dt.datetime) -> dt.datetime:
    """The high-water mark saved by the last completed run, or ``initial`` before any."""
    if not target.exists(MARK_TABLE):
        return initial
    row = target.read(MARK_TABLE).agg(F.max_by("mark", "saved_at").alias("mark")).first()
    return row["mark"] if row and row["mark"] is not None else initial


def incremental_extract(spark: SparkSession, nested: DataFrame, spec: NestedSpec, root: str,
                        time_column: str, initial_mark: dt.datetime) -> DataFrame:
    """Extract only rows updated after the saved mark, then save the new mark.

    Rows with ``time_column`` strictly after the mark are formed into the
    tables and written to a folder named for that mark, so a run that stops
    and repeats the same selection overwrites its own partial output and
    earlier increments stay. Only after all tables are written is the new
    mark (the greatest selected time, or the old mark when nothing was
    selected) saved. Returns the selected parent rows as written.
    """
    state = ParquetTarget(spark, root)
    mark = saved_mark(spark, state, initial_mark)
    increment = ParquetTarget(spark, f"{root.rstrip('/')}/since={mark.strftime('%Y%m%d%H%M%S%f')}")
    selected = read_once(nested.where(F.col(time_column) > ntz_literal(mark)))
    tables = form_tables(selected, spec, keep_empty=False)
    load_tables(increment, tables, spec.table_names(), mode="replace")
    written = increment.read(spec.parent_table)
    new_mark = written.agg(F.max(time_column).alias("m")).first()["m"] or mark
    record = spark.range(1).select(ntz_literal(new_mark).alias("mark"),
                                   F.current_timestamp().alias("saved_at"))
    state.append(MARK_TABLE, record)
    log.info("high-water mark %s -> %s", mark, new_mark)
    return written


def reload_with_report(spark: SparkSession, nested: DataFrame, spec: NestedSpec, target) -> DataFrame:
    """Reload the target tables and report ``table_name, rows_before, record_count``.

    ``rows_before`` is what each table held before the reload (0 for a
    table that did not exist), ``record_count`` what it holds after, read
    back. The before-counts are taken (six numbers) before anything is
    replaced.
    """
    before = {}
    for name in spec.table_names():
        before[name] = target.read(name).count() if target.exists(name) else 0
    reload(nested, spec, target)
    after = table_counts({t: target.read(t) for t in spec.table_names()})
    before_df = spark.createDataFrame(list(before.items()), "table_name string, rows_before long")
    return before_df.join(after, "table_name").select("table_name", "rows_before", "record_count").orderBy("table_name")


def restart_with_report(spark: SparkSession, nested: DataFrame, spec: NestedSpec, target, run: str) -> DataFrame:
    """Resume the extract load ``run`` and report ``table_name, record_count, repeated_keys`` per table."""
    restartable_extract(spark, nested, spec, target, run)
    frames = []
    for name in spec.table_names():
        key = list(spec.key) if name == spec.parent_table else spec.child_key()
        df = target.read(name)
        counts = df.agg(F.count(F.lit(1)).cast("long").alias("record_count"))
        frames.append(
            counts.unionByName(repeated_keys(df, key), allowMissingColumns=True)
            .agg(F.max("record_count").alias("record_count"), F.max("repeated_keys").alias("repeated_keys"))
            .select(F.lit(name).alias("table_name"), "record_count", "repeated_keys")
        )
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out.orderBy("table_name")

"""Ingesting staged delimited files into the target tables.

The parent is de-duplicated by order key (latest update wins, then the
first staged copy) and conformed to its target columns; children drop
exact repeated rows. Tables are appended parent first, and the report
counts what was read from the files and what the target holds afterwards.
"""

from __future__ import annotations

import logging
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flatload.operators import quality
from flatload.operators.normalize import conform_to_target
from flatload.operators.reports import table_counts
from flatload.plans import staging
from flatload.plans.load import load_tables
from flatload.sources.delimited import lines_under, read_text_lines
from flatload.spec import NestedSpec

log = logging.getLogger(__name__)


def dedup_parent(parent_with_position: DataFrame, spec: NestedSpec, time_column: str = "lastupdateddate") -> DataFrame:
    """One staged parent row per key: the latest ``time_column``, then the first staged line."""
    order = [*quality.newest_first(time_column), F.col("file_path"), F.col("line_number")]
    columns = [f.name for f in spec.staged_schema().fields]
    return quality.keep_one_per_key(parent_with_position, spec.key, order, columns=columns)


def staged_rows(lines: DataFrame, spec: NestedSpec, root: str | None, sep: str = "|") -> dict[str, DataFrame]:
    """The six staged tables as read, before any de-duplication (parent with line positions)."""
    out = {spec.parent_table: staging.read_staged(lines, spec, spec.parent_table, root, sep, keep_position=True)}
    for child in spec.children:
        out[child.table] = staging.read_staged(lines, spec, child.table, root, sep)
    return out


def loadable(rows: dict[str, DataFrame], spec: NestedSpec) -> dict[str, DataFrame]:
    """The tables to load: the parent de-duplicated and conformed, children without exact copies."""
    out = {spec.parent_table: conform_to_target(dedup_parent(rows[spec.parent_table], spec), spec)}
    for child in spec.children:
        out[child.table] = quality.drop_exact_copies(rows[child.table])
    return out


def data_line_counts(lines: DataFrame, spec: NestedSpec, root: str | None) -> DataFrame:
    """``table_name, n``: data lines (not a file's first line, not empty) per staged table."""
    folder = (F.regexp_extract("file_path", "^" + re.escape(root.rstrip("/") + "/") + "([^/]+)/", 1)
              if root is not None else F.regexp_extract("file_path", r"/([^/]+)/[^/]+$", 1))
    data = lines.where((F.col("line_number") > 1) & (F.col("line") != ""))
    if root is not None:
        data = lines_under(data, root)
    return (
        data.select(folder.alias("table_name"))
        .where(F.col("table_name").isin(*spec.table_names()))
        .groupBy("table_name").agg(F.count(F.lit(1)).cast("long").alias("n"))
    )


REPORT_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("rows_read", T.LongType()),
    T.StructField("rows_loaded", T.LongType()),
    T.StructField("duplicates_removed", T.LongType()),
])


def ingest(spark: SparkSession, lines: DataFrame, spec: NestedSpec, root: str | None, target,
           sep: str = "|") -> DataFrame:
    """Load the six staged file sets into ``target``; report rows read, loaded and removed.

    A table's files are those under ``root/<TABLE>/``, or, with no ``root``,
    those in any folder named for the table.
    """
    rows = staged_rows(lines, spec, root, sep)
    load_tables(target, loadable(rows, spec), spec.table_names(), mode="append")
    # Every data line gives exactly one row, so rows read are counted from
    # the lines in one grouped pass, without parsing them again.
    counts = data_line_counts(lines, spec, root).select(
        "table_name", F.col("n").alias("rows_read"), F.lit(0).cast("long").alias("rows_loaded"))
    for name in spec.table_names():
        counts = counts.unionByName(
            target.read(name).agg(F.count(F.lit(1)).alias("n")).select(
                F.lit(name).alias("table_name"), F.lit(0).cast("long").alias("rows_read"), F.col("n").alias("rows_loaded"))
        )
    report = (
        counts.groupBy("table_name")
        .agg(F.sum("rows_read").cast("long").alias("rows_read"), F.sum("rows_loaded").cast("long").alias("rows_loaded"))
        .orderBy("table_name")
        .collect()
    )
    result = [(r["table_name"], r["rows_read"], r["rows_loaded"], r["rows_read"] - r["rows_loaded"]) for r in report]
    for name, read, loaded, removed in result:
        log.info("%s: read %d, loaded %d, duplicates removed %d", name, read, loaded, removed)
    return spark.createDataFrame(result, REPORT_SCHEMA)


def ingest_folder(spark: SparkSession, folder: str, spec: NestedSpec, target, sep: str = "|") -> DataFrame:
    """Ingest staged files under ``folder`` (one sub-folder per table) into ``target``.

    The files' lines are numbered per file in parallel (``read_text_lines``),
    so the parent's tie-break by file and line works on real files too.
    """
    lines = read_text_lines(spark, folder, recursiveFileLookup="true")
    return ingest(spark, lines, spec, None, target, sep)


def ingest_exact(spark: SparkSession, folder: str, spec: NestedSpec, target, sep: str = "|") -> DataFrame:
    """Ingest the files that ``staging.stage_tables`` wrote under ``folder``; report as ``ingest`` does.

    These files tell NULL from empty text and may hold line breaks within a value, so
    every value arrives as it was staged. Of parent rows with the same key and update
    time, the one with the smallest hash stays.
    """
    rows = staging.read_staged_files(spark, spec, folder, sep)
    parent = rows[spec.parent_table]
    order = [*quality.newest_first("lastupdateddate"), F.xxhash64(*parent.columns)]
    # Only what the target holds is shuffled, not the lists' text.
    kept = quality.keep_one_per_key(parent, spec.key, order, columns=spec.target_columns)
    tables = {spec.parent_table: conform_to_target(kept, spec)}
    for child in spec.children:
        tables[child.table] = quality.drop_exact_copies(rows[child.table])
    load_tables(target, tables, spec.table_names(), mode="append")
    read = table_counts(rows).withColumnRenamed("record_count", "rows_read")
    loaded = table_counts({t: target.read(t) for t in spec.table_names()}).withColumnRenamed("record_count", "rows_loaded")
    return read.join(loaded, "table_name").select(
        "table_name", "rows_read", "rows_loaded", (F.col("rows_read") - F.col("rows_loaded")).alias("duplicates_removed")
    ).orderBy("table_name")

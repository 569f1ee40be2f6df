"""Ingesting staged files as they arrive, each file exactly once.

The file stream source records every file it hands to a micro-batch in the
query's checkpoint, so after a stop and restart a file is never read again
and no file is skipped. A batch parses its files once and keeps their typed
rows as a set per table, written under the batch's number (replacing any
earlier attempt). Every ``MERGE_EVERY`` sets are merged into one of the next
level: one parent row per order key, child rows without exact repeats. So the
loaded tables are read from a few sets, however many batches there were, and
every row is rewritten once per level. A batch itself looks for no repeats: the
merge or the read that follows does so over several batches at once.
"""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flatload.operators import quality
from flatload.operators.normalize import conform_to_target
from flatload.operators.reports import table_counts
from flatload.plans.staging import staged_schema
from flatload.session import run_together
from flatload.sinks.files import read_if_there
from flatload.sources.delimited import number_lines, parse_delimited
from flatload.spec import NestedSpec
from flatload.streaming.feeds import last_batch, previous_batch, run_available, write_batch

#: Row sets of a level that are merged into one of the next.
MERGE_EVERY = 10

# The table of a staged file is the name of the folder holding it.
PARENT_FOLDER = r"/([^/]+)/[^/]+$"


def arriving_lines(spark: SparkSession, landing: str, files_per_batch: int | None = None) -> DataFrame:
    """A stream of staged text lines with their file and block, oldest files first."""
    reader = spark.readStream
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return (
        reader.option("recursiveFileLookup", "true")
        .text(landing)
        .select(
            F.col("_metadata.file_path").alias("file_path"),
            F.col("_metadata.file_block_start").alias("_block"),
            F.col("value").alias("line"),
        )
    )


def covering_sets(batches: int, merge_every: int = MERGE_EVERY) -> list[tuple[int, int]]:
    """The fewest row sets that hold the first ``batches`` batches: each one's level and last batch."""
    out, done, level = [], 0, 0
    while merge_every ** (level + 1) <= batches:
        level += 1
    while level >= 0:
        if done + merge_every**level <= batches:
            done += merge_every**level
            out.append((level, done - 1))
        else:
            level -= 1
    return out


def _reduced(rows: DataFrame, spec: NestedSpec, table: str) -> DataFrame:
    """The rows of a table that can still count: see ``loaded_tables``."""
    if table != spec.parent_table:
        return quality.drop_exact_copies(rows)
    order = [*quality.newest_first("lastupdateddate"), F.col("file_path"), F.col("line_number")]
    return quality.keep_one_per_key(rows, spec.key, order)


def _rows(spark: SparkSession, root: str, table: str, sets: list[tuple[int, int]]) -> DataFrame | None:
    found = [read_if_there(spark, f"{root}/rows/{table}/level={level}/batch_id={last}") for level, last in sets]
    found = [rows for rows in found if rows is not None]
    return reduce(DataFrame.unionByName, found) if found else None


def ingest_arriving_files(spark: SparkSession, landing: str, spec: NestedSpec, root: str, checkpoint: str,
                          table_pattern: str = PARENT_FOLDER, files_per_batch: int | None = None,
                          trigger: dict | None = None, sep: str = "|", merge_every: int = MERGE_EVERY) -> None:
    """Parse each batch of newly arrived files into typed rows under ``root``.

    ``root/files`` keeps the number of files so far, per table. ``merge_every`` must stay
    the same for a ``root``.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        raw = batch.select("file_path", "_block", F.monotonically_increasing_id().alias("_rid"), "line")
        lines = number_lines(raw).withColumn("table_name", F.regexp_extract("file_path", table_pattern, 1)).persist()
        arrived = lines.where("line_number = 1").groupBy("table_name").agg(F.count("*").alias("files")).collect()

        def load(table: str) -> None:
            if table in {r["table_name"] for r in arrived}:
                rows = parse_delimited(lines.where(F.col("table_name") == table), staged_schema(spec, table), sep,
                                       keep_position=table == spec.parent_table)
                write_batch(rows, f"{root}/rows/{table}/level=0", batch_id)
            level, span = 1, merge_every
            while (batch_id + 1) % span == 0:
                step = span // merge_every
                merged = _rows(session, root, table, [(level - 1, batch_id - i * step) for i in range(merge_every)])
                if merged is not None:
                    write_batch(_reduced(merged, spec, table), f"{root}/rows/{table}/level={level}", batch_id)
                level, span = level + 1, span * merge_every

        run_together([partial(load, table) for table in spec.table_names()])
        files = session.createDataFrame(arrived, "table_name string, files long")
        before = previous_batch(session, f"{root}/files", batch_id)
        files = files if before is None else files.unionByName(before)
        write_batch(files.groupBy("table_name").agg(F.sum("files").alias("files")), f"{root}/files", batch_id)
        lines.unpersist()

    run_available(arriving_lines(spark, landing, files_per_batch), handle, checkpoint, trigger=trigger)


def loaded_tables(spark: SparkSession, spec: NestedSpec, root: str, merge_every: int = MERGE_EVERY) -> dict[str, DataFrame]:
    """The tables as loaded from every file recorded so far.

    The parent keeps one row per order key (latest update, then first staged); children drop
    exact repeats, across files. No file is parsed again.
    """
    sets = covering_sets(last_batch(spark, f"{root}/files") + 1, merge_every)

    def table(name: str) -> DataFrame:
        rows = _rows(spark, root, name, sets)
        return spark.createDataFrame([], staged_schema(spec, name)) if rows is None else _reduced(rows, spec, name)

    tables = {name: table(name) for name in spec.table_names()}
    return tables | {spec.parent_table: conform_to_target(tables[spec.parent_table], spec)}


def ingest_report(spark: SparkSession, spec: NestedSpec, root: str, merge_every: int = MERGE_EVERY) -> DataFrame:
    """``table_name, files_processed, rows_loaded`` per table."""
    counts = table_counts(loaded_tables(spark, spec, root, merge_every))
    files = previous_batch(spark, f"{root}/files", last_batch(spark, f"{root}/files") + 1)
    files = spark.createDataFrame([], "table_name string, files long") if files is None else files
    return counts.join(files, "table_name", "left").select(
        "table_name", F.coalesce("files", F.lit(0)).alias("files_processed"), F.col("record_count").alias("rows_loaded")
    ).orderBy("table_name")

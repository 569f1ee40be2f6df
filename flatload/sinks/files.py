"""File sinks: Parquet and gzip delimited staging files."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# CSV settings that make a staging write and read an exact round trip:
# NULL is written as \N so that '' stays distinct from NULL, quotes escape by
# doubling, white space is never trimmed, timestamps keep microseconds, and
# reads accept quoted line breaks. Text that starts with a backslash gets
# another one in front, so that no text looks like the NULL marker.
STAGING_CSV = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "\\N",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "multiLine": "true",
    "mode": "FAILFAST",
}

# Gzip files cannot be split on read, so bound each file's size.
DEFAULT_RECORDS_PER_FILE = 1_000_000


def write_parquet(
    df: DataFrame,
    path: str,
    mode: str = "overwrite",
    partition_by: list[str] | None = None,
    compression: str = "snappy",
    max_records_per_file: int | None = None,
    few_folders: bool = False,
) -> None:
    """Write ``df`` as compressed Parquet; ``overwrite`` replaces the folder's contents.

    With ``partition_by`` each distinct value gets its own folder, so a read
    filtered on that column lists only the matching folders. ``few_folders`` says
    that there are few of them, so that ``df`` is evaluated only once.
    """
    if partition_by and few_folders:
        # Each folder's rows are gathered by hash, and adaptive execution splits a large
        # folder over several tasks. Finding balanced ranges would evaluate all rows first.
        df = df.hint("rebalance", *partition_by)
    elif partition_by:
        # Range-partition on the folder columns, then on a hash of the whole
        # row: each task writes a few neighbouring folders (about one file per
        # folder instead of one per task and folder), and a folder holding a
        # large share of the rows is still split across several tasks. The
        # hash is deterministic, so a retried task writes the same rows.
        # The task count is the session's shuffle parallelism, stated
        # explicitly so that adaptive execution does not merge small ranges:
        # with many small folders (say one per quarter hour) a merged range
        # would leave one task creating thousands of files one after another.
        tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        df = df.repartitionByRange(
            tasks, *[F.col(c) for c in partition_by], F.xxhash64(*[F.col(c) for c in df.columns])
        )
    writer = df.write.mode(mode).option("compression", compression)
    if max_records_per_file:
        writer = writer.option("maxRecordsPerFile", max_records_per_file)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def read_if_there(spark: SparkSession, path: str, schema: T.StructType | None = None, **options) -> DataFrame | None:
    """The Parquet files under ``path``, or None when there are none. Any other fault is raised."""
    reader = spark.read.options(**options)
    if schema is not None:
        reader = reader.schema(schema)
    try:
        return reader.parquet(path)
    except AnalysisException as error:
        if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return None


def read_folder(spark: SparkSession, path: str, schema: T.StructType, column: str, value: object) -> DataFrame:
    """The rows of one folder of a table written with ``partition_by=[column]``.

    Only that folder is listed. Without such a folder there are no rows.
    """
    found = read_if_there(spark, f"{path}/{column}={value}", schema, basePath=path)
    return spark.createDataFrame([], schema) if found is None else found.select(*schema.names)


def _change_strings(df: DataFrame, change: Callable[[Column], Column]) -> DataFrame:
    return df.select(*[
        change(F.col(f.name)).alias(f.name) if isinstance(f.dataType, T.StringType) else F.col(f.name)
        for f in df.schema.fields
    ])


def write_staging_csv(
    df: DataFrame,
    path: str,
    sep: str = "|",
    mode: str = "overwrite",
    compression: str = "gzip",
    max_records_per_file: int = DEFAULT_RECORDS_PER_FILE,
) -> None:
    """Write delimited staging files with a header line in every file."""
    (
        _change_strings(df, lambda c: F.when(c.startswith("\\"), F.concat(F.lit("\\"), c)).otherwise(c))
        .write.mode(mode)
        .options(**{k: v for k, v in STAGING_CSV.items() if k not in ("multiLine", "mode")})
        .option("sep", sep)
        .option("compression", compression)
        .option("maxRecordsPerFile", max_records_per_file)
        .csv(path)
    )


def read_staging_csv(spark: SparkSession, path: str, schema: T.StructType, sep: str = "|") -> DataFrame:
    """Read files written by ``write_staging_csv`` back into ``schema``."""
    staged = spark.read.schema(schema).options(**STAGING_CSV).option("sep", sep).csv(path)
    return _change_strings(staged, lambda c: F.when(c.startswith("\\"), F.substr(c, F.lit(2))).otherwise(c))

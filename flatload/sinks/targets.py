"""Target stores: where a job loads its tables.

A target holds named tables and supports the few operations a load needs:
append, replace (keeping the table's definition), create, read back and
exists. Jobs take either kind.
``ParquetTarget`` keeps each table as a Parquet folder on a shared file
system; ``JdbcTarget`` keeps them in a relational database.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from flatload.sinks import files, jdbc


class ParquetTarget:
    """Tables as Parquet folders under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def append(self, table: str, df: DataFrame) -> None:
        files.write_parquet(df, self.path(table), mode="append")

    def replace(self, table: str, df: DataFrame) -> None:
        files.write_parquet(df, self.path(table), mode="overwrite")

    def create(self, table: str, schema: T.StructType) -> None:
        """Create an empty table with ``schema`` (replacing any contents)."""
        self.replace(table, self.spark.createDataFrame([], schema))

    def read(self, table: str, schema: T.StructType | None = None) -> DataFrame:
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(self.path(table))

    def exists(self, table: str) -> bool:
        return files.read_if_there(self.spark, self.path(table)) is not None


class JdbcTarget:
    """Tables in a relational database reached over JDBC."""

    def __init__(self, spark: SparkSession, url: str, options: dict[str, str] | None = None,
                 schema: str | None = None, connections: int = jdbc.DEFAULT_CONNECTIONS,
                 batch_size: int = jdbc.DEFAULT_BATCH_SIZE):
        self.spark = spark
        self.url = url
        self.options = options or {}
        self.schema = schema
        self.connections = connections
        self.batch_size = batch_size

    def name(self, table: str) -> str:
        return jdbc.qualified(table, self.schema)

    def append(self, table: str, df: DataFrame) -> None:
        jdbc.append(df, self.url, self.name(table), self.options, self.connections, self.batch_size)

    def replace(self, table: str, df: DataFrame) -> None:
        jdbc.overwrite_keep_definition(df, self.url, self.name(table), self.options,
                                       self.connections, self.batch_size)

    def read(self, table: str, schema: T.StructType | None = None) -> DataFrame:
        return jdbc.read_table(self.spark, self.url, self.name(table), self.options)

    def create(self, table: str, schema: T.StructType) -> None:
        """Create an empty table with ``schema``, or empty an existing one keeping its definition."""
        self.replace(table, self.spark.createDataFrame([], schema))

    def exists(self, table: str) -> bool:
        try:
            self.read(table).schema
        except Exception:  # a missing table surfaces as the database driver's SQL error
            return False
        return True

"""Reading a nested table: a wide-column store export or its columnar snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_nested(
    spark: SparkSession,
    path: str | None = None,
    fmt: str = "parquet",
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Read a whole nested table, list columns included.

    ``fmt`` is any Spark data source: ``parquet`` for a snapshot, or a
    wide-column store's connector format with its keyspace and table in
    ``options``. The schema comes from the source; filters and column
    selections applied later are pushed into the scan by the optimizer.
    """
    reader = spark.read.format(fmt).options(**(options or {}))
    return reader.load(path) if path is not None else reader.load()


def query_registered(
    spark: SparkSession, tables: dict[str, DataFrame], sql: str, args: dict | None = None
) -> DataFrame:
    """Register each DataFrame under its name and answer ``sql`` over them.

    Names are session-scoped temporary views, so the caller's SQL sees the
    source as a named table and Catalyst plans it like any DataFrame query.
    ``args`` are bound as named parameters (``:name`` in the SQL).
    """
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return spark.sql(sql, args=args) if args else spark.sql(sql)

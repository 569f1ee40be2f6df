"""Relational sources and sinks over JDBC.

Connection settings come from the caller as plain options (``url``, ``user``,
``password``, ``driver``); nothing here reads an environment or logs a
credential. Writes cap the number of concurrent connections with
``numPartitions`` and batch inserts; reads can be split into parallel range
queries on a numeric or date column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

DEFAULT_BATCH_SIZE = 10_000
DEFAULT_CONNECTIONS = 100


def qualified(table: str, schema: str | None = None) -> str:
    return f"{schema}.{table}" if schema else table


def read_table(
    spark: SparkSession,
    url: str,
    table: str,
    options: dict[str, str] | None = None,
    partition_column: str | None = None,
    lower_bound: str | int | None = None,
    upper_bound: str | int | None = None,
    num_partitions: int | None = None,
    fetch_size: int = 10_000,
) -> DataFrame:
    """Read a whole table, optionally as ``num_partitions`` parallel range queries."""
    reader = (
        spark.read.format("jdbc")
        .option("url", url)
        .option("dbtable", table)
        .option("fetchsize", fetch_size)
        .option("preferTimestampNTZ", "true")
        .options(**(options or {}))
    )
    if partition_column is not None:
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", lower_bound)
            .option("upperBound", upper_bound)
            .option("numPartitions", num_partitions)
        )
    return reader.load()


def read_query(spark: SparkSession, url: str, query: str, options: dict[str, str] | None = None,
               fetch_size: int = 10_000) -> DataFrame:
    """Have the database run ``query`` and return its result.

    Filters and column selections added later in Spark are pushed into the
    database where the dialect allows.
    """
    return (
        spark.read.format("jdbc")
        .option("url", url)
        .option("query", query)
        .option("fetchsize", fetch_size)
        .option("preferTimestampNTZ", "true")
        .options(**(options or {}))
        .load()
    )


def append(df: DataFrame, url: str, table: str, options: dict[str, str] | None = None,
           connections: int = DEFAULT_CONNECTIONS, batch_size: int = DEFAULT_BATCH_SIZE) -> None:
    """Append rows to an existing table without touching its rows or definition."""
    (
        df.write.format("jdbc")
        .option("url", url)
        .option("dbtable", table)
        .option("numPartitions", connections)
        .option("batchsize", batch_size)
        .options(**(options or {}))
        .mode("append")
        .save()
    )


def overwrite_keep_definition(df: DataFrame, url: str, table: str, options: dict[str, str] | None = None,
                              connections: int = DEFAULT_CONNECTIONS,
                              batch_size: int = DEFAULT_BATCH_SIZE) -> None:
    """Empty the table with TRUNCATE, keeping its definition, then insert in batches."""
    (
        df.write.format("jdbc")
        .option("url", url)
        .option("dbtable", table)
        .option("truncate", "true")
        .option("numPartitions", connections)
        .option("batchsize", batch_size)
        .options(**(options or {}))
        .mode("overwrite")
        .save()
    )

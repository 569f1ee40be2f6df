"""Ready-to-run queries over a folder of Parquet tables.

Each query is a function of ``(spark, base_dir)``: it reads the tables it
needs from ``base_dir/<table>.parquet`` and returns a DataFrame. Where a query's
result can be stated in plain SQL, a ``*_SQL`` constant beside it gives that
statement over the same tables; the tests run it on DuckDB and compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flatload.session import table_path


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``base_dir``."""
    return spark.read.parquet(table_path(base_dir, name))

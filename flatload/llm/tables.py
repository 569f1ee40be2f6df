"""Helpers shared by the training-data operators: reading, writing, word patterns."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator
from functools import wraps

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from flatload.session import run_folder, table_path

#: A word: a run of anything but space and the control characters tab to carriage return.
WORD = r"[^\x20\x09-\x0D]+"


#: Spark's setting to delete a query's shuffle files when it ends.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_table(spark: SparkSession, base_dir: str, name: str, *columns: str) -> DataFrame:
    """The named columns of a table (all without names), read by Spark."""
    table = spark.read.parquet(table_path(base_dir, name))
    return table.select(*columns) if columns else table


def written(frame: DataFrame, name: str) -> DataFrame:
    """``frame`` written to the shared folder and read back.

    The copy cuts the lineage, so later steps neither compute the rows again nor
    depend on the executors that made them. What was shuffled to make it is of no
    more use, so Spark deletes that at once instead of at some later collection.
    """
    spark = frame.sparkSession
    path = run_folder(spark, name)
    before = spark.conf.get(SHUFFLE_CLEANUP, "false")
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        frame.write.option("compression", "zstd").parquet(path)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)
    return spark.read.schema(frame.schema).parquet(path)


def _give_back() -> None:
    """Return the memory that is free but still held by the allocators."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def frugal(run: Callable[..., Iterator]) -> Callable[..., Iterator]:
    """``run``, a function over a task's batches, that gives its freed memory back at the end.

    Python workers live on between tasks, and the allocators keep what a task has freed. The
    idle workers of earlier stages would take that memory from the stages after them.
    """

    @wraps(run)
    def whole(*batches):
        yield from run(*batches)
        _give_back()

    return whole


def frugally(run: Callable[..., pd.DataFrame], *given) -> pd.DataFrame:
    """What ``run``, a function over a large group of rows, returns; its freed memory goes back as with ``frugal``."""
    result = run(*given)
    _give_back()
    return result

"""Real-file routes: Spark's CSV reader, numbered text lines and partitioned Parquet writes."""

from __future__ import annotations

import os

from pyspark.sql import functions as F
from pyspark.sql import types as T

from flatload.plans import ingest
from flatload.sinks.files import write_parquet
from flatload.spec import TRANSFER_ORDER as SPEC


def test_partitioned_write_spreads_small_folders_and_keeps_rows(spark, scratch):
    # 300 folders of a few rows each, one folder holding a third of all rows,
    # a NULL folder value and a repeated row.
    rows = [(i, f"f{i % 300:03d}") for i in range(900)]
    rows += [(10_000 + i, "hot") for i in range(600)]
    rows += [(-1, None), (-1, None), (5, "f005")]
    df = spark.createDataFrame(rows, "id long, folder string")
    path = os.path.join(scratch, "out")
    write_parquet(df, path, partition_by=["folder"])

    back = spark.read.parquet(path)
    assert sorted(back.select("id", "folder").collect()) == sorted(df.collect())

    files = [f for _, _, names in os.walk(path) for f in names if f.endswith(".parquet")]
    folders = {os.path.basename(d) for d, _, names in os.walk(path) if any(n.endswith(".parquet") for n in names)}
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Neighbouring folders share a task, so a folder is split only at a
    # task boundary: at most one extra file per task.
    assert len(folders) == 302
    assert len(files) <= len(folders) + tasks
    # The hot folder is written by more than one task.
    hot = [f for d, _, names in os.walk(path) if d.endswith("folder=hot") for f in names if f.endswith(".parquet")]
    assert len(hot) > 1
    assert back.where(F.col("folder") == "hot").count() == 600

"""Where a job writes its intermediate and target tables, and jobs that run side by side.

Jobs write to the shared folder the cluster names in ``spark.checkpoint.dir``,
so that every executor sees the files and a lost executor never loses a
written table. Each run takes a fresh sub-folder and removes nothing.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder.

    When the setting is unset on a local session (tests, a laptop), a fresh
    folder is made and set, so later ``checkpoint()`` calls also work. On a
    cluster an unset setting is an error: a machine-local folder would not be
    visible to other executors.
    """
    root = spark.conf.get(CHECKPOINT_KEY, None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise ValueError(f"set {CHECKPOINT_KEY} to a folder every executor can reach")
    root = tempfile.mkdtemp(prefix="flatload-")
    spark.sparkContext.setCheckpointDir(root)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def run_folder(spark: SparkSession, name: str) -> str:
    """A new folder for one run of job ``name`` under the checkpoint root."""
    return f"{checkpoint_root(spark)}/flatload-runs/{name}-{uuid.uuid4().hex[:12]}"


def table_path(base_dir: str, name: str) -> str:
    """Path of table ``name`` stored as Parquet under ``base_dir``."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def run_together(jobs: Sequence[Callable[[], None]]) -> None:
    """Run jobs that do not need each other at the same time, and wait for all of them.

    One job's last tasks then leave no executor idle. The jobs keep the caller's scheduler
    pool. If any fails, its error is raised once all have ended.
    """
    with ThreadPoolExecutor(max(1, len(jobs))) as pool:
        running = [pool.submit(inheritable_thread_target(SparkSession.active())(job)) for job in jobs]
    for job in running:
        job.result()

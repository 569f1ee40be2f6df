"""The command-line jobs run end to end."""

from __future__ import annotations

import os
import subprocess
import sys

REPO = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


def test_extract_then_reload_from_the_command_line(sf0001, scratch):
    source = os.path.join(sf0001, "transfer_orders.parquet")
    target = os.path.join(scratch, "target")
    # No Spark web UI for the job's session.
    env = {**os.environ, "PYTHONPATH": REPO,
           "PYSPARK_SUBMIT_ARGS": f"--conf spark.ui.enabled=false --conf spark.checkpoint.dir={scratch}/ck pyspark-shell"}
    for job in ("extract", "reload"):
        out = subprocess.run(
            [sys.executable, "-m", "flatload", job, "--source", source, "--target", target],
            capture_output=True, text=True, env=env, timeout=600, check=True,
        ).stdout
        assert "STOCKTRANSFERORDER" in out and "STOLINEITEM_LIST" in out
    assert sorted(os.listdir(target))[:1] == ["DELIVERYORDER_LIST"]

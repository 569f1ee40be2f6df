"""Extracting several source tables within one date range, with an account of every row.

Rows are counted while they are written, by Spark's observed metrics, so the account costs
no second scan of a source.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from flatload.operators.normalize import date_range_predicate, form_tables
from flatload.operators.quality import keep_one_per_key, newest_first
from flatload.plans.load import load_tables, snapshot
from flatload.session import run_folder, run_together
from flatload.spec import NestedSpec

REPORT = "table_name string, source_count long, undated_count long, outside_count long, superseded_count long, loaded_count long"


@dataclass(frozen=True)
class DatedTable:
    """A source table: its target's name and key, its date, and what decides among equal dates.

    With ``nested`` the source is a nested table that is loaded as parent and child tables.
    """

    name: str
    key: tuple[str, ...]
    date_column: str
    latest_id: str | None = None
    nested: NestedSpec | None = None


def load_in_range(source: DataFrame, table: DatedTable, start: dt.date, end: dt.date, target) -> tuple:
    """Load the latest row of each key dated in the range; returns a row of ``REPORT``."""
    inside, date = date_range_predicate(table.date_column, start, end), F.col(table.date_column)
    read, kept = Observation(), Observation()
    counted = source.observe(read, F.count("*").alias("rows"), F.count_if(date.isNull()).alias("undated"), F.count_if(inside).alias("inside"))
    order = [*newest_first(table.date_column), *([-F.col(table.latest_id)] if table.latest_id else [])]
    latest = keep_one_per_key(counted.where(inside), table.key, order, source.columns).observe(kept, F.count("*").alias("rows"))
    if table.nested:
        spark, spec = source.sparkSession, table.nested
        latest = snapshot(spark, latest, f"{run_folder(spark, 'in-range')}/{table.name}")
        load_tables(target, form_tables(latest, spec, keep_empty=False), spec.table_names(), mode="replace")
        loaded = target.read(spec.parent_table).count()
    else:
        target.replace(table.name, latest)
        loaded = target.read(table.name).count()
    rows = read.get
    return table.name, rows["rows"], rows["undated"], rows["rows"] - rows["undated"] - rows["inside"], rows["inside"] - kept.get["rows"], loaded


def extract_in_range(spark: SparkSession, sources: Sequence[tuple[DatedTable, DataFrame]], start: dt.date, end: dt.date, target) -> DataFrame:
    """Load all tables side by side and report what became of every source row.

    The report has ``source_count``, ``undated_count``, ``outside_count`` (outside the range),
    ``superseded_count`` (in it, but not the latest of their key) and ``loaded_count`` (read
    back). The run fails if a table's other counts do not add up to its ``source_count``.
    """
    report: list[tuple] = []
    run_together([partial(lambda t, df: report.append(load_in_range(df, t, start, end, target)), t, df) for t, df in sources])
    lost = [row for row in report if row[1] != sum(row[2:])]
    if lost:
        raise RuntimeError(f"source rows are not accounted for: {lost}")
    return spark.createDataFrame(sorted(report), REPORT)

"""Checking formed tables before a load, and the staged migration route.

``quarantine`` splits each table into rows the target accepts and rejected
rows with a reason, so a load cannot fail half way. ``migrate`` stages the
six tables as files, ingests them back, quarantines, loads and refuses to
finish unless every source row is either loaded or rejected.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flatload.operators import quality
from flatload.operators.normalize import conform_to_target
from flatload.plans import staging
from flatload.operators.reports import formed_table_counts
from flatload.plans.load import load_tables, read_once
from flatload.session import run_folder
from flatload.sinks import files
from flatload.spec import NestedSpec

log = logging.getLogger(__name__)

QUARANTINE_TABLE = "_rejected"


def parent_reasons(parent: DataFrame, spec: NestedSpec) -> DataFrame:
    """The parent with a ``reason`` column: NULL when loadable.

    First match wins: 'null_key' (a key part NULL or ''), 'too_long' (a
    string over the byte limit), 'duplicate_key' (the key held by more than
    one row; every such row is rejected, since none can be preferred).
    """
    null_key = F.lit(False)
    for k in spec.key:
        null_key = null_key | quality.missing(k)
    # A key's row count, computed with a grouped aggregation and joined back
    # (not a window), so a hot key is pre-counted map-side.
    counts = parent.groupBy(*spec.key).agg(F.count(F.lit(1)).alias("_copies"))
    with_counts = parent.join(counts, list(spec.key), "left")
    reason = (
        F.when(null_key, "null_key")
        .when(quality.too_long_any(parent, spec.max_bytes), "too_long")
        .when(F.col("_copies") > 1, "duplicate_key")
    )
    return with_counts.withColumn("reason", reason).drop("_copies")


def parent_key_status(checked_parent: DataFrame, spec: NestedSpec) -> DataFrame:
    """One row per non-NULL parent key: ``_rejected`` is true when any row with that key is rejected.

    A single table that tells a child both whether its parent exists and
    whether the parent is rejected, so each child table needs one join.
    """
    keyed = F.lit(True)
    for k in spec.key:
        keyed = keyed & F.col(k).isNotNull()
    return (
        checked_parent.where(keyed)
        .groupBy(*spec.key)
        .agg(F.max(F.col("reason").isNotNull()).alias("_rejected"))
    )


def child_reasons(child: DataFrame, key_status: DataFrame, spec: NestedSpec) -> DataFrame:
    """A child table with a ``reason`` column: NULL when loadable.

    First match wins: 'null_key', 'too_long', 'parent_rejected' (its parent
    row is rejected), 'orphan' (no parent row at all). ``key_status`` is
    ``parent_key_status`` of the checked parent.
    """
    null_key = F.lit(False)
    for k in [*spec.key, spec.position]:
        null_key = null_key | quality.missing(k)
    marked = child.join(key_status, list(spec.key), "left")
    reason = (
        F.when(null_key, "null_key")
        .when(quality.too_long_any(child, spec.max_bytes), "too_long")
        .when(F.col("_rejected"), "parent_rejected")
        .when(F.col("_rejected").isNull(), "orphan")
    )
    return marked.withColumn("reason", reason).drop("_rejected")


def quarantine(tables: dict[str, DataFrame], spec: NestedSpec) -> dict[str, DataFrame]:
    """Each table with a ``reason`` column (NULL for loadable rows).

    The checked parent is read by the load, by the rejected-row report and
    by every child's check, so it is computed once and written as Parquet
    in a new folder under the session's shared checkpoint folder (it
    survives a lost executor, and the key-status read takes only the key
    and reason columns); without it each of those reads would repeat the
    parent's scan, key count and join.
    """
    parent_table = tables[spec.parent_table]
    spark = parent_table.sparkSession
    checked_parent = parent_reasons(parent_table, spec)
    path = f"{run_folder(spark, 'checked-parent')}/{spec.parent_table}"
    files.write_parquet(checked_parent, path)
    parent = spark.read.schema(checked_parent.schema).parquet(path).select(*checked_parent.columns)
    out = {spec.parent_table: parent}
    key_status = parent_key_status(parent, spec)
    for child in spec.children:
        out[child.table] = child_reasons(tables[child.table], key_status, spec)
    return out


def rejected_rows(checked: dict[str, DataFrame], spec: NestedSpec) -> DataFrame:
    """All rejected rows: ``table_name``, key, ``sequence_id`` (NULL for the parent), ``reason``."""
    frames = []
    for name, df in checked.items():
        seq = F.col(spec.position) if name != spec.parent_table else F.lit(None).cast("int")
        frames.append(df.where(F.col("reason").isNotNull()).select(
            F.lit(name).alias("table_name"), *spec.key, seq.alias(spec.position), "reason"))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def load_checked(target, checked: dict[str, DataFrame], spec: NestedSpec) -> None:
    """Load the accepted rows parent first, and write the rejected rows to the quarantine table."""
    accepted = {name: df.where(F.col("reason").isNull()).drop("reason") for name, df in checked.items()}
    load_tables(target, accepted, spec.table_names(), mode="append")
    target.append(QUARANTINE_TABLE, rejected_rows(checked, spec))


def migrate(spark: SparkSession, nested: DataFrame, spec: NestedSpec, staging_root: str, target) -> DataFrame:
    """Stage, ingest, check and load the six tables; fail unless counts reconcile.

    Result per table: ``source_count`` (rows formed from the source),
    ``rejected_count`` and ``target_count`` (rows read back from the target).
    """
    nested = read_once(nested)
    staging.stage_tables(staging.staged_tables(nested, spec), staging_root)
    staged = staging.read_staged_files(spark, spec, staging_root)
    staged[spec.parent_table] = conform_to_target(staged[spec.parent_table], spec)
    checked = quarantine(staged, spec)
    load_checked(target, checked, spec)

    rejected = target.read(QUARANTINE_TABLE)
    frames = [formed_table_counts(nested, spec).select(
        "table_name", F.col("record_count").alias("source_count"),
        F.lit(0).cast("long").alias("rejected_count"), F.lit(0).cast("long").alias("target_count"))]
    frames.append(rejected.groupBy("table_name").agg(F.count(F.lit(1)).alias("n")).select(
        "table_name", F.lit(0).cast("long").alias("source_count"),
        F.col("n").alias("rejected_count"), F.lit(0).cast("long").alias("target_count")))
    for name in spec.table_names():
        tgt = target.read(name).agg(F.count(F.lit(1)).alias("n")).select(
            F.lit(name).alias("table_name"), F.lit(0).cast("long").alias("source_count"),
            F.lit(0).cast("long").alias("rejected_count"), F.col("n").alias("target_count"))
        frames.append(tgt)
    combined = frames[0]
    for f in frames[1:]:
        combined = combined.unionByName(f)
    report_rows = (
        combined.groupBy("table_name")
        .agg(*[F.sum(c).cast("long").alias(c) for c in ("source_count", "rejected_count", "target_count")])
        .orderBy("table_name")
        .collect()
    )
    bad = [r for r in report_rows if r["source_count"] != r["rejected_count"] + r["target_count"]]
    if bad:
        raise RuntimeError(f"counts do not reconcile: {[r.asDict() for r in bad]}")
    for r in report_rows:
        log.info("%s: %d formed, %d rejected, %d loaded", r["table_name"], r["source_count"],
                 r["rejected_count"], r["target_count"])
    schema = T.StructType([
        T.StructField("table_name", T.StringType()),
        T.StructField("source_count", T.LongType()),
        T.StructField("rejected_count", T.LongType()),
        T.StructField("target_count", T.LongType()),
    ])
    return spark.createDataFrame([tuple(r) for r in report_rows], schema)

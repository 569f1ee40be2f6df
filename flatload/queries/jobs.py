"""End-to-end jobs over the order tables: snapshot, stage, extract, ingest, migrate, check.

Each job writes its tables under a fresh folder below the session's
checkpoint root and returns what it reads back, so the result reflects what
was actually written.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flatload.operators import quality
from flatload.operators.normalize import conform_to_target, form_tables
from flatload.operators.reconcile import multiset_difference
from flatload.plans import ingest as ingest_plan
from flatload.plans import load, migrate, staging
from flatload.queries.nested import list_text_sql, read_source
from flatload.queries.staged import STAGED_ROOT, staged_lines
from flatload.session import run_folder
from flatload.sinks import files
from flatload.sinks.targets import ParquetTarget
from flatload.spec import TRANSFER_ORDER as SPEC

# The mark saved by the previous incremental run.
PREVIOUS_MARK = dt.datetime(2025, 1, 1)
# The day read back from the day-partitioned parent.
PARTITION_READ_DAY = dt.date(2024, 3, 15)


def snapshot_nested_source(spark: SparkSession, base_dir: str) -> DataFrame:
    """One consistent columnar copy of the nested source, lists and their order kept."""
    return load.snapshot(spark, read_source(spark, base_dir), f"{run_folder(spark, 'snapshot')}/transfer_orders")


SNAPSHOT_NESTED_SOURCE_SQL = "SELECT * FROM transfer_orders"


def stage_nested_to_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """The six tables staged as gzip delimited files; returns the staged parent read back."""
    root = f"{run_folder(spark, 'stage')}/stocktransferorder"
    staging.stage_tables(staging.staged_tables(read_source(spark, base_dir), SPEC), root)
    return staging.read_staged_files(spark, SPEC, root)[SPEC.parent_table]


def compare_direct_and_staged(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per table, rows of the direct route and the staged-file route, and rows only on one side."""
    nested = read_source(spark, base_dir)
    direct = form_tables(nested, SPEC, keep_empty=False)
    root = f"{run_folder(spark, 'compare')}/stocktransferorder"
    staging.stage_tables(staging.staged_tables(nested, SPEC), root)
    staged = staging.read_staged_files(spark, SPEC, root)
    staged[SPEC.parent_table] = conform_to_target(staged[SPEC.parent_table], SPEC)
    frames = []
    for name in SPEC.table_names():
        diff = multiset_difference(direct[name], staged[name].select(*direct[name].columns))
        frames.append(diff.select(
            F.lit(name).alias("table_name"), F.col("left_rows").alias("direct_rows"),
            F.col("right_rows").alias("staged_rows"), F.col("only_left").alias("only_direct"),
            F.col("only_right").alias("only_staged"),
        ))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def job_extract(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load the parent and five child tables from the nested source; counts read back."""
    target = ParquetTarget(spark, run_folder(spark, "extract"))
    return load.extract(read_source(spark, base_dir), SPEC, target)


JOB_EXTRACT_SQL = """
SELECT * FROM (
  SELECT 'STOCKTRANSFERORDER' AS table_name, COUNT(*) AS record_count FROM transfer_orders
  UNION ALL SELECT 'DELIVERYORDER_LIST', COALESCE(SUM(len(deliveryorderlist)), 0) FROM transfer_orders
  UNION ALL SELECT 'NONSERIALIZEDMATERIAL_LIST', COALESCE(SUM(len(nonserializedmateriallist)), 0) FROM transfer_orders
  UNION ALL SELECT 'SERIALIZEDMATERIAL_LIST', COALESCE(SUM(len(serializedmateriallist)), 0) FROM transfer_orders
  UNION ALL SELECT 'STOLINEITEM_LIST', COALESCE(SUM(len(stolineitem)), 0) FROM transfer_orders
  UNION ALL SELECT 'TRACKINGNUMBER_LIST', COALESCE(SUM(len(trackingnumberlist)), 0) FROM transfer_orders
) ORDER BY table_name
"""


def job_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load the six staged file sets, one parent row per key; rows read, loaded and removed."""
    target = ParquetTarget(spark, run_folder(spark, "ingest"))
    return ingest_plan.ingest(spark, staged_lines(spark, base_dir), SPEC, STAGED_ROOT, target)


def job_migrate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stage, ingest, check and load the six tables; per table formed, rejected and loaded rows."""
    folder = run_folder(spark, "migrate")
    target = ParquetTarget(spark, f"{folder}/target")
    return migrate.migrate(spark, read_source(spark, base_dir), SPEC, f"{folder}/staging", target)


def quarantine_before_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows the target would reject, with the reason; loadable rows are written per table."""
    tables = form_tables(read_source(spark, base_dir), SPEC, keep_empty=False)
    checked = migrate.quarantine(tables, SPEC)
    target = ParquetTarget(spark, run_folder(spark, "quarantine"))
    migrate.load_checked(target, checked, SPEC)
    return target.read(migrate.QUARANTINE_TABLE)


def check_not_null(spark: SparkSession, base_dir: str) -> DataFrame:
    """Missing required values in the six formed tables, placeholder rows included."""
    tables = form_tables(read_source(spark, base_dir), SPEC, keep_empty=True)
    frames = []
    for name, df in tables.items():
        required = list(SPEC.key) if name == SPEC.parent_table else SPEC.child_key()
        seq = F.col(SPEC.position) if name != SPEC.parent_table else F.lit(None).cast("int")
        rows = df.select(*SPEC.key, seq.alias(SPEC.position))
        found = quality.check_not_null(rows, required, [*SPEC.key, SPEC.position])
        frames.append(found.select(F.lit(name).alias("table_name"), *SPEC.key, SPEC.position, "column_name"))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def _not_null_sql(table: str, list_col: str | None) -> str:
    if list_col is None:
        return f"""
  SELECT '{table}' AS table_name, stonumber, destinationpoint, CAST(NULL AS INTEGER) AS sequence_id, c AS column_name
  FROM transfer_orders, (VALUES ('stonumber'), ('destinationpoint')) v(c)
  WHERE (c = 'stonumber' AND (stonumber IS NULL OR stonumber = ''))
     OR (c = 'destinationpoint' AND (destinationpoint IS NULL OR destinationpoint = ''))"""
    return f"""
  SELECT '{table}', stonumber, destinationpoint, sequence_id, c FROM (
    SELECT t.stonumber, t.destinationpoint, CAST(g.i - 1 AS INTEGER) AS sequence_id
    FROM transfer_orders t LEFT JOIN LATERAL (SELECT unnest(range(1, len(t.{list_col}) + 1)) AS i) g ON TRUE
  ), (VALUES ('stonumber'), ('destinationpoint'), ('sequence_id')) v(c)
  WHERE (c = 'stonumber' AND (stonumber IS NULL OR stonumber = ''))
     OR (c = 'destinationpoint' AND (destinationpoint IS NULL OR destinationpoint = ''))
     OR (c = 'sequence_id' AND sequence_id IS NULL)"""


CHECK_NOT_NULL_SQL = "\nUNION ALL".join(
    [_not_null_sql(SPEC.parent_table, None)] + [_not_null_sql(c.table, c.list_column) for c in SPEC.children]
)


def check_max_length(spark: SparkSession, base_dir: str) -> DataFrame:
    """Parent string values over their 255-byte target columns, with byte and character lengths."""
    parent = read_source(spark, base_dir).select(*SPEC.target_columns)
    return quality.check_max_length(parent, list(SPEC.key), SPEC.max_bytes)


CHECK_MAX_LENGTH_SQL = "\nUNION ALL".join(
    f"""
  SELECT stonumber, destinationpoint, '{c}' AS column_name, CAST(octet_length(encode({c})) AS INTEGER) AS byte_length,
         CAST(length({c}) AS INTEGER) AS char_length
  FROM transfer_orders WHERE octet_length(encode({c})) > 255"""
    for c in SPEC.target_columns if c not in ("createddate", "lastupdateddate")
)


def incremental_extract_since_mark(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders updated after the previous run's mark, written as six tables; the new mark saved."""
    return load.incremental_extract(spark, read_source(spark, base_dir), SPEC, run_folder(spark, "incremental"),
                                    "lastupdateddate", PREVIOUS_MARK)


INCREMENTAL_EXTRACT_SINCE_MARK_SQL = f"""
SELECT {", ".join(SPEC.target_columns)} FROM transfer_orders
WHERE lastupdateddate > TIMESTAMP '2025-01-01 00:00:00'
"""


def sink_parquet_partitioned(spark: SparkSession, base_dir: str) -> DataFrame:
    """The parent written with one folder per creation day, read back for a single day."""
    path = f"{run_folder(spark, 'parquet-by-day')}/STOCKTRANSFERORDER"
    parent = read_source(spark, base_dir).select(*SPEC.target_columns)
    files.write_parquet(parent.withColumn("created_day", F.to_date("createddate")), path,
                        partition_by=["created_day"])
    return files.read_folder(spark, path, SPEC.target_schema(), "created_day", PARTITION_READ_DAY)


SINK_PARQUET_PARTITIONED_SQL = f"""
SELECT {", ".join(SPEC.target_columns)} FROM transfer_orders
WHERE createddate >= TIMESTAMP '2024-03-15' AND createddate < TIMESTAMP '2024-03-16'
"""


def sink_csv_gzip(spark: SparkSession, base_dir: str) -> DataFrame:
    """The parent written as gzip delimited files with a header and read back unchanged."""
    path = f"{run_folder(spark, 'csv-gzip')}/STOCKTRANSFERORDER"
    parent = read_source(spark, base_dir).select(*SPEC.target_columns)
    files.write_staging_csv(parent, path, sep="|", mode="overwrite")
    return files.read_staging_csv(spark, path, SPEC.target_schema(), sep="|")


SINK_CSV_GZIP_SQL = f"SELECT {', '.join(SPEC.target_columns)} FROM transfer_orders"


def _too_long_sql(columns: list[str]) -> str:
    return " OR ".join(f"COALESCE(octet_length(encode({c})) > 255, false)" for c in columns)


_PARENT_STRINGS = [c for c in SPEC.target_columns if c not in ("createddate", "lastupdateddate")]
_PARENT_REASON_SQL = f"""
  SELECT stonumber, destinationpoint,
         CASE WHEN stonumber IS NULL OR stonumber = '' OR destinationpoint IS NULL OR destinationpoint = '' THEN 'null_key'
              WHEN {_too_long_sql(_PARENT_STRINGS)} THEN 'too_long' END AS reason
  FROM transfer_orders"""


def _child_reason_sql(child) -> str:
    if child.scalar_name:
        fields = f"t.{child.list_column}[g.i] AS {child.scalar_name}"
        strings = [child.scalar_name]
    else:
        fields = ", ".join(f"t.{child.list_column}[g.i].{f} AS {f}" for f in child.field_names)
        strings = [n for n, t in child.element_fields if t.typeName() == "string"]
    return f"""
  SELECT '{child.table}' AS table_name, c.stonumber, c.destinationpoint, c.sequence_id,
         CASE WHEN c.stonumber IS NULL OR c.stonumber = '' OR c.destinationpoint IS NULL OR c.destinationpoint = '' THEN 'null_key'
              WHEN {_too_long_sql(['c.' + s for s in strings])} THEN 'too_long'
              WHEN p.reason IS NOT NULL THEN 'parent_rejected' END AS reason
  FROM (SELECT t.stonumber, t.destinationpoint, CAST(g.i - 1 AS INTEGER) AS sequence_id, {fields}
        FROM transfer_orders t, LATERAL (SELECT unnest(range(1, len(t.{child.list_column}) + 1)) AS i) g) c
  LEFT JOIN parent_reason p ON p.stonumber = c.stonumber AND p.destinationpoint = c.destinationpoint"""


QUARANTINE_BEFORE_LOAD_SQL = f"""
WITH parent_reason AS ({_PARENT_REASON_SQL}),
all_rows AS (
  SELECT 'STOCKTRANSFERORDER' AS table_name, stonumber, destinationpoint, CAST(NULL AS INTEGER) AS sequence_id, reason
  FROM parent_reason
  {"".join(" UNION ALL " + _child_reason_sql(c) for c in SPEC.children)}
)
SELECT * FROM all_rows WHERE reason IS NOT NULL
"""

def _staged_column_sql(name: str) -> str:
    if name not in SPEC.list_columns:
        return name
    child = SPEC.child_by_list(name)
    return f"{list_text_sql(name, None if child.scalar_name else child.field_names)} AS {name}"


STAGE_NESTED_TO_FILES_SQL = f"""
SELECT {", ".join(_staged_column_sql(n) for n, _ in SPEC.source_columns)}
FROM transfer_orders
"""

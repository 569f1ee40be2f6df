"""The staged-file layout: one folder of delimited files per target table.

Staged tables can be read from a lines table (``read_staged``: parse each
line with column expressions) or from real files written by
``stage_tables`` (``read_staged_files``: Spark's CSV source with exact
round-trip settings).
"""

from __future__ import annotations

import re
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flatload.functions.columns import list_to_text
from flatload.operators.normalize import form_tables
from flatload.session import run_together
from flatload.sinks import files
from flatload.sources.delimited import lines_under, parse_delimited
from flatload.spec import NestedSpec


def staged_schema(spec: NestedSpec, table: str) -> T.StructType:
    """Fixed schema of a staged table: all source columns for the parent, key plus fields for a child."""
    if table == spec.parent_table:
        return spec.staged_schema()
    return spec.child_schema(spec.child(table))


def table_lines(lines: DataFrame, table: str, root: str | None) -> DataFrame:
    """Lines of files under ``root/<table>/``, or, with no ``root``, of files in a folder named ``table``."""
    if root is not None:
        return lines_under(lines, f"{root}/{table}")
    return lines.where(F.col("file_path").rlike("/" + re.escape(table) + "/[^/]+$"))


def read_staged(lines: DataFrame, spec: NestedSpec, table: str, root: str | None, sep: str = "|",
                keep_position: bool = False) -> DataFrame:
    """Rows of one staged table from a lines table, typed by its fixed schema."""
    return parse_delimited(table_lines(lines, table, root), staged_schema(spec, table), sep, keep_position)


def staged_parent(nested: DataFrame, spec: NestedSpec) -> DataFrame:
    """The staged form of the parent: every source column, lists as text."""
    lists = {c.list_column: c for c in spec.children}
    return nested.select(*[
        list_to_text(name, lists[name]).alias(name) if name in lists else name
        for name, _ in spec.source_columns
    ])


def staged_tables(nested: DataFrame, spec: NestedSpec) -> dict[str, DataFrame]:
    """The six tables as staged: the parent in staged form, children as loaded."""
    tables = form_tables(nested, spec, keep_empty=False)
    tables[spec.parent_table] = staged_parent(nested, spec)
    return tables


def stage_tables(tables: dict[str, DataFrame], root: str, sep: str = "|") -> None:
    """Write each table as gzip delimited files with a header under ``root/<TABLE>``, all at the same time."""
    run_together([partial(files.write_staging_csv, df, f"{root}/{name}", sep=sep) for name, df in tables.items()])


def read_staged_files(spark: SparkSession, spec: NestedSpec, root: str, sep: str = "|") -> dict[str, DataFrame]:
    """Read the six staged file sets written by ``stage_tables``."""
    return {
        t: files.read_staging_csv(spark, f"{root}/{t}", staged_schema(spec, t), sep)
        for t in spec.table_names()
    }

"""Sets of tables in folders by key, replaced in part and published together.

``KeyedTables`` keeps all tables of a load under one root. Each table is cut into folders
by the hash of the key that its tables share, so the rows of one order lie in one folder of
every table. Files are never changed: a new version writes only the folders of the keys
that it touches and takes the others over from the version before. A version is one row in
the ``_versions`` table, added after all its files are written. Readers take the last row,
so they see all tables of one version or all of the next, also when a run stops half way.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flatload.session import run_together
from flatload.sinks import files

#: Folders of a table. Large tables want more: a good folder holds about 1 GB.
FOLDERS = 16

VERSIONS_TABLE = "_versions"
WRITE, FOLDER = "_write", "_folder"

VERSIONS_SCHEMA = (
    "step int, version int, published_at timestamp, tables array<struct<table_name: string, schema: string, "
    "parts: array<struct<folder: int, written_by: string>>>>"
)


class Draft:
    """A version in the making. Nobody reads it before ``publish``.

    It takes the operations of a load target (``append``, ``replace``, ``create``, ``read``
    and ``exists``), and ``replace_keys``.
    """

    def __init__(self, store: KeyedTables, held: dict[str, tuple[T.StructType, list[tuple[int, str]]]]):
        self.store = store
        self.held = dict(held)

    def _written(self, table: str, df: DataFrame) -> list[tuple[int, str]]:
        """Write ``df`` to new folders of ``table``; gives each folder that has rows."""
        name = uuid.uuid4().hex
        path = f"{self.store.root}/{table}/{WRITE}={name}"
        rows = df.withColumn(FOLDER, self.store.folder())
        files.write_parquet(rows, path, mode="errorifexists", partition_by=[FOLDER], few_folders=True)
        # The names of the files tell the folders, so no row is read back.
        written = self.store.spark.read.schema(rows.schema).parquet(path).inputFiles()
        return [(folder, name) for folder in sorted({int(re.search(rf"/{FOLDER}=(\d+)/", file)[1]) for file in written})]

    def append(self, table: str, df: DataFrame) -> None:
        schema, parts = self.held.get(table, (df.schema, []))
        self.held[table] = schema, parts + self._written(table, df.select(*schema.names))

    def replace(self, table: str, df: DataFrame) -> None:
        self.held[table] = df.schema, self._written(table, df)

    def create(self, table: str, schema: T.StructType) -> None:
        """An empty table with ``schema``."""
        self.held[table] = schema, []

    def exists(self, table: str) -> bool:
        return table in self.held

    def read(self, table: str, schema: T.StructType | None = None) -> DataFrame:
        return self.store.rows(table, schema or self.held[table][0], self.held[table][1])

    def replace_keys(self, keys: DataFrame, rows: dict[str, DataFrame]) -> None:
        """Replace all rows of ``keys`` in the tables that ``rows`` names by the rows given there.

        Only the folders of these keys are read and written, the first table (the parent)
        before the others. A key without new rows is
        deleted. Old rows of a key go from all positions, so a list that has become shorter
        leaves none behind.
        """
        key = list(self.store.key)
        changed = {r[0] for r in keys.select(self.store.folder()).distinct().collect()}

        def rewrite(table: str, new: DataFrame) -> None:
            schema, parts = self.held[table]
            old = self.store.rows(table, schema, [p for p in parts if p[0] in changed])
            kept = old.join(keys.select(*key), key, "left_anti").select(*schema.names)
            written = self._written(table, kept.unionByName(new.select(*schema.names)))
            self.held[table] = schema, [p for p in parts if p[0] not in changed] + written

        if changed:
            first, *others = [partial(rewrite, table, new) for table, new in rows.items()]
            first()
            run_together(others)

    def publish(self) -> int:
        """Make this version the one that readers get, in one step; returns its number."""
        version = self.store.last("version") + 1
        self.store.point_to(version, [(name, schema.json(), parts) for name, (schema, parts) in self.held.items()])
        return version


class KeyedTables:
    """All tables of a load under ``root``, in folders by ``key``, with their versions.

    One run at a time may publish. ``folders`` must stay the same for a root.
    """

    def __init__(self, spark: SparkSession, root: str, key: Sequence[str], folders: int = FOLDERS):
        self.spark = spark
        self.root = root.rstrip("/")
        self.key = tuple(key)
        self.folders = folders

    def folder(self) -> Column:
        """The folder of a row's key."""
        return F.pmod(F.xxhash64(*self.key), F.lit(self.folders)).cast("int")

    def log(self) -> DataFrame | None:
        return files.read_if_there(self.spark, f"{self.root}/{VERSIONS_TABLE}", T.StructType.fromDDL(VERSIONS_SCHEMA))

    def last(self, column: str) -> int:
        """The greatest ``version`` or ``step`` so far; 0 before the first."""
        log = self.log()
        return 0 if log is None else log.agg(F.coalesce(F.max(column), F.lit(0))).first()[0]

    def point_to(self, version: int, tables: list[tuple]) -> None:
        """Add the row that makes ``version`` current."""
        row = self.spark.createDataFrame([(self.last("step") + 1, version, None, tables)], VERSIONS_SCHEMA).withColumn("published_at", F.current_timestamp())
        files.write_parquet(row.coalesce(1), f"{self.root}/{VERSIONS_TABLE}", mode="append")

    def _entry(self, version: int | None):
        """The last row of ``version``, or of all versions."""
        log = self.log()
        if log is None:
            return None
        chosen = log if version is None else log.where(F.col("version") == version)
        step = chosen.agg(F.max("step")).first()[0]
        return None if step is None else log.where(F.col("step") == step).first()

    def current(self) -> int | None:
        """The number of the version that readers get; None before the first."""
        entry = self._entry(None)
        return entry and entry["version"]

    def rows(self, table: str, schema: T.StructType, parts: list[tuple[int, str]]) -> DataFrame:
        if not parts:
            return self.spark.createDataFrame([], schema)
        root = f"{self.root}/{table}"
        paths = [f"{root}/{WRITE}={name}/{FOLDER}={folder}" for folder, name in parts]
        return self.spark.read.schema(schema).option("basePath", root).parquet(*paths).select(*schema.names)

    def draft(self, version: int | None = None) -> Draft:
        """A new version that starts as ``version`` (the current one) is; without any, empty."""
        entry = self._entry(version)
        if entry is None and version is not None:
            raise ValueError(f"{self.root} has no version {version}")
        return Draft(self, {} if entry is None else {
            t["table_name"]: (T.StructType.fromJson(json.loads(t["schema"])), [tuple(p) for p in t["parts"]]) for t in entry["tables"]})

    def tables(self, version: int | None = None) -> dict[str, DataFrame]:
        """All tables of ``version`` (the current one), read from one row of the log."""
        draft = self.draft(version)
        return {name: draft.read(name) for name in draft.held}

    def publish(self, tables: dict[str, DataFrame]) -> int:
        """Publish ``tables`` as the whole contents of a new version."""
        draft = Draft(self, {})
        run_together([partial(draft.replace, name, df) for name, df in tables.items()])
        return draft.publish()

    def switch_to(self, version: int) -> None:
        """Make an earlier version current again, in one step."""
        entry = self._entry(version)
        if entry is None:
            raise ValueError(f"{self.root} has no version {version}")
        self.point_to(version, entry["tables"])

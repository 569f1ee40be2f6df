"""Table specs: the schema-driven description of a nested source and its targets.

A ``NestedSpec`` says which columns of a nested table form the parent key,
which list columns become child tables, and which scalar columns the target
parent keeps. Operators take a spec instead of naming columns, so the same
code normalizes, checks and loads any nested table. The transfer-order model
below is one instance.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T


@dataclass(frozen=True)
class ChildSpec:
    """A child table formed from one list column of the nested source."""

    table: str
    list_column: str
    element_fields: tuple[tuple[str, T.DataType], ...]
    # True when the list holds scalars; the element becomes ``scalar_name``.
    scalar_name: str | None = None

    @property
    def field_names(self) -> list[str]:
        return [name for name, _ in self.element_fields]


@dataclass(frozen=True)
class NestedSpec:
    """A nested source, its parent target table and its child target tables."""

    parent_table: str
    key: tuple[str, ...]
    # All columns of the source and of its staged copy, in source order.
    source_columns: tuple[tuple[str, T.DataType], ...]
    # Columns the target parent keeps, in target order.
    target_columns: tuple[str, ...]
    children: tuple[ChildSpec, ...]
    # Child position column, part of every child key.
    position: str = "sequence_id"
    max_bytes: int = 255

    @property
    def list_columns(self) -> list[str]:
        return [c.list_column for c in self.children]

    @property
    def scalar_source_columns(self) -> list[str]:
        lists = set(self.list_columns)
        return [n for n, _ in self.source_columns if n not in lists]

    @property
    def source_type(self) -> dict[str, T.DataType]:
        return dict(self.source_columns)

    def child(self, table: str) -> ChildSpec:
        for c in self.children:
            if c.table == table:
                return c
        raise KeyError(table)

    def child_by_list(self, list_column: str) -> ChildSpec:
        for c in self.children:
            if c.list_column == list_column:
                return c
        raise KeyError(list_column)

    def child_key(self) -> list[str]:
        return [*self.key, self.position]

    def child_columns(self, child: ChildSpec) -> list[str]:
        return [*self.key, self.position, *child.field_names]

    def table_names(self) -> list[str]:
        """Target tables in load order: parent first."""
        return [self.parent_table, *[c.table for c in self.children]]

    def target_schema(self) -> T.StructType:
        types = self.source_type
        return T.StructType([T.StructField(c, types[c], True) for c in self.target_columns])

    def staged_schema(self) -> T.StructType:
        """The staged parent file: every source column, lists carried as text."""
        lists = set(self.list_columns)
        return T.StructType(
            [
                T.StructField(n, T.StringType() if n in lists else t, True)
                for n, t in self.source_columns
            ]
        )

    def child_schema(self, child: ChildSpec) -> T.StructType:
        fields = [T.StructField(k, T.StringType(), True) for k in self.key]
        fields.append(T.StructField(self.position, T.IntegerType(), True))
        fields += [T.StructField(n, t, True) for n, t in child.element_fields]
        return T.StructType(fields)


S, TS, I = T.StringType(), T.TimestampNTZType(), T.IntegerType()

DELIVERY_ORDER = ChildSpec(
    "DELIVERYORDER_LIST",
    "deliveryorderlist",
    (("deliveryordernumber", S), ("deliveryorderstatus", S)),
)
BULK_MATERIAL = ChildSpec(
    "NONSERIALIZEDMATERIAL_LIST",
    "nonserializedmateriallist",
    (("materialcode", S), ("quantity", I)),
)
SERIAL_MATERIAL = ChildSpec(
    "SERIALIZEDMATERIAL_LIST", "serializedmateriallist", (("serialnumber", S),)
)
LINE_ITEM = ChildSpec(
    "STOLINEITEM_LIST",
    "stolineitem",
    (("lineitemid", S), ("materialcode", S), ("quantity", I), ("uom", S)),
)
TRACKING_NUMBER = ChildSpec(
    "TRACKINGNUMBER_LIST", "trackingnumberlist", (("trackingnumber", S),), scalar_name="trackingnumber"
)

# The stock transfer order: source columns in source order, and the 15 columns
# the target parent keeps, in target order.
TRANSFER_ORDER = NestedSpec(
    parent_table="STOCKTRANSFERORDER",
    key=("stonumber", "destinationpoint"),
    source_columns=(
        ("stonumber", S),
        ("destinationpoint", S),
        ("actualreceivedstore", S),
        ("boxnumber", S),
        ("createdby", S),
        ("createddate", TS),
        ("deliverymethod", S),
        ("deliveryorderlist", T.ArrayType(T.StructType([T.StructField("deliveryordernumber", S), T.StructField("deliveryorderstatus", S)]))),
        ("frontend", S),
        ("lastupdatedby", S),
        ("lastupdateddate", TS),
        ("nonserializedmateriallist", T.ArrayType(T.StructType([T.StructField("materialcode", S), T.StructField("quantity", I)]))),
        ("serializedmateriallist", T.ArrayType(T.StructType([T.StructField("serialnumber", S)]))),
        ("solr_query", S),
        ("sourcepoint", S),
        ("status", S),
        ("stolineitem", T.ArrayType(T.StructType([T.StructField("lineitemid", S), T.StructField("materialcode", S), T.StructField("quantity", I), T.StructField("uom", S)]))),
        ("storelocationidentifier", S),
        ("trackingnumberlist", T.ArrayType(S)),
        ("transtype", S),
        ("varianceindicator", S),
    ),
    target_columns=(
        "stonumber",
        "destinationpoint",
        "actualreceivedstore",
        "boxnumber",
        "createdby",
        "createddate",
        "deliverymethod",
        "frontend",
        "lastupdatedby",
        "lastupdateddate",
        "sourcepoint",
        "status",
        "storelocationidentifier",
        "transtype",
        "varianceindicator",
    ),
    children=(DELIVERY_ORDER, BULK_MATERIAL, SERIAL_MATERIAL, LINE_ITEM, TRACKING_NUMBER),
)

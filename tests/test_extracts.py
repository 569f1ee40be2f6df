"""All-table extracts and device stays agree with SQL; nested orders come back from their tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from flatload.operators import devices
from flatload.operators.normalize import form_tables, nest_tables
from flatload.queries import extracts as q
from flatload.queries.nested import read_source
from tests.helpers import assert_same_rows, spark_rows

CASES = [(q.job_extract_all_tables, q.JOB_EXTRACT_ALL_TABLES_SQL), (q.build_device_stays, q.BUILD_DEVICE_STAYS_SQL)]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_query_matches_sql(spark, request, folder, query, sql):
    base = request.getfixturevalue(folder)
    assert_same_rows(query(spark, base), sql, base)


def test_stays_of_a_device_in_many_tasks(spark):
    # Made-up events: one device has nearly all of them, some at the same time.
    places = ["A", "A", "B", "B", "B", "A", "C"] * 40
    rows = [("hot", i, i // 2, p) for i, p in enumerate(places)] + [("cold", 900, 5, "A"), ("cold", 901, None, "B")]
    events = spark.createDataFrame(rows, "device string, id long, at int, place string").withColumn("at", F.timestamp_seconds("at")).repartition(5)
    found = sorted((r.device, r.stay_number, r.place, r.event_count, r.left_at is None) for r in devices.stays(events, "device", "at", "id", "place").collect())
    runs: list[list] = []
    for place in places:
        if not runs or runs[-1][0] != place:
            runs.append([place, 0])
        runs[-1][1] += 1
    assert found == [("cold", 1, "A", 1, True), *(("hot", i, p, n, i == len(runs)) for i, (p, n) in enumerate(runs, 1))]


def test_orders_are_nested_as_they_were(spark, sf0001):
    source = read_source(spark, sf0001)
    rebuilt = nest_tables(form_tables(source, q.SPEC), q.SPEC)
    lists = set(q.SPEC.list_columns)
    # An empty list forms no rows, and so comes back as NULL. A NULL struct comes back with NULL fields.
    same = lambda df: df.select(*(
        F.when(F.size(c) > 0, F.to_json(F.transform(c, lambda e: F.coalesce(e.cast("string"), F.lit(""))))) if c in lists else F.col(c) for c in rebuilt.columns))
    filled = source
    for child in q.SPEC.children:
        if not child.scalar_name:
            fields = F.transform(child.list_column, lambda e: F.struct(*(e[n].alias(n) for n in child.field_names)))
            filled = filled.withColumn(child.list_column, fields)
    assert sorted(spark_rows(same(rebuilt)), key=repr) == sorted(spark_rows(same(filled)), key=repr)


def test_gaps_close_and_orphans_stay_out(spark, sf0001):
    tables = {name: df.limit(0) for name, df in form_tables(read_source(spark, sf0001), q.SPEC).items()}
    parent = q.SPEC.parent_table
    tables[parent] = spark.createDataFrame([("1", "S")], "stonumber string, destinationpoint string").select(
        *(F.col(c) if c in q.SPEC.key else F.lit(None).cast(q.SPEC.source_type[c]).alias(c) for c in q.SPEC.target_columns))
    numbers = [("1", "S", 7, "b"), ("1", "S", 2, "a"), ("1", "S", 9, None), ("2", "S", 0, "orphan")]
    tables["TRACKINGNUMBER_LIST"] = spark.createDataFrame(numbers, "stonumber string, destinationpoint string, sequence_id int, trackingnumber string")
    row = nest_tables(tables, q.SPEC).collect()
    assert len(row) == 1 and row[0].trackingnumberlist == ["a", "b", None] and row[0].stolineitem is None

"""Edge cases on small rows built here, properties, and plan shapes."""

from __future__ import annotations

import datetime as dt
import os
import random

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flatload.operators import quality, reconcile
from flatload.operators.normalize import unnest_list
from flatload.operators.scan import running_max_before
from flatload.plans import migrate
from flatload.queries import nested
from flatload.sinks import files
from flatload.spec import TRANSFER_ORDER as SPEC
from tests.helpers import spark_rows


def lines_frame(spark, lines, path="f1"):
    rows = [(path, i + 1, line) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "file_path string, line_number int, line string")


def test_unnest_positions_placeholders_and_nulls(spark):
    child = SPEC.child("TRACKINGNUMBER_LIST")
    schema = "stonumber string, destinationpoint string, trackingnumberlist array<string>"
    df = spark.createDataFrame(
        [("A", "1", ["b", "a", "a"]), ("B", "1", ["a", None]), ("C", "1", []), ("D", "1", None)], schema
    )
    kept = sorted(spark_rows(unnest_list(df, SPEC, child, keep_empty=True)), key=repr)
    assert kept == sorted([
        ("A", "1", 0, "b"), ("A", "1", 1, "a"), ("A", "1", 2, "a"),
        ("B", "1", 0, "a"), ("B", "1", 1, None),
        ("C", "1", None, None), ("D", "1", None, None),
    ], key=repr)
    loadable = spark_rows(unnest_list(df, SPEC, child, keep_empty=False))
    assert len(loadable) == 5 and all(r[0] in ("A", "B") for r in loadable)


# Made-up staged values: delimiters, quotes, line breaks, padding, accents, backslashes and the NULL marker.
VALUE = st.one_of(st.none(), st.sampled_from(["\\N", "\\\\N", "\\"]), st.text(alphabet=list('ab|"\n ,:é\t\\N'), max_size=12))
STAMP = st.one_of(st.none(), st.datetimes(min_value=dt.datetime(1990, 1, 1), max_value=dt.datetime(2090, 1, 1)))


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(st.tuples(VALUE, VALUE, STAMP), max_size=6))
def test_staging_round_trip(spark, tmp_path_factory, rows):
    schema = T.StructType([T.StructField("k", T.StringType()), T.StructField("v", T.StringType()),
                           T.StructField("t", T.TimestampNTZType())])
    path = str(tmp_path_factory.mktemp("stage"))
    df = spark.createDataFrame(rows, schema)
    files.write_staging_csv(df, path)
    back = files.read_staging_csv(spark, path, schema)
    assert sorted(spark_rows(back), key=repr) == sorted([tuple(r) for r in rows], key=repr)


def test_running_max_before_matches_brute_force(spark):
    rnd = random.Random(7)
    rows = [(rnd.randint(0, 40), rnd.choice([None] + list(range(100)))) for _ in range(500)]
    df = spark.createDataFrame(rows, "a int, v int")
    got = dict(spark_rows(running_max_before(df, "a", "v", "m", buckets=5)))
    for a in {r[0] for r in rows}:
        earlier = [v for x, v in rows if x < a and v is not None]
        assert got[a] == (max(earlier) if earlier else None), a


def test_multiset_difference_counts_repeats(spark):
    left = spark.createDataFrame([("a",), ("a",), ("b",)], "x string")
    right = spark.createDataFrame([("a",), ("b",), ("b",), (None,)], "x string")
    assert spark_rows(reconcile.multiset_difference(left, right)) == [(3, 4, 1, 2)]


def test_keep_one_per_key_is_idempotent_and_skips_nothing(spark):
    schema = "k string, t timestamp_ntz, n int"
    rows = [("a", dt.datetime(2024, 1, 1), 2), ("a", dt.datetime(2024, 1, 2), 3), ("a", None, 1),
            (None, None, 4), (None, dt.datetime(2024, 1, 1), 5), ("b", None, 6)]
    df = spark.createDataFrame(rows, schema)
    order = [*quality.newest_first("t"), F.col("n")]
    once = quality.keep_one_per_key(df, ["k"], order)
    assert sorted(spark_rows(once), key=repr) == sorted(
        [("a", dt.datetime(2024, 1, 2), 3), (None, dt.datetime(2024, 1, 1), 5), ("b", None, 6)], key=repr)
    twice = quality.keep_one_per_key(once, ["k"], order)
    assert sorted(spark_rows(twice), key=repr) == sorted(spark_rows(once), key=repr)


def test_quarantine_reasons(spark):
    parent_schema = SPEC.target_schema()
    long_text = "é" * 128  # 256 UTF-8 bytes, 128 characters
    base = {c: None for c in SPEC.target_columns}
    parents = [
        {**base, "stonumber": "S1", "destinationpoint": "D1"},
        {**base, "stonumber": "", "destinationpoint": "D2"},
        {**base, "stonumber": "S3", "destinationpoint": "D3", "boxnumber": long_text},
    ]
    parent = spark.createDataFrame([tuple(p[c] for c in SPEC.target_columns) for p in parents], parent_schema)
    child = SPEC.child("TRACKINGNUMBER_LIST")
    kids = spark.createDataFrame(
        [("S1", "D1", 0, "ok"), ("S1", "D1", 1, "t" * 300), ("S3", "D3", 0, "ok"), ("S9", "D9", 0, "orphan")],
        SPEC.child_schema(child),
    )
    tables = {SPEC.parent_table: parent}
    for c in SPEC.children:
        tables[c.table] = kids if c is child else spark.createDataFrame([], SPEC.child_schema(c))
    checked = migrate.quarantine(tables, SPEC)
    rejected = spark_rows(migrate.rejected_rows(checked, SPEC))
    assert sorted(rejected, key=repr) == sorted([
        ("STOCKTRANSFERORDER", "", "D2", None, "null_key"),
        ("STOCKTRANSFERORDER", "S3", "D3", None, "too_long"),
        ("TRACKINGNUMBER_LIST", "S1", "D1", 1, "too_long"),
        ("TRACKINGNUMBER_LIST", "S3", "D3", 0, "parent_rejected"),
        ("TRACKINGNUMBER_LIST", "S9", "D9", 0, "orphan"),
    ], key=repr)
    lengths = spark_rows(quality.check_max_length(parent, ["stonumber"], 255))
    assert lengths == [("S3", "boxnumber", 256, 128)]
    # A child is checked with one join against the written, checked parent,
    # reading only its key and reason; the parent's key count is not redone.
    child_plan = plan(checked[child.table])
    assert child_plan.count("Join ") == 1
    assert "ReadSchema: struct<stonumber:string,destinationpoint:string,reason:string>" in child_plan
    assert "_copies" not in child_plan


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_plans_push_filters_prune_columns_and_stay_in_the_jvm(spark, sf001):
    date_plan = plan(nested.filter_date_range(spark, sf001))
    assert "PushedFilters: [IsNotNull(createddate), GreaterThanOrEqual(createddate" in date_plan
    unnest_plan = plan(nested.unnest_line_items(spark, sf001))
    assert "ReadSchema: struct<stonumber:string,destinationpoint:string,stolineitem:" in unnest_plan
    assert "deliveryorderlist" not in unnest_plan
    for query in (nested.latest_nulls_first, nested.latest_nulls_last, nested.preview_rows):
        assert "TakeOrderedAndProject" in plan(query(spark, sf001))
    for query in (nested.lists_to_strings, nested.profile_list_sizes, nested.row_count_report):
        p = plan(query(spark, sf001))
        assert "EvalPython" not in p and "ArrowEvalPython" not in p


def test_hot_key_is_combined_before_the_shuffle(spark):
    # One key holds a third of the rows; the rest are spread over many keys.
    hot = [("HOT", i, dt.datetime(2024, 1, 1) + dt.timedelta(minutes=i % 500)) for i in range(3000)]
    cold = [(f"K{i % 2000}", i, dt.datetime(2024, 1, 1) + dt.timedelta(minutes=i % 700)) for i in range(6000)]
    df = spark.createDataFrame(hot + cold, "k string, id long, t timestamp_ntz").repartition(8)
    best = quality.keep_one_per_key(df, ["k"], [*quality.newest_first("t"), -F.col("id")])
    assert "partial_min_by" in plan(best)
    got = dict((r[0], (r[1], r[2])) for r in best.collect())
    want = {}
    for k, i, t in hot + cold:
        if k not in want or (t, i) > (want[k][1], want[k][0]):
            want[k] = (i, t)
    assert got == want

    from flatload.operators.changes import latest_per_key

    latest = latest_per_key(df, ["k"], "t", "id", ["id", "t"], count_name="n")
    p = plan(latest)
    assert "partial_min_by" in p and "partial_first" in p
    assert dict((r[0], r[3]) for r in latest.collect())["HOT"] == 3000

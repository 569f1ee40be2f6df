"""Comparing, repairing and updating all loaded tables agrees with SQL; repeated runs change nothing."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from flatload.operators import reconcile
from flatload.operators.normalize import form_tables
from flatload.plans import upkeep
from flatload.queries import devices
from flatload.queries import upkeep as q
from flatload.sinks.keyed import KeyedTables
from flatload.sinks.targets import ParquetTarget
from tests.helpers import assert_same_rows, spark_rows

CASES = [
    (q.reconcile_all_children, q.RECONCILE_ALL_CHILDREN_SQL),
    (q.job_reconcile, q.JOB_RECONCILE_SQL),
    (q.repair_target_tables, q.REPAIR_TARGET_TABLES_SQL),
    (q.upsert_child_tables, q.UPSERT_CHILD_TABLES_SQL),
    (q.build_order_history, q.BUILD_ORDER_HISTORY_SQL),
    (q.migrate_with_catch_up, q.MIGRATE_WITH_CATCH_UP_SQL),
    (q.publish_order_changes, q.PUBLISH_ORDER_CHANGES_SQL),
    (devices.extract_dual_imei_info, devices.EXTRACT_DUAL_IMEI_INFO_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_query_matches_sql(spark, request, folder, query, sql):
    base = request.getfixturevalue(folder)
    assert_same_rows(query(spark, base), sql, base)


def test_nothing_is_left_to_repair(spark, sf0001, scratch):
    nested, store = q.read_source(spark, sf0001), KeyedTables(spark, scratch, q.KEY)
    store.publish(q.loaded_tables(spark, sf0001))
    assert not upkeep.repair(nested, store, q.SPEC).isEmpty()
    assert upkeep.repair(nested, store, q.SPEC).isEmpty() and store.current() == 2
    repaired = store.tables()
    assert upkeep.orders_to_repair(form_tables(nested, q.SPEC), repaired, q.SPEC).isEmpty()
    report = upkeep.reconcile_rows(nested, repaired, q.SPEC, ParquetTarget(spark, f"{scratch}/report"))
    upkeep.assert_all_matched(report)
    with pytest.raises(RuntimeError, match="STOLINEITEM_LIST"):
        upkeep.assert_all_matched(q.job_reconcile(spark, sf0001))


def test_catching_up_again_changes_nothing(spark, sf0001, scratch):
    feed, tables = q.read_table(spark, sf0001, "order_changes"), form_tables(q.read_source(spark, sf0001), q.SPEC)
    store = KeyedTables(spark, scratch, q.KEY)
    store.publish(tables)
    upkeep.catch_up(feed, store, q.SPEC)
    after = store.tables()
    upkeep.catch_up(feed, store, q.SPEC)
    for name, df in store.tables().items():
        assert sorted(spark_rows(df), key=repr) == sorted(spark_rows(after[name]), key=repr)


def test_equal_tables_are_not_joined(spark, sf0001):
    source = form_tables(q.read_source(spark, sf0001), q.SPEC)
    shuffled = {name: df.repartition(3, F.rand(1)) for name, df in source.items()}
    found = upkeep.differences(source, shuffled, q.SPEC)
    assert found.isEmpty() and "Join" not in found._jdf.queryExecution().toString()


def test_buckets_tell_moved_nulls_and_copies_apart(spark):
    rows = lambda *values: spark.createDataFrame(list(values), "k string, a string, b string")
    same = lambda one, other: reconcile.compare_buckets(one, other, ["k"], buckets=1).first()["same"]
    assert same(rows(("k", None, "x"), ("l", "y", "z")), rows(("l", "y", "z"), ("k", None, "x")))
    assert not same(rows(("k", None, "x")), rows(("k", "x", None)))
    assert not same(rows(("k", "x", "y"), ("k", "x", "y")), rows(("k", "z", "y"), ("k", "z", "y")))
    assert not same(rows(("k", "x", "y")), rows(("k", "x", "y"), ("k", "x", "y")))

"""Change-feed and reconciliation queries agree with SQL; upserts are idempotent."""

from __future__ import annotations

import pytest

from pyspark.sql import functions as F

from flatload.plans import upkeep
from flatload.queries import changes as q
from flatload.sinks.keyed import KeyedTables
from tests.helpers import assert_same_rows, spark_rows

CASES = [
    (q.latest_change_per_key, q.LATEST_CHANGE_PER_KEY_SQL),
    (q.merge_upsert, q.MERGE_UPSERT_SQL),
    (q.upsert_transfer_orders, q.UPSERT_TRANSFER_ORDERS_SQL),
    (q.reconcile_counts, q.RECONCILE_COUNTS_SQL),
    (q.reconcile_parent_rows, q.RECONCILE_PARENT_ROWS_SQL),
    (q.reconcile_child_lists, q.RECONCILE_CHILD_LISTS_SQL),
    (q.stale_loaded_orders, q.STALE_LOADED_ORDERS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_query_matches_sql(spark, request, folder, query, sql):
    base = request.getfixturevalue(folder)
    assert_same_rows(query(spark, base), sql, base)


LINE_ITEMS_AFTER_UPSERT_SQL = f"""
WITH {q.LATEST_CHANGES_CTE}
SELECT i.* FROM loaded_line_items i
WHERE NOT EXISTS (SELECT 1 FROM latest l WHERE l.stonumber = i.stonumber AND l.destinationpoint = i.destinationpoint)
UNION ALL
SELECT l.stonumber, l.destinationpoint, CAST(g.i - 1 AS INTEGER), l.stolineitem[g.i].lineitemid,
       l.stolineitem[g.i].materialcode, l.stolineitem[g.i].quantity, l.stolineitem[g.i].uom
FROM latest l, LATERAL (SELECT unnest(range(1, len(l.stolineitem) + 1)) AS i) g
"""


def test_upsert_replaces_line_items_and_is_idempotent(spark, sf001, scratch):
    feed = q.read_table(spark, sf001, "order_changes")
    store = KeyedTables(spark, scratch, q.KEY)
    store.publish({q.SPEC.parent_table: q.read_table(spark, sf001, "loaded_orders"),
                   "STOLINEITEM_LIST": q.read_table(spark, sf001, "loaded_line_items")})
    latest = q.written_changes(feed, [*q.SPEC.target_columns, "stolineitem"])
    first = store.tables(upkeep.apply_changes(latest, store, q.SPEC))
    assert_same_rows(first["STOLINEITEM_LIST"], LINE_ITEMS_AFTER_UPSERT_SQL, sf001)
    second = store.tables(upkeep.apply_changes(latest, store, q.SPEC))
    for name, rows in first.items():
        assert sorted(spark_rows(second[name]), key=repr) == sorted(spark_rows(rows), key=repr)


def test_upsert_rejects_repeated_and_null_change_keys(spark, sf0001, scratch):
    orders = q.read_table(spark, sf0001, "loaded_orders").limit(3)
    store = KeyedTables(spark, scratch, q.KEY)
    store.publish({q.SPEC.parent_table: orders})
    for changes in (orders.union(orders), orders.withColumn("stonumber", F.lit(None).cast("string"))):
        with pytest.raises(ValueError):
            upkeep.apply_changes(changes, store, q.SPEC)
    assert store.current() == 1


def test_merge_again_only_updates(spark, sf001, scratch):
    store = KeyedTables(spark, scratch, q.KEY)
    store.publish({q.SPEC.parent_table: q.read_table(spark, sf001, "loaded_orders")})
    latest = q.written_changes(q.read_table(spark, sf001, "order_changes"), list(q.SPEC.target_columns))
    merged, again = q.upserted_orders(store, latest), q.upserted_orders(store, latest)
    actions = {r[0] for r in again.select("action").distinct().collect()}
    assert actions <= {"updated", "unchanged"}
    assert sorted(spark_rows(again.drop("action"))) == sorted(spark_rows(merged.drop("action")))

"""Queries over the nested source agree with their SQL statements on DuckDB."""

from __future__ import annotations

import pytest

from flatload.queries import nested as q
from tests.helpers import assert_same_rows

CASES = [
    (q.scan_nested_table, q.SCAN_NESTED_TABLE_SQL, False),
    (q.scan_catalog_sql, q.SCAN_CATALOG_SQL_SQL, False),
    (q.project_parent, q.PROJECT_PARENT_SQL, False),
    (q.unnest_delivery_orders, q.UNNEST_DELIVERY_ORDERS_SQL, False),
    (q.unnest_bulk_materials, q.UNNEST_BULK_MATERIALS_SQL, False),
    (q.unnest_serial_numbers, q.UNNEST_SERIAL_NUMBERS_SQL, False),
    (q.unnest_line_items, q.UNNEST_LINE_ITEMS_SQL, False),
    (q.unnest_tracking_numbers, q.UNNEST_TRACKING_NUMBERS_SQL, False),
    (q.filter_date_range, q.FILTER_DATE_RANGE_SQL, False),
    (q.lists_to_strings, q.LISTS_TO_STRINGS_SQL, False),
    (q.count_rows, q.COUNT_ROWS_SQL, False),
    (q.row_count_report, q.ROW_COUNT_REPORT_SQL, True),
    (q.profile_list_sizes, q.PROFILE_LIST_SIZES_SQL, False),
    (q.latest_nulls_first, q.LATEST_NULLS_FIRST_SQL, True),
    (q.latest_nulls_last, q.LATEST_NULLS_LAST_SQL, True),
    (q.preview_rows, q.PREVIEW_ROWS_SQL, True),
]


@pytest.mark.parametrize("query,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_query_matches_sql(spark, request, folder, query, sql, ordered):
    base = request.getfixturevalue(folder)
    assert_same_rows(query(spark, base), sql, base, ordered=ordered)


def test_unnest_laws(spark, sf001):
    """Row count is the sum of max(1, list length); regrouping restores each list."""
    from pyspark.sql import functions as F

    src = q.read_source(spark, sf001)
    items = q.unnest_line_items(spark, sf001)
    expected = src.select(F.sum(F.greatest(F.lit(1), F.coalesce(F.size("stolineitem"), F.lit(0))))).first()[0]
    assert items.count() == expected
    regrouped = (
        items.where("sequence_id IS NOT NULL")
        .groupBy("stonumber", "destinationpoint")
        .agg(F.array_sort(F.collect_list(F.struct("sequence_id", F.struct("lineitemid", "materialcode", "quantity", "uom").alias("e")))).alias("l"))
        .select("stonumber", "destinationpoint", F.transform("l", lambda x: x["e"]).alias("l"))
    )
    # A NULL element comes back as an element with NULL fields.
    original = src.where(F.size("stolineitem") > 0).select(
        "stonumber", "destinationpoint",
        F.transform("stolineitem", lambda e: F.struct(*[e[f].alias(f) for f in ("lineitemid", "materialcode", "quantity", "uom")])).alias("l"),
    )
    assert regrouped.exceptAll(original).count() == 0
    assert original.exceptAll(regrouped).count() == 0


def test_unnest_plan_has_no_exchange(spark, sf001):
    plan = q.unnest_line_items(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan
    assert "Generate" in plan

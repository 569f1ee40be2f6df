"""Results do not depend on the number of shuffle partitions (or scan buckets)."""

from __future__ import annotations

import pytest

from flatload.queries import changes, devices, streams
from tests.helpers import spark_rows

QUERIES = [
    changes.latest_change_per_key,
    changes.merge_upsert,
    devices.dedup_device_postings,
    streams.stream_late_changes,
]


@pytest.mark.parametrize("query", QUERIES, ids=[q.__name__ for q in QUERIES])
def test_same_result_for_any_partition_count(spark, odd, query):
    results = []
    for n in (1, 7, 64):
        spark.conf.set("spark.sql.shuffle.partitions", str(n))
        try:
            results.append(sorted(spark_rows(query(spark, odd)), key=repr))
        finally:
            spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert results[0] == results[1] == results[2]

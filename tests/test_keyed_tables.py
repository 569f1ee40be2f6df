"""Tables in folders by key: partial writes, publishing in one step, and earlier versions."""

from __future__ import annotations

import glob
import os

import pytest
from pyspark.sql import functions as F

from flatload.plans import upkeep
from flatload.queries import upkeep as q
from flatload.sinks.keyed import KeyedTables
from tests.helpers import spark_rows


@pytest.fixture()
def store(spark, sf0001, scratch):
    found = KeyedTables(spark, scratch, q.KEY)
    found.publish(q.loaded_tables(spark, sf0001))
    return found


def files_of(store) -> dict[str, float]:
    return {f: os.path.getmtime(f) for f in glob.glob(f"{store.root}/[A-Z]*/**/*.parquet", recursive=True)}


def contents(tables) -> dict[str, list]:
    return {name: sorted(spark_rows(df), key=repr) for name, df in tables.items()}


def test_an_upsert_writes_only_the_folders_of_its_orders(spark, sf0001, store):
    before, rows = files_of(store), contents(store.tables())
    changes = q.all_latest_changes(spark, sf0001).orderBy(*q.KEY).limit(2)
    folders = {r[0] for r in changes.select(store.folder()).collect()}
    upkeep.apply_changes(changes, store, q.SPEC)
    after = files_of(store)
    assert before.items() <= after.items()
    assert {int(f.split("_folder=")[1].split("/")[0]) for f in after.keys() - before.keys()} <= folders
    changed = {tuple(r) for r in changes.select(*q.KEY).collect()}
    for name, own in contents(store.tables()).items():
        assert [r for r in own if r[:2] not in changed] == [r for r in rows[name] if r[:2] not in changed]
    assert contents(store.tables(1)) == rows


def test_readers_see_a_version_only_when_it_is_complete(spark, store):
    rows = contents(store.tables())
    draft = store.draft()
    keys = store.tables()[q.SPEC.parent_table].select(*q.KEY)
    draft.replace_keys(keys, {name: df.limit(0) for name, df in store.tables().items()})
    assert store.current() == 1 and contents(store.tables()) == rows
    assert draft.publish() == 2 and not any(contents(store.tables()).values())
    store.switch_to(1)
    assert store.current() == 1 and contents(store.tables()) == rows
    assert store.publish({"T": keys}) == 3 and list(store.tables()) == ["T"]
    with pytest.raises(ValueError):
        store.switch_to(9)


def test_a_failed_write_leaves_the_version(spark, store):
    tables = store.tables()
    tables["STOLINEITEM_LIST"] = tables["STOLINEITEM_LIST"].withColumn("quantity", F.raise_error(F.lit("stopped")).cast("int"))
    with pytest.raises(Exception, match="stopped"):
        store.publish(tables)
    assert store.current() == 1 and set(store.tables()) == set(q.LOADED)


def test_a_write_evaluates_its_rows_once(spark, scratch):
    seen = spark.sparkContext.accumulator(0)

    def counted(row):
        seen.add(1)
        return row

    rows = spark.sparkContext.parallelize([(str(i), "A") for i in range(100)], 3).map(counted).toDF("stonumber string, destinationpoint string")
    store = KeyedTables(spark, scratch, q.KEY)
    store.publish({"T": rows})
    assert seen.value == 100 and store.tables()["T"].count() == 100


def test_missing_keys_repeats_and_a_large_order_are_stored_whole(spark, scratch):
    rows = [(None, None, 1), (None, "A", None), ("", "A", 1), ("1", "A", 2), ("1", "A", 2), *(("2", "A", i) for i in range(200))]
    table = spark.createDataFrame(rows, "stonumber string, destinationpoint string, quantity int")
    store = KeyedTables(spark, scratch, q.KEY)
    store.publish({"T": table.repartition(4), "EMPTY": table.limit(0)})
    assert contents(store.tables()) == {"T": sorted(spark_rows(table), key=repr), "EMPTY": []}

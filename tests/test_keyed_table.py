import os

import pytest
from pyspark.sql import functions as F

from tessera.session import work_dir
from tessera.sinks.keyed import KeyedTable

SCHEMA = "id string, kind string, value int, at int"


@pytest.fixture
def table(spark):
    schema = spark.createDataFrame([], SCHEMA).schema
    return KeyedTable(spark, work_dir(spark, "keyed"), schema, ["id", "kind"], [F.col("at")], parts=8)


def files(table):
    """Every data file with the time it was written."""
    found = {}
    for folder, _, names in os.walk(table.path.removeprefix("file:")):
        found |= {(folder, x): os.stat(f"{folder}/{x}").st_mtime_ns for x in names if x.endswith(".parquet")}
    return found


def rows(table):
    return {(x.id, x.kind): x.value for x in table.read().collect()}


def test_one_row_rewrites_one_part(spark, table):
    table.upsert(spark.createDataFrame([(str(i), None, i, 0) for i in range(200)], SCHEMA), 0)
    before = files(table)
    assert len({folder for folder, _ in before}) == 8
    table.upsert(spark.createDataFrame([("7", None, -1, 1)], SCHEMA), 1)
    after = files(table)
    assert len({folder for (folder, _), _ in before.items() ^ after.items()}) == 1
    assert rows(table) == {(str(i), None): -1 if i == 7 else i for i in range(200)}


def test_latest_row_of_a_key_wins_and_replays_change_nothing(spark, table):
    assert rows(table) == {}
    first = spark.createDataFrame([("a", "x", 1, 5), ("a", "x", 2, 6), (None, None, 3, 1), ("a", None, 4, 1)], SCHEMA)
    table.upsert(first, 0)
    table.upsert(first, 0)
    assert rows(table) == {("a", "x"): 2, (None, None): 3, ("a", None): 4} and table.read().count() == 3
    table.upsert(spark.createDataFrame([(None, None, 9, 2)], SCHEMA), 1)
    stored = files(table)
    table.upsert(first, 0)
    assert files(table) == stored and rows(table)[None, None] == 9


def test_a_broken_upsert_is_completed(spark, table, monkeypatch):
    """The job ends after the rows are staged and before they are in place."""
    table.upsert(spark.createDataFrame([("a", "x", 1, 1), ("b", "x", 1, 1)], SCHEMA), 0)
    staged = table.staged.write

    def fail(*args):
        staged(*args)
        raise RuntimeError("lost")

    monkeypatch.setattr(table.staged, "write", fail)
    updates = spark.createDataFrame([("a", "x", 2, 2), ("c", "x", 2, 2)], SCHEMA)
    with pytest.raises(RuntimeError):
        table.upsert(updates, 1)
    assert rows(table) == {("a", "x"): 1, ("b", "x"): 1}
    table.upsert(updates, 1)
    assert rows(table) == {("a", "x"): 2, ("b", "x"): 1, ("c", "x"): 2}


def test_an_empty_upsert(spark, table):
    table.upsert(spark.createDataFrame([], SCHEMA), 0)
    assert rows(table) == {}
    table.upsert(spark.createDataFrame([("a", "x", 1, 1)], SCHEMA), 1)
    assert rows(table) == {("a", "x"): 1}

import json
import hashlib

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tessera.operators.copies import number_copies, split_repeated
from tessera.operators.ranking import number_in_order, with_dense_rank


@pytest.fixture(scope="module")
def rows(spark):
    """A third of the rows has one group and value; some have no group or no value."""
    group = F.when(F.col("id") % 3 == 0, "hot").when(F.col("id") % 11 != 0, F.concat(F.lit("g"), F.col("id") % 7))
    value = F.when(F.col("id") % 3 == 0, 5).when(F.col("id") % 13 != 0, F.col("id") % 97)
    return spark.range(5000).select("id", group.alias("group"), value.alias("value")).repartition(6).cache()


def test_dense_rank_equals_the_window_one(rows):
    found = with_dense_rank(rows, ["group"], "value", "rank")
    wanted = rows.withColumn("rank", F.dense_rank().over(Window.partitionBy("group").orderBy(F.desc("value"))))
    assert sorted(map(str, found.collect())) == sorted(map(str, wanted.collect()))


def test_numbers_have_no_gaps_and_follow_the_order(rows):
    numbered = number_in_order(rows, [F.desc("value"), F.asc("id")], "n").orderBy("n").collect()
    assert [x.n for x in numbered] == list(range(1, 5001))
    assert [x.id for x in numbered] == [x.id for x in rows.orderBy(F.desc("value"), "id").collect()]
    assert number_in_order(rows.where("false"), [F.asc("id")], "n").collect() == []


def test_only_repeated_rows_are_grouped(rows):
    few = rows.select("group", "value").union(rows.select("group", "value").where("group = 'g1'")).unionByName(
        rows.sparkSession.createDataFrame([("alone", 1), (None, 1), ("1", None)], "group string, value long"))
    once, repeated = split_repeated(few)
    counts = few.groupBy("group", "value").count()
    assert once.count() == counts.where("count = 1").count() > 0
    assert repeated.count() == counts.where("count > 1").agg(F.sum("count")).first()[0]
    want = []
    for x in counts.collect():
        content = json.dumps({k: v for k, v in (("group", x["group"]), ("value", x["value"])) if v is not None}, separators=(",", ":"))
        want += [(hashlib.sha256(content.encode()).hexdigest(), i + 1) for i in range(x["count"])]
    assert sorted((x["_row_key"], x["_copy"]) for x in number_copies(few, chunk=100).collect()) == sorted(want)

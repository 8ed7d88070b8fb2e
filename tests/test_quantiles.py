import pytest
from pyspark.sql import functions as F

from tessera.operators import quantiles
from tessera.operators.quantiles import exact_quantiles

QUARTILES = {"q25": 0.25, "q50": 0.5, "q75": 0.75, "top": 1.0}


@pytest.fixture(scope="module")
def measures(spark):
    """A hot group of continuous values, one of which a third of its rows has, small groups, and missing values."""
    group = F.when(F.col("id") % 3 > 0, "hot").when(F.col("id") % 5 > 0, F.concat(F.lit("g"), F.col("id") % 900))
    value = F.when(F.col("id") % 9 == 1, 0.25).when(F.col("id") % 17 > 0, F.pow(F.rand(4), 3) * 1000 - 1)
    return spark.range(20_000).select(group.alias("group"), value.alias("value")).repartition(5).cache()


@pytest.mark.parametrize("at_once", [20, 1_000_000])
def test_equal_those_of_percentile(measures, monkeypatch, at_once):
    left = []
    pick = quantiles._pick
    monkeypatch.setattr(quantiles, "_pick", lambda values, ranks, few: left.append(ranks.agg(F.max("inside")).first()[0]) or pick(values, ranks, few))
    found = {x["group"]: tuple(x)[1:] for x in exact_quantiles(measures, "group", "value", QUARTILES, at_once).collect()}
    plain = measures.groupBy("group").agg(F.count("value"), *(F.percentile("value", p) for p in QUARTILES.values())).where("count(value) > 0")
    expected = {x["group"]: tuple(x)[1:] for x in plain.collect()}
    assert found.keys() == expected.keys()
    assert all(found[x] == pytest.approx(expected[x], rel=1e-12) for x in found)
    assert left[0] <= at_once


def test_no_rows_no_quantiles(measures):
    assert exact_quantiles(measures.where("value > 1e9"), "group", "value", QUARTILES).collect() == []

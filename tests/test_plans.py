"""Physical-plan properties that keep the jobs cheap at scale."""

import pytest

from tessera.plans import census, rentals, trips
from tessera.sources.tables import TableSet


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def t(spark, sf001):
    return TableSet(spark, sf001)


def test_scans_read_only_needed_columns(t):
    plan = _plan(rentals.top_revenue_category(t.payment, t.rental, t.inventory, t.film_category))
    assert "ReadSchema: struct<rental_id:bigint,amount:decimal(5,2)>" in plan
    assert "ReadSchema: struct<rental_id:bigint,inventory_id:bigint>" in plan
    plan = _plan(trips.station_month_metrics(t.bike_trips))
    assert "ReadSchema: struct<departure:timestamp,departure_id:string,return_id:string>" in plan


def test_station_counts_take_one_shuffle(t):
    plan = _plan(trips.station_month_metrics(t.bike_trips))
    assert plan.count("Exchange hashpartitioning") == 1
    assert "SortMergeJoin" not in plan and "BroadcastHashJoin" not in plan


def test_rental_aggregates_are_partial_before_the_shuffle(t):
    plan = _plan(rentals.actors_by_rentals(t.payment, t.rental, t.inventory, t.film_actor))
    assert "partial_sum" in plan and "partial_count" in plan


def test_group_max_is_joined_back_not_windowed(spark, monkeypatch):
    from tessera.operators import relational
    from tessera.plans import salaries

    rows = spark.createDataFrame(
        [(1, "SE", "a", 1, 1, "x")], "id long, experience_level string, job_title string, salary long, salary_in_usd long, employee_residence string"
    )
    plan = _plan(salaries.salary_level_max(rows))
    assert "Window" not in plan and "hashpartitioning" not in plan
    monkeypatch.setattr(relational, "FEW_GROUPS", 0)
    plan = _plan(salaries.salary_level_max(rows))
    assert "Window" not in plan and "partial_max" in plan


def test_census_quartiles_use_bounded_state(spark):
    people = spark.createDataFrame([(1, 30, "r")], "person_id long, age int, race string")
    plan = _plan(census.age_profile(people))
    assert "percentile" in plan and "collect_list" not in plan


def test_per_key_choices_are_partial_aggregates_not_windows(spark):
    from pyspark.sql import functions as F

    from tessera.operators.quality import mark_duplicates
    from tessera.operators.relational import first_per_key
    from tessera.operators.upsert import upsert

    # one key holds a third of the rows
    rows = spark.range(300).select(
        F.when(F.col("id") % 3 == 0, F.lit(0)).otherwise(F.col("id")).alias("k"),
        F.col("id").alias("pos"),
        F.lit(None).cast("string").alias("reason"),
    )
    plans = {
        "first_per_key": _plan(first_per_key(rows, ["k"], ["pos"])),
        "upsert": _plan(upsert(rows.limit(0), rows, ["k"], [F.col("pos")])),
        "mark_duplicates": _plan(mark_duplicates(rows, "k", ["pos"])),
    }
    for name, plan in plans.items():
        assert "Window" not in plan, name
        assert "partial_" in plan, name
    picked = first_per_key(rows, ["k"], ["pos"]).where("k = 0").first()
    assert picked.pos == 0
    assert mark_duplicates(rows, "k", ["pos"]).where("reason IS NULL").count() == 201

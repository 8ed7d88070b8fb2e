import pytest
from pyspark.sql import functions as F

from tessera.operators.changes import apply_changes, capture_changes
from tessera.plans import apps
from tessera.session import work_dir
from tests.oracle import assert_matches

CASES = [
    (apps.run_capture_changes, apps.CAPTURE_CHANGES_SQL),
    (apps.run_apply_changes, apps.APPLY_CHANGES_SQL),
    (apps.run_app_charts, apps.APP_CHARTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_catalog_jobs_match_sql(spark, data_root, folder, job, sql):
    tables = f"{data_root}/{folder}"
    assert_matches(job(spark, tables), tables, sql)


SCHEMA = "id string, title string, price int"


def _t(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def test_apply_of_capture_gives_after(spark):
    before = _t(spark, [("a", "A", 1), ("b", "B", None), ("c", "C", 3), ("d", None, 4)])
    after = _t(spark, [("a", "A", 1), ("b", "B", 2), ("d", "D", 4), ("e", "E", 5)])
    changes = capture_changes(before, after, "id").withColumn("_v", F.lit(1))
    got = {(r.id, r._action, r._is_update) for r in changes.collect()}
    assert got == {("b", "DELETE", True), ("b", "INSERT", True), ("c", "DELETE", False), ("d", "DELETE", True),
                   ("d", "INSERT", True), ("e", "INSERT", False)}
    merged, _ = apply_changes(before, changes, "id", ["_v"])
    assert sorted(map(tuple, merged.collect()), key=str) == sorted(map(tuple, after.collect()), key=str)


def test_rows_that_stay_the_same_are_not_shuffled(spark):
    path = work_dir(spark, "snapshots")
    rows = spark.range(20_000).select(F.col("id").cast("string").alias("id"), F.repeat(F.lit("x"), F.lit(50)).alias("title"), F.lit(1).alias("price"))
    rows.write.parquet(f"{path}/before")
    rows.withColumn("price", F.when(F.col("id") == "7", 2).otherwise(1)).write.parquet(f"{path}/after")
    changes = capture_changes(*(spark.read.parquet(f"{path}/{x}") for x in ("before", "after")), "id")
    plan = changes._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning" not in plan and "BroadcastHashJoin" in plan
    assert {(r.id, r._action, r._is_update, r.price) for r in changes.collect()} == {("7", "DELETE", True, 1), ("7", "INSERT", True, 2)}


def test_a_value_that_moves_to_another_column_is_a_change(spark):
    schema = "id string, a string, b string"
    before, after = spark.createDataFrame([("x", None, "v")], schema), spark.createDataFrame([("x", "v", None)], schema)
    assert capture_changes(before, after, "id").count() == 2


def test_history_leaves_out_lines_without_id(spark):
    line = lambda app_id, title: tuple({"id": app_id, "title": title}.get(c) for c in apps.CATALOG_COLUMNS)
    rows = [(*line("a", "A"), "apps_catalog_2026_01-00000.csv", 2), (*line(None, "no id"), "apps_catalog_2026_01-00000.csv", 3)]
    assert [(r.id, r.valid_from, r.valid_to) for r in apps.version_history(spark.createDataFrame(rows, apps.RAW_SCHEMA)).collect()] == [("a", "2026-01", None)]


def test_merge_truth_table(spark):
    target = _t(spark, [("p", "P", 1), ("q", "Q", 1), ("r", "R", 1)])
    rows = [
        ("p", "DELETE", False, "P", 1, 1),  # present: delete
        ("q", "INSERT", True, "Q2", 2, 1),  # present: replace
        ("q", "DELETE", True, "Q", 1, 1),  # old image: nothing
        ("r", "INSERT", False, "R2", 2, 1),  # present, not an update: nothing
        ("n", "INSERT", False, "N", 1, 1),  # absent: insert
        ("n", "INSERT", False, "N-later", 1, 2),  # repeated new id: first wins
        ("m", "INSERT", True, "M", 1, 1),  # absent update: nothing
        ("z", "DELETE", False, "Z", 1, 1),  # absent delete: nothing
    ]
    changes = spark.createDataFrame(rows, "id string, _action string, _is_update boolean, title string, price int, _v int")
    merged, effective = apply_changes(target, changes, "id", ["_v"])
    assert sorted(map(tuple, merged.collect())) == [("n", "N", 1), ("q", "Q2", 2), ("r", "R", 1)]
    assert {(r.id, r._action, r._is_update) for r in effective.collect()} == {
        ("p", "DELETE", False), ("q", "DELETE", True), ("q", "INSERT", True), ("n", "INSERT", False)}
    again, _ = apply_changes(merged, changes.where("_action = 'INSERT' AND NOT _is_update"), "id", ["_v"])
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, merged.collect()))


def test_upsert_option_applies_ignored_inserts(spark):
    target = _t(spark, [("r", "R", 1)])
    rows = [("r", "INSERT", False, "R2", 2, 1), ("m", "INSERT", True, "M", 1, 1)]
    changes = spark.createDataFrame(rows, "id string, _action string, _is_update boolean, title string, price int, _v int")
    plain, _ = apply_changes(target, changes, "id", ["_v"])
    assert sorted(map(tuple, plain.collect())) == [("r", "R", 1)]
    merged, _ = apply_changes(target, changes, "id", ["_v"], upsert=True)
    assert sorted(map(tuple, merged.collect())) == [("m", "M", 1), ("r", "R2", 2)]

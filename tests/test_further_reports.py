import datetime as dt

import pytest
from pyspark.sql import functions as F

from tessera.plans import apps, file_sync, reviews


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_history_holds_every_snapshot(spark, data_root, folder):
    """For every month the valid versions are the snapshot of that month, and neighbours differ."""
    tables = f"{data_root}/{folder}"
    history = apps.run_apps_history(spark, tables).cache()
    snapshots = apps.all_snapshots(spark.read.parquet(f"{tables}/app_listings.parquet")).where("id IS NOT NULL").cache()
    for month in sorted(x["month"] for x in snapshots.select("month").distinct().collect()):
        valid = history.where((F.col("valid_from") <= month) & (F.col("valid_to").isNull() | (F.col("valid_to") > month)))
        columns = apps.CATALOG_COLUMNS
        snapshot = snapshots.where(F.col("month") == month).select(columns)
        assert valid.count() == snapshot.count()
        assert valid.select(columns).exceptAll(snapshot).isEmpty()
    kept = [x for x in apps.CATALOG_COLUMNS if x != "id"]
    later = history.select("id", F.col("valid_from").alias("valid_to"), *[F.col(x).alias(f"_{x}") for x in kept])
    same = [F.col(x).eqNullSafe(F.col(f"_{x}")) for x in kept]
    assert history.join(later, ["id", "valid_to"]).where(F.forall(F.array(*same), lambda x: x)).isEmpty()


def test_months_to_reload(spark):
    day = dt.datetime(2026, 1, 1)
    files = spark.createDataFrame([("a_2024_7.csv", day), ("a_2024_07_metrics.csv", day), ("b.csv", day), ("a_2024_8.csv", day)], "name string, modified timestamp")
    target = spark.createDataFrame([("a_2024_8.csv", day)], "name string, modified timestamp")
    found = file_sync.changed_monthly_files(files, target)
    assert [tuple(x) for x in file_sync.months_to_reload(found).collect()] == [(2024, 7)]
    assert file_sync.months_to_reload(file_sync.changed_monthly_files(files, files)).isEmpty()


def test_complaint_words(spark):
    rows = [(1, "Bad bad app"), (2, "bad"), (3, "bad"), (5, "good App"), (4, "bad"), (5, None), (5, "!")]
    found = {x["word"]: tuple(x)[1:] for x in reviews.complaint_words(spark.createDataFrame(rows, "score int, content string")).collect()}
    assert found == {"bad": (2, 1, 4.0), "app": (1, 1, 2.0), "good": (0, 1, 0.0)}

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tessera.operators.levels import levels_over_time
from tessera.plans import error_patterns, film_stock, log_archive, station_forecast
from tests.oracle import assert_matches

CASES = {
    error_patterns.run_error_groups: error_patterns.ERROR_GROUPS_SQL,
    error_patterns.run_unusual_error_hours: error_patterns.UNUSUAL_ERROR_HOURS_SQL,
    film_stock.run_film_stock_outs: film_stock.FILM_STOCK_OUTS_SQL,
    log_archive.run_logs_archive: log_archive.LOGS_ARCHIVE_SQL,
}


@pytest.mark.parametrize("job", CASES, ids=lambda x: x.__name__)
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, folder, job):
    tables = f"{data_root}/{folder}"
    assert_matches(job(spark, tables), tables, CASES[job])


def test_levels_are_the_same_in_stretches_of_any_length(spark):
    rows = [("a", 0, 1), ("a", 5, 1), ("a", 5, -1), ("a", 9, 2), ("a", 40, -3), ("b", 7, 1)]
    changes = spark.createDataFrame(rows, "key string, at long, change int")
    want = {("a", 0, 5, 1), ("a", 5, 9, 1), ("a", 9, 40, 3), ("a", 40, None, 0), ("b", 7, None, 1)}
    for stretch in (1, 6, 1000):
        assert {tuple(x) for x in levels_over_time(changes, ["key"], stretch).collect()} == want


def test_numbers_and_ids_in_messages(spark):
    """Messages made up for the test."""
    texts = ["Timeout after 300 ms at 0x7fa2", "Timeout after 5 ms at a1b2", "é9x!  Y_z", None]
    logs = spark.createDataFrame([("Error", x, "b", 1.0) for x in texts], "severity string, error_message string, bundle_id string, date double")
    found = {x["pattern"]: x["errors"] for x in error_patterns.error_groups(logs).collect()}
    assert found == {"Timeout after # ms at #": 2, "é#!  Y_z": 1, None: 1}


def test_usual_is_the_median_with_quiet_hours(spark):
    """A bundle with 12 errors in each of 84 hours usually has 6, one with 83 such hours has 0."""
    errors = [("old", 0)]
    for bundle, busy in (("half", 84), ("less", 83)):
        errors += [(bundle, 10 + h) for h in range(busy) for _ in range(12)] + [(bundle, 170)] * 18
    logs = spark.createDataFrame([("Error", b, 3600.0 * h) for b, h in errors], "severity string, bundle_id string, date double")
    found = {tuple(x) for x in error_patterns.unusual_error_hours(logs).select("bundle_id", "errorCount", "usual").collect()}
    assert found == {("less", 18, 0.0)}
    assert error_patterns.unusual_error_hours(logs, factor=2.9).count() == 2


def _rows(df):
    return sorted(map(str, df.collect()))


def test_archive_does_not_depend_on_runs(spark, sf0001, tmp_path):
    lines = spark.read.parquet(f"{sf0001}/error_logs.parquet")
    whole = log_archive.LogArchive(spark, f"{tmp_path}/whole")
    whole.take_in(lines)
    assert whole.read().agg(F.sum("copies")).first()[0] == lines.count()
    parts = log_archive.LogArchive(spark, f"{tmp_path}/parts")
    third = F.pmod(F.hash("source_file"), F.lit(3))
    for part in (2, 0, 0, 1):
        parts.take_in(lines.where(third == part))
    assert parts.planned.versions() == [1, 2, 3]
    assert _rows(parts.read()) == _rows(whole.read())


def test_archive_finishes_a_run_that_died(spark, sf0001, tmp_path, monkeypatch):
    """The run dies before its files are noted as taken in, after their lines are in place."""
    lines = spark.read.parquet(f"{sf0001}/error_logs.parquet")
    archive = log_archive.LogArchive(spark, str(tmp_path))

    def die(*args):
        raise RuntimeError("executor lost")

    with monkeypatch.context() as broken:
        broken.setattr(archive.taken, "write", die)
        with pytest.raises(RuntimeError):
            archive.take_in(lines, dt.datetime(2026, 3, 9))
    archive.take_in(lines)
    assert archive.read().agg(F.sum("copies")).first()[0] == lines.count()
    assert archive.taken.versions() == [1, 2]


def test_forecast_beats_the_usual_number(spark, sf001):
    trips = spark.read.parquet(f"{sf001}/bike_trips.parquet")
    found = station_forecast.station_forecast(trips).cache()
    stations = found.select("station_id").distinct().count()
    assert found.count() == found.select("station_id", "hour").distinct().count() == 168 * stations
    error = lambda x: F.sum((F.col(x) - F.col("departures")) ** 2)
    forecast, usual, least = found.agg(error("forecast"), error("usual"), F.min("forecast")).first()
    assert forecast < usual and least >= 0


def test_forecast_ignores_the_week_itself(spark, sf001):
    trips = spark.read.parquet(f"{sf001}/bike_trips.parquet")
    last = trips.agg(F.max("departure")).first()[0]
    week = F.to_date(F.lit(last)) - F.expr("INTERVAL 6 DAYS")
    fewer = trips.where((F.col("departure") < week) | (F.col("departure") == F.lit(last)))
    columns = ["station_id", "hour", "forecast", "usual"]
    assert _rows(station_forecast.station_forecast(trips).select(columns)) == _rows(station_forecast.station_forecast(fewer).select(columns))
    assert station_forecast.station_forecast(trips.limit(0)).isEmpty()

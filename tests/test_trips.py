import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from tessera.functions.naming import pascal_case
from tessera.plans import trips
from tessera.sources.tables import read_table
from tests.oracle import assert_matches

CASES = [
    (lambda s, d: trips.station_flow(read_table(s, d, "bike_trips")), trips.STATION_FLOW_SQL),
    (trips.run_station_month_metrics, trips.STATION_MONTH_METRICS_SQL),
    (trips.run_daily_trip_averages, trips.DAILY_TRIP_AVERAGES_SQL),
    (trips.run_daily_trip_averages_ignore_nulls, trips.DAILY_TRIP_AVERAGES_IGNORE_NULLS_SQL),
    (trips.run_trips_split_by_month, trips.TRIPS_SPLIT_BY_MONTH_SQL),
    (trips.run_station_metric_items, trips.STATION_METRIC_ITEMS_SQL),
    (trips.run_trips_publish, trips.TRIPS_PUBLISH_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_trip_jobs_match_sql(spark, data_root, folder, job, sql):
    tables = f"{data_root}/{folder}"
    assert_matches(job(spark, tables), tables, sql)


def test_pascal_case_rule():
    assert pascal_case("avg_speed (km/h)") == "AvgSpeedKmH"
    assert pascal_case("air_temperature_deg_c") == "AirTemperatureDegC"
    assert pascal_case("Air temperature (degC)") == "AirTemperatureDegC"
    assert pascal_case("distance_m") == "DistanceM"


def _trip(spark, rows):
    full = []
    for dep, dep_id, ret_id, dist in rows:
        full.append((dep, dep, dep_id, None, ret_id, None, dist, 1.0, 1.0, None, None, None, None, None))
    return spark.createDataFrame(full, trips.TRIP_SCHEMA).withColumn("source_file", F.lit("citybikes_2025_5.csv"))


def test_null_stations_never_match_and_zero_mean(spark):
    t = dt.datetime(2025, 5, 1, 10)
    df = _trip(spark, [(t, "001", None, 10.0), (t, None, "002", None), (t, "001", "001", 4.0)])
    flow = {(r.station_id, r.departure_count, r.return_count) for r in trips.station_flow(df).collect()}
    assert flow == {("001", 2, 1), ("002", None, 1), (None, 0, None), (None, None, 0)}
    avg = trips.daily_trip_averages(df).collect()[0]
    assert avg.DistanceM == pytest.approx(14.0 / 3)
    assert trips.daily_trip_averages(df, nulls_as_zero=False).collect()[0].DistanceM == pytest.approx(7.0)


def test_trip_items_are_stable_and_unique_for_copies(spark):
    t = dt.datetime(2025, 5, 1, 10, 0, 11)
    df = _trip(spark, [(t, "001", "002", 10.0)] * 3 + [(t, "001", None, None), (None, "009", "009", 1.0)])
    first = trips.trip_items(df).collect()
    again = trips.trip_items(df).collect()
    assert len(first) == 4 and len({r.Index for r in first}) == 4
    assert sorted(r.Index for r in first) == sorted(r.Index for r in again)
    assert {r.Departure for r in first} == {"2025-05-01 10:00:11"}
    with_null = [json.loads(r.item) for r in first if json.loads(r.item)["ReturnId"] == {"N": "0"}]
    assert len(with_null) == 1 and with_null[0]["DistanceM"] == {"N": "0"} and with_null[0]["Day"] == {"S": "2025-05-01"}


def test_copy_numbering_splits_large_groups(spark):
    from tessera.operators.copies import number_copies

    df = spark.range(2500).select(F.lit("same").alias("v"))
    out = number_copies(df, chunk=100)
    assert out.select("_copy").distinct().count() == 2500
    assert out.agg(F.min("_copy"), F.max("_copy")).first() == (1, 2500)


def test_month_split_keeps_departure_order(spark, sf001):
    from tessera.session import work_dir

    out = work_dir(spark, "split-test")
    trips.split_by_month(spark.read.parquet(f"{sf001}/bike_trips.parquet"), out)
    month = spark.read.parquet(f"{out}/year=2025/month=6").select("departure", F.input_file_name().alias("f"))
    rows = month.collect()
    ordered = sorted(rows, key=lambda r: (r.f, ))
    deps = [r.departure for r in ordered]
    assert deps == sorted(deps)


def test_trip_items_job_writes_every_trip(spark, sf001):
    items = trips.run_trip_items(spark, sf001)
    n = spark.read.parquet(f"{sf001}/bike_trips.parquet").where("departure IS NOT NULL").count()
    assert items.count() == n and items.select("Index").distinct().count() == n


def test_ready_months_need_both_files(spark):
    names = spark.createDataFrame(
        [("citybikes_2025_5.csv",), ("citybikes_2025_5_metrics.csv",), ("citybikes_2025_6.csv",),
         ("citybikes_2025_7_metrics.csv",), ("notes.txt",)],
        "name string",
    )
    got = {(r.year, r.month): r.ready for r in trips.ready_months(names).collect()}
    assert got == {(2025, 5): True, (2025, 6): False, (2025, 7): False}


def test_publish_covers_every_ready_month(spark, sf001):
    from tessera.session import work_dir

    bike = spark.read.parquet(f"{sf001}/bike_trips.parquet")
    root = work_dir(spark, "publish-test")
    trips.publish_station_flow(spark, trips.station_flow(bike), f"{root}/metrics")
    out = trips.publish_ready_months(spark, bike, f"{root}/metrics", f"{root}/items").collect()
    months = {tuple(r) for r in bike.select(*trips.file_period("source_file")).distinct().collect()}
    assert {(r.year, r.month) for r in out} == months
    assert all(r.station_items > 0 and r.trip_items > 0 for r in out)
    written = trips.read_item_batches(spark, f"{root}/items/trips", "Departure: string, Index: string, item: string")
    assert written.count() == sum(r.trip_items for r in out) == bike.where("departure IS NOT NULL").count()
    stations = trips.read_item_batches(spark, f"{root}/items/station_metrics", "Month: string, StationId: string, item: string, batch: bigint")
    assert stations.count() == sum(r.station_items for r in out)
    days = trips.read_item_batches(spark, f"{root}/items/daily_means", "Day: string, item: string")
    assert days.count() == bike.where("departure IS NOT NULL").select(F.date_format("departure", "yyyy-MM-dd")).distinct().count()


def test_item_keys_do_not_depend_on_the_session_zone(spark):
    from tessera.operators.copies import number_copies

    df = spark.createDataFrame([(dt.datetime(2025, 5, 1, 10, 0, 11), "001")], "departure timestamp, departure_id string")
    keys = []
    for zone in ("UTC", "America/New_York"):
        spark.conf.set("spark.sql.session.timeZone", zone)
        keys.append(number_copies(df).first()._row_key)
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert keys[0] == keys[1]


def test_no_trips_no_rows(spark):
    from tessera.session import work_dir

    root, none = work_dir(spark, "no-trips"), _trip(spark, [])
    trips.publish_station_flow(spark, trips.station_flow(none), f"{root}/metrics")
    assert trips.read_station_flow(spark, f"{root}/metrics").count() == 0
    trips.split_by_month(none, f"{root}/months")
    assert trips.month_folders_summary(spark, f"{root}/months").count() == 0


def test_one_departure_time_is_split(spark):
    from tessera.session import work_dir

    out, day = work_dir(spark, "hot-time"), dt.datetime(2025, 5, 1)
    merge = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(merge, "false")
    try:
        trips.split_by_month(_trip(spark, [(day, "001", "002", 1.0)] * 4000), out)
    finally:
        spark.conf.unset(merge)
    sizes = [x["count"] for x in spark.read.parquet(out).groupBy(F.input_file_name()).count().collect()]
    assert sum(sizes) == 4000 and max(sizes) < 2000

"""Forecast a week of hourly departures for every bike station, and compare it with what came.

Most stations see few trips in any one hour, so their own hourly means are mostly chance. The forecast
therefore begins with the daily pattern that all stations share and moves towards a station's own
pattern as far as its trips bear it out; the day of the week is weighed in the same way.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import use_utc
from tessera.sources.tables import read_table

#: A pattern of its own counts half once it rests on this many trips.
TRIPS_FOR_HALF = 30
WEEK_HOURS = 168


def _towards_own(seen: Column, expected: Column) -> Column:
    """Seen over expected trips, drawn towards 1 where there are few."""
    return (seen + TRIPS_FOR_HALF) / (expected + TRIPS_FOR_HALF)


def station_forecast(trips: DataFrame) -> DataFrame:
    """``station_id, hour, forecast, usual, departures`` for the seven UTC days that end with the latest departure.

    Every station with an earlier departure has a row for each of the 168 hours. Only trips before the
    week are learned from. usual is the station's mean in that hour of the day. One row per station is
    shuffled for the pattern, and the pattern that all share is a table of at most 168 rows.
    """
    spark = use_utc(trips.sparkSession)
    known = trips.where("departure_id IS NOT NULL AND departure IS NOT NULL").select(F.col("departure_id").alias("station_id"), "departure")
    first, last = known.agg(F.to_date(F.min("departure")), F.to_date(F.max("departure"))).first()
    if first is None:
        first = last = dt.date(1970, 1, 1)
    week = last - dt.timedelta(days=6)
    days = max((week - first).days, 1)
    start = F.lit(week).cast("timestamp")
    past = known.where(F.col("departure") < start)
    hour_of_day = F.hour("departure")

    day = F.pmod(F.date_diff(F.to_date("departure"), F.lit(week)), F.lit(7))
    by_day = past.groupBy((day * 24 + hour_of_day).alias("slot")).agg(F.count("*").alias("slot_trips"))
    by_hour = past.groupBy(hour_of_day.alias("of_day")).agg(F.count("*").alias("hour_trips"))
    share = F.coalesce("hour_trips", F.lit(0)) / past.agg(F.count("*")).scalar()
    slots = spark.range(WEEK_HOURS).select(F.col("id").cast("int").alias("slot"), (F.col("id") % 24).cast("int").alias("of_day"))
    same_days = F.floor((F.floor(F.col("slot") / 24) + days) / 7)
    expected = F.coalesce("hour_trips", F.lit(0)) * same_days / days
    shared = slots.join(F.broadcast(by_hour), "of_day", "left").join(F.broadcast(by_day), "slot", "left")
    shared = shared.select("slot", share.alias("share"), _towards_own(F.coalesce("slot_trips", F.lit(0)), expected).alias("day_factor"))

    stations = past.groupBy("station_id").agg(F.count("*").alias("trips"), F.array(*(F.count_if(hour_of_day == x) for x in range(24))).alias("by_hour"))
    rows = stations.withColumn("slot", F.explode(F.sequence(F.lit(0), F.lit(WEEK_HOURS - 1)))).join(F.broadcast(shared), "slot")
    came = known.where(F.col("departure") >= start).groupBy("station_id", F.date_trunc("hour", "departure").alias("hour")).agg(F.count("*").alias("came"))
    own = F.get("by_hour", F.col("slot") % 24)
    pattern = F.col("trips") * F.col("share")
    rows = rows.select(
        "station_id",
        F.timestamp_seconds(F.unix_seconds(start) + F.col("slot") * 3600).alias("hour"),
        (pattern / days * _towards_own(own, pattern) * F.col("day_factor")).alias("forecast"),
        (own / days).alias("usual"),
    )
    return rows.join(came, ["station_id", "hour"], "left").select("station_id", "hour", "forecast", "usual", F.coalesce("came", F.lit(0)).alias("departures"))


def run_station_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    return station_forecast(read_table(spark, tables_dir, "bike_trips"))

"""Which errors are widespread, and when a bundle has more of them than it usually has."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.plans.alerts import DEFAULT_THRESHOLD, ERROR_SEVERITY, error_counts, error_events, event_time
from tessera.session import use_utc
from tessera.sources.tables import read_table

#: A whole run of ASCII letters and digits with a digit in it. It begins only where a run begins, so long words take linear time.
NUMBER_OR_ID = "(?<![A-Za-z0-9])[A-Za-z]*+[0-9][A-Za-z0-9]*+"


def error_groups(logs: DataFrame) -> DataFrame:
    """``pattern, errors, bundles, first_error, last_error``: errors whose messages differ only in numbers and ids.

    Errors are counted by pattern and bundle first, so one fault that makes up most of the log is
    spread out, and bundles need no set of their own for each pattern. Errors without a time count, too.
    """
    use_utc(logs.sparkSession)
    errors = logs.where(F.col("severity") == ERROR_SEVERITY)
    errors = errors.select(F.regexp_replace("error_message", NUMBER_OR_ID, "#").alias("pattern"), "bundle_id", event_time().alias("ts"))
    by_bundle = errors.groupBy("pattern", "bundle_id").agg(F.count("*").alias("n"), F.min("ts").alias("first"), F.max("ts").alias("last"))
    return by_bundle.groupBy("pattern").agg(
        F.sum("n").alias("errors"), F.count("bundle_id").alias("bundles"), F.min("first").alias("first_error"), F.max("last").alias("last_error")
    )


ERROR_GROUPS_SQL = """
SELECT regexp_replace(error_message, '[A-Za-z]*[0-9][A-Za-z0-9]*', '#', 'g') AS pattern, count(*) AS errors, count(DISTINCT bundle_id) AS bundles,
       make_timestamp(min(t)) AS first_error, make_timestamp(max(t)) AS last_error
FROM (SELECT *, CASE WHEN isfinite(date) THEN CAST(round(date * 1000000) AS BIGINT) END AS t FROM error_logs WHERE severity = 'Error')
GROUP BY 1
"""

USUAL_HOURS = 168


def unusual_error_hours(logs: DataFrame, threshold: int = DEFAULT_THRESHOLD, factor: float = 3.0, hours: int = USUAL_HOURS) -> DataFrame:
    """``bundle_id, start, end, errorCount, usual``: hours with more than ``threshold`` errors and ``factor`` times the usual number.

    usual is the median over the bundle's ``hours`` hours before, those without errors included. The first
    ``hours`` hours of the log have no such past and give no row. Errors are counted before anything is
    ordered, so a window holds at most one row per hour of a bundle.
    """
    counts = error_counts(error_events(logs.where("bundle_id IS NOT NULL"), ["bundle_id"]), "1 hour", keys=["bundle_id"])
    counts = counts.withColumn("hour", F.expr("unix_seconds(start) div 3600"))
    before = Window.partitionBy("bundle_id").orderBy("hour").rangeBetween(-hours, -1)
    past = counts.withColumn("past", F.array_sort(F.collect_list("errorCount").over(before)))
    # Hours without errors come first in order: place p of all hours is place p - (hours - size) of those with errors.
    at = lambda place: F.coalesce(F.get("past", F.lit(place - hours) + F.size("past")), F.lit(0))
    usual = (at((hours - 1) // 2) + at(hours // 2)) / 2
    first = counts.agg(F.min("hour")).scalar()
    found = past.where((F.col("errorCount") > threshold) & (F.col("hour") >= first + hours)).withColumn("usual", usual)
    return found.where(F.col("errorCount") > factor * F.col("usual")).select("bundle_id", "start", "end", "errorCount", "usual")


UNUSUAL_ERROR_HOURS_SQL = """
WITH counts AS (
  SELECT bundle_id, CAST(floor(round(date * 1000000) / 3600000000) AS BIGINT) AS hour, count(*) AS n
  FROM error_logs WHERE severity = 'Error' AND bundle_id IS NOT NULL AND isfinite(date) GROUP BY 1, 2),
past AS (
  SELECT c.bundle_id, c.hour, c.n, median(coalesce(b.n, 0)) AS usual
  FROM counts c CROSS JOIN range(1, 169) AS r(back) LEFT JOIN counts b ON b.bundle_id = c.bundle_id AND b.hour = c.hour - back
  WHERE c.n > 10 AND c.hour >= (SELECT min(hour) + 168 FROM counts) GROUP BY ALL)
SELECT bundle_id, make_timestamp(hour * 3600000000) AS start, make_timestamp((hour + 1) * 3600000000) AS "end", n AS errorCount, usual
FROM past WHERE n > 3 * usual
"""


def run_error_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    return error_groups(read_table(spark, tables_dir, "error_logs"))


def run_unusual_error_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    return unusual_error_hours(read_table(spark, tables_dir, "error_logs"))

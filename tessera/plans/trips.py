"""City-bike trip metrics and exports.

A trip row has departure and return times and stations, measures (distance,
duration, speed, air temperature) and the monthly file it came in (``source_file``,
``citybikes_YYYY_M.csv``). Station ids are text with leading zeros and are never
converted to numbers.

Counting departures and returns per station is done in one pass: each trip is
stacked into a departure event and a return event, and one grouped count produces
both columns. That replaces two aggregations and a full outer join with a single
shuffle, and the partial aggregate absorbs a station that takes most of the traffic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, LongType, StringType, StructField, StructType, TimestampType

from tessera.functions.items import number_attribute, string_attribute, typed_item
from tessera.functions.naming import pascal_case
from tessera.operators.copies import number_copies
from tessera.operators.quantiles import exact_quantiles
from tessera.session import checkpoint_root, use_utc, work_dir
from tessera.sinks.files import CSV_WRITE_OPTIONS, publish_single_files, read_csv
from tessera.sources.files import CSV_READ_OPTIONS, file_listing
from tessera.sources.tables import read_table

# Column layout of a monthly trip CSV file, in file order.
TRIP_SCHEMA = StructType(
    [
        StructField("departure", TimestampType()),
        StructField("return", TimestampType()),
        StructField("departure_id", StringType()),
        StructField("departure_name", StringType()),
        StructField("return_id", StringType()),
        StructField("return_name", StringType()),
        StructField("distance_m", DoubleType()),
        StructField("duration_sec", DoubleType()),
        StructField("avg_speed_km_h", DoubleType()),
        StructField("departure_latitude", DoubleType()),
        StructField("departure_longitude", DoubleType()),
        StructField("return_latitude", DoubleType()),
        StructField("return_longitude", DoubleType()),
        StructField("air_temperature_deg_c", DoubleType()),
    ]
)
TRIP_COLUMNS = [f.name for f in TRIP_SCHEMA.fields]
MONTH_FOLDER_SCHEMA = StructType([*TRIP_SCHEMA.fields, StructField("year", IntegerType()), StructField("month", IntegerType())])
MEASURES = ["distance_m", "duration_sec", "avg_speed_km_h", "air_temperature_deg_c"]

METRICS_FILE_SCHEMA = StructType(
    [
        StructField("station_id", StringType()),
        StructField("departure_count", LongType()),
        StructField("return_count", LongType()),
    ]
)


def station_events(trips: DataFrame, *keys: str) -> DataFrame:
    """``*keys, side, station_id``: a departure ('D') and a return ('R') event per trip."""
    return trips.selectExpr(*keys, "stack(2, 'D', departure_id, 'R', return_id) AS (side, station_id)")


def station_flow(trips: DataFrame) -> DataFrame:
    """``source_file, station_id, departure_count, return_count`` per monthly file.

    A station that only departs has ``return_count`` NULL and vice versa. NULL ids never
    match each other: NULL departures give ``(NULL, 0, NULL)`` and NULL returns give
    ``(NULL, NULL, 0)``, as a full outer join on the ids would.
    """
    events = station_events(trips, "source_file")
    is_dep, is_ret = F.col("side") == "D", F.col("side") == "R"
    known = F.col("station_id").isNotNull()
    null_side = F.when(~known, F.col("side"))
    counts = events.groupBy("source_file", "station_id", null_side.alias("_null_side")).agg(
        F.count_if(is_dep).alias("_deps"),
        F.count_if(is_dep & known).alias("_known_deps"),
        F.count_if(is_ret).alias("_rets"),
        F.count_if(is_ret & known).alias("_known_rets"),
    )
    return counts.select(
        "source_file",
        "station_id",
        F.when(F.col("_deps") > 0, F.col("_known_deps")).alias("departure_count"),
        F.when(F.col("_rets") > 0, F.col("_known_rets")).alias("return_count"),
    )


STATION_FLOW_SQL = """
WITH dep AS (
  SELECT source_file, departure_id AS station_id, count(departure_id) AS departure_count
  FROM bike_trips GROUP BY 1, 2),
ret AS (
  SELECT source_file, return_id AS station_id, count(return_id) AS return_count
  FROM bike_trips GROUP BY 1, 2)
SELECT coalesce(d.source_file, r.source_file) AS source_file, coalesce(d.station_id, r.station_id) AS station_id,
       d.departure_count, r.return_count
FROM dep d FULL JOIN ret r ON d.source_file = r.source_file AND d.station_id = r.station_id
"""


def publish_station_flow(spark: SparkSession, flow: DataFrame, target_dir: str) -> None:
    """One CSV with a header per monthly file, named ``<file>_metrics.csv``, for every month.

    Each month's metrics are gathered into one task (one row per station, so small)
    and the part file is then renamed to the published name.
    """
    staged = f"{target_dir.rstrip('/')}/_staged"
    (
        flow.repartition("source_file")
        .write.mode("overwrite")
        .partitionBy("source_file")
        .options(**CSV_WRITE_OPTIONS)
        .csv(staged)
    )
    publish_single_files(
        spark, staged, "source_file", target_dir, lambda f: f"{f[:-4] if f.endswith('.csv') else f}_metrics.csv"
    )


def read_station_flow(spark: SparkSession, target_dir: str) -> DataFrame:
    """Read the published monthly metric files back, recovering each file's month from its name."""
    df = spark.read.schema(METRICS_FILE_SCHEMA).options(**CSV_READ_OPTIONS, pathGlobFilter="*_metrics.csv").csv(target_dir)
    source = F.regexp_replace(F.col("_metadata.file_name"), r"_metrics\.csv$", ".csv")
    return df.select(source.alias("source_file"), "station_id", "departure_count", "return_count")


def station_flow_from_files(spark: SparkSession, trips_dir: str, target_dir: str) -> None:
    """The monthly job: read the trip files with their declared schema and publish each month's station metrics."""
    trips = read_csv(spark, trips_dir, TRIP_SCHEMA).select("departure_id", "return_id", F.col("_metadata.file_name").alias("source_file"))
    publish_station_flow(spark, station_flow(trips), target_dir)


def month_label(ts) -> F.Column:
    """'YYYY-M-01' with an unpadded month, e.g. '2025-6-01'."""
    return F.format_string("%d-%d-01", F.year(ts), F.month(ts))


def station_month_metrics(trips: DataFrame) -> DataFrame:
    """``StationId, DepartureCount, ReturnCount, Month`` per station and departure month, zero-filled."""
    use_utc(trips.sparkSession)
    dated = trips.where(F.col("departure").isNotNull()).withColumn("Month", month_label(F.col("departure")))
    events = station_events(dated, "Month").where(F.col("station_id").isNotNull())
    return events.groupBy("station_id", "Month").agg(
        F.count_if(F.col("side") == "D").alias("DepartureCount"),
        F.count_if(F.col("side") == "R").alias("ReturnCount"),
    ).select(F.col("station_id").alias("StationId"), "DepartureCount", "ReturnCount", "Month")


STATION_MONTH_METRICS_SQL = """
WITH dated AS (
  SELECT *, printf('%d-%d-01', year(departure), month(departure)) AS Month FROM bike_trips WHERE departure IS NOT NULL),
ev AS (
  SELECT Month, 'D' AS side, departure_id AS station_id FROM dated
  UNION ALL SELECT Month, 'R', return_id FROM dated)
SELECT station_id AS StationId, count(*) FILTER (WHERE side = 'D') AS DepartureCount,
       count(*) FILTER (WHERE side = 'R') AS ReturnCount, Month
FROM ev WHERE station_id IS NOT NULL GROUP BY station_id, Month
"""


def daily_trip_averages(trips: DataFrame, nulls_as_zero: bool = True) -> DataFrame:
    """Per UTC departure day, the means of the four measures.

    With ``nulls_as_zero`` a missing measure counts as 0 and lowers the mean;
    otherwise it is left out of that mean.
    """
    use_utc(trips.sparkSession)
    dated = trips.where(F.col("departure").isNotNull())
    aggs = []
    for m in MEASURES:
        value = F.coalesce(F.col(m), F.lit(0.0)) if nulls_as_zero else F.col(m)
        aggs.append(F.avg(value).alias(pascal_case(m)))
    return dated.groupBy(F.date_format("departure", "yyyy-MM-dd").alias("Day")).agg(*aggs)


DAILY_TRIP_AVERAGES_SQL = """
SELECT strftime(departure, '%Y-%m-%d') AS Day,
       avg(coalesce(distance_m, 0)) AS DistanceM, avg(coalesce(duration_sec, 0)) AS DurationSec,
       avg(coalesce(avg_speed_km_h, 0)) AS AvgSpeedKmH, avg(coalesce(air_temperature_deg_c, 0)) AS AirTemperatureDegC
FROM bike_trips WHERE departure IS NOT NULL GROUP BY 1
"""

DAILY_TRIP_AVERAGES_IGNORE_NULLS_SQL = """
SELECT strftime(departure, '%Y-%m-%d') AS Day,
       avg(distance_m) AS DistanceM, avg(duration_sec) AS DurationSec,
       avg(avg_speed_km_h) AS AvgSpeedKmH, avg(air_temperature_deg_c) AS AirTemperatureDegC
FROM bike_trips WHERE departure IS NOT NULL GROUP BY 1
"""


def station_balance(trips: DataFrame) -> DataFrame:
    """``station_id, hour, departures, returns, balance``: hourly moves of every station and its running balance.

    Trips are counted per station and hour first; the running sum goes over those few rows.
    """
    use_utc(trips.sparkSession)
    moves = trips.selectExpr("stack(2, departure_id, departure, 1, return_id, `return`, 0) AS (station_id, moved, leaves)")
    moves = moves.where("station_id IS NOT NULL AND moved IS NOT NULL")
    hourly = moves.groupBy("station_id", F.date_trunc("hour", "moved").alias("hour")).agg(
        F.count_if(F.col("leaves") == 1).alias("departures"), F.count_if(F.col("leaves") == 0).alias("returns")
    )
    so_far = Window.partitionBy("station_id").orderBy("hour").rowsBetween(Window.unboundedPreceding, 0)
    return hourly.withColumn("balance", F.sum(F.col("returns") - F.col("departures")).over(so_far))


STATION_BALANCE_SQL = """
WITH moves AS (
  SELECT departure_id AS station_id, date_trunc('hour', departure) AS hour, 1 AS departs FROM bike_trips
  UNION ALL SELECT return_id, date_trunc('hour', "return"), 0 FROM bike_trips),
hourly AS (
  SELECT station_id, hour, sum(departs) AS departures, sum(1 - departs) AS returns
  FROM moves WHERE station_id IS NOT NULL AND hour IS NOT NULL GROUP BY 1, 2)
SELECT station_id, hour, departures, returns, sum(returns - departures) OVER (PARTITION BY station_id ORDER BY hour) AS balance
FROM hourly
"""


def run_station_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return station_balance(read_table(spark, tables_dir, "bike_trips"))


def trip_length_quartiles(trips: DataFrame) -> DataFrame:
    """``month, trips, q25, q50, q75``: how far people ride, by month of departure.

    trips counts those with a known distance. Distances are continuous and a month holds very
    many, so the quartiles are found by narrowing intervals, not by keeping all values in one task.
    """
    use_utc(trips.sparkSession)
    measured = trips.where("departure IS NOT NULL").select(F.date_format("departure", "yyyy-MM").alias("month"), "distance_m")
    return exact_quantiles(measured, "month", "distance_m", {"q25": 0.25, "q50": 0.5, "q75": 0.75}).withColumnRenamed("n", "trips")


TRIP_LENGTH_QUARTILES_SQL = """
SELECT strftime(departure, '%Y-%m') AS month, count(distance_m) AS trips, quantile_cont(distance_m, 0.25) AS q25,
       quantile_cont(distance_m, 0.5) AS q50, quantile_cont(distance_m, 0.75) AS q75
FROM bike_trips WHERE departure IS NOT NULL AND distance_m IS NOT NULL GROUP BY 1
"""


def run_trip_length_quartiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trip_length_quartiles(read_table(spark, tables_dir, "bike_trips"))


def split_by_month(trips: DataFrame, path: str) -> None:
    """Write trips with a departure time into ``year=/month=`` folders, ordered by departure.

    Rows are range-partitioned on departure, so each task holds one contiguous stretch
    of time; a random number splits a time at which many trips depart. They are sorted by (year, month, departure) within the task. That order already
    satisfies the writer's partition-column ordering, so no second sort can shuffle the
    rows of a month; part files read in name order are in departure order.
    """
    use_utc(trips.sparkSession)
    dated = trips.where(F.col("departure").isNotNull()).select(
        *TRIP_COLUMNS,
        F.year("departure").alias("year"),
        F.month("departure").alias("month"),
    )
    (
        dated.repartitionByRange("departure", F.rand(7))
        .sortWithinPartitions("year", "month", "departure")
        .write.mode("overwrite")
        .partitionBy("year", "month")
        .parquet(path)
    )


def month_folders_summary(spark: SparkSession, path: str) -> DataFrame:
    """``year, month, trips, first_departure, last_departure`` read back from the written folders."""
    return (
        spark.read.schema(MONTH_FOLDER_SCHEMA)
        .parquet(path)
        .groupBy("year", "month")
        .agg(
            F.count("*").alias("trips"),
            F.min("departure").alias("first_departure"),
            F.max("departure").alias("last_departure"),
        )
        .select(F.col("year").cast("int"), F.col("month").cast("int"), "trips", "first_departure", "last_departure")
    )


TRIPS_SPLIT_BY_MONTH_SQL = """
SELECT CAST(year(departure) AS INTEGER) AS year, CAST(month(departure) AS INTEGER) AS month,
       count(*) AS trips, min(departure) AS first_departure, max(departure) AS last_departure
FROM bike_trips WHERE departure IS NOT NULL GROUP BY 1, 2
"""


def trip_items(trips: DataFrame) -> DataFrame:
    """``Departure, Index, item``: every trip with a departure as a typed key-value item.

    Attributes are the trip columns renamed to PascalCase, every NULL written as the
    number 0, plus ``Day`` and ``Index``. ``Departure`` (hash key) is the departure time
    as text; ``Index`` (range key) is the content hash of the trip plus its ordinal
    among identical trips, so a rerun writes the same keys and never duplicates trips.
    """
    use_utc(trips.sparkSession)
    dated = trips.where(F.col("departure").isNotNull()).select(*TRIP_COLUMNS)
    numbered = number_copies(dated)
    index = F.concat_ws("-", F.col("_row_key"), F.col("_copy").cast("string"))
    renamed = numbered.select(
        index.alias("_index"), *[F.col(c).alias(pascal_case(c)) for c in TRIP_COLUMNS]
    )
    names = [pascal_case(c) for c in TRIP_COLUMNS]
    item = typed_item(
        renamed,
        names,
        null_as_zero=True,
        extra={
            "Day": string_attribute(F.date_format("Departure", "yyyy-MM-dd")),
            "Index": string_attribute(F.col("_index")),
        },
    )
    return renamed.select(
        F.date_format("Departure", "yyyy-MM-dd HH:mm:ss").alias("Departure"),
        F.col("_index").alias("Index"),
        item.alias("item"),
    )


def station_metric_items(metrics: DataFrame, batch_size: int = 25) -> DataFrame:
    """``Month, StationId, item, batch``: station-month metrics as typed items in write batches.

    Batches are numbered from 0 within each month in station order; all but the last
    batch of a month hold exactly ``batch_size`` items. A month has one row per
    station, so numbering within a month is a small window.
    """
    item = F.to_json(
        F.struct(
            string_attribute(F.col("StationId")).alias("StationId"),
            number_attribute(F.col("DepartureCount")).alias("DepartureCount"),
            number_attribute(F.col("ReturnCount")).alias("ReturnCount"),
            string_attribute(F.col("Month")).alias("Month"),
        )
    )
    pos = F.row_number().over(Window.partitionBy("Month").orderBy("StationId")) - 1
    return metrics.select(
        "Month", "StationId", item.alias("item"), F.floor(pos / F.lit(batch_size)).cast("bigint").alias("batch")
    )


STATION_METRIC_ITEMS_SQL = f"""
WITH metrics AS ({STATION_MONTH_METRICS_SQL})
SELECT Month, StationId,
       '{{"StationId":{{"S":"' || StationId || '"}},"DepartureCount":{{"N":"' || DepartureCount ||
       '"}},"ReturnCount":{{"N":"' || ReturnCount || '"}},"Month":{{"S":"' || Month || '"}}}}' AS item,
       CAST((row_number() OVER (PARTITION BY Month ORDER BY StationId) - 1) // 25 AS BIGINT) AS batch
FROM metrics
"""


def write_item_batches(items: DataFrame, keys: list[str], batch_size: int, path: str, buckets: int | None = None) -> None:
    """Write items as JSON records of put-batches of at most ``batch_size`` items.

    Items are spread over hash buckets of their key, numbered within each bucket, and
    grouped ``batch_size`` at a time, so every batch is a bounded group. A failed write
    fails the job.
    """
    n = buckets or int(items.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bucket = F.pmod(F.xxhash64(*keys), F.lit(n))
    with_bucket = items.withColumn("_bucket", bucket)
    pos = F.row_number().over(Window.partitionBy("_bucket").orderBy(*keys)) - 1
    batched = with_bucket.withColumn("_batch", F.floor(pos / F.lit(batch_size)))
    payload = F.struct(*[F.col(c) for c in items.columns])
    (
        batched.groupBy("_bucket", "_batch")
        .agg(F.collect_list(payload).alias("items"))
        .select(F.col("_bucket").alias("bucket"), F.col("_batch").alias("batch"), "items")
        .write.mode("overwrite")
        .json(path)
    )


def write_batches(items: DataFrame, batch_keys: list[str], path: str) -> None:
    """Write already-numbered items as one JSON record per batch (a bounded group)."""
    payload = F.struct(*[F.col(c) for c in items.columns])
    items.groupBy(*batch_keys).agg(F.collect_list(payload).alias("items")).write.mode("overwrite").json(path)


def read_item_batches(spark: SparkSession, path: str, item_schema: str) -> DataFrame:
    batches = spark.read.schema(f"items array<struct<{item_schema}>>").json(path)
    return batches.select(F.explode("items").alias("i")).select("i.*")


RAW_FILE = r"^(.+)_([0-9]{4})_([0-9]{1,2})\.csv$"
METRICS_FILE = r"^(.+)_([0-9]{4})_([0-9]{1,2})_metrics\.csv$"


def ready_months(names: DataFrame) -> DataFrame:
    """``year, month, has_raw, has_metrics, ready`` from a column of file names.

    A month is ready once both its raw trip file and its metrics file exist, whichever
    arrived first; other names are ignored.
    """
    is_metrics = F.col("name").rlike(METRICS_FILE)
    is_raw = F.col("name").rlike(RAW_FILE) & ~is_metrics
    year = F.when(is_metrics, F.regexp_extract("name", METRICS_FILE, 2)).when(is_raw, F.regexp_extract("name", RAW_FILE, 2))
    month = F.when(is_metrics, F.regexp_extract("name", METRICS_FILE, 3)).when(is_raw, F.regexp_extract("name", RAW_FILE, 3))
    classified = names.select(
        year.cast("int").alias("year"), month.cast("int").alias("month"), is_raw.alias("_raw"), is_metrics.alias("_metrics")
    ).where(F.col("year").isNotNull())
    return classified.groupBy("year", "month").agg(
        F.bool_or("_raw").alias("has_raw"), F.bool_or("_metrics").alias("has_metrics")
    ).withColumn("ready", F.col("has_raw") & F.col("has_metrics"))


def file_period(name_col: str = "source_file") -> list:
    """Year and month of a raw trip file from its name (``citybikes_2025_5.csv``)."""
    return [
        F.regexp_extract(name_col, RAW_FILE, 2).cast("int").alias("year"),
        F.regexp_extract(name_col, RAW_FILE, 3).cast("int").alias("month"),
    ]


def publish_ready_months(spark: SparkSession, trips: DataFrame, metrics_dir: str, out_dir: str) -> DataFrame:
    """For every ready month export station metrics, daily means and raw trips as item batches.

    The raw files are the ``source_file`` values of ``trips``; the metrics files are the
    ``*_metrics.csv`` files in ``metrics_dir``. Every ready month is processed, not one
    fixed month. Returns per ready month the station items and trip items exported
    from that month's files and the number of departure days they span.
    """
    raw_names = trips.select(F.col("source_file").alias("name")).distinct()
    metric_names = file_listing(spark, metrics_dir, "*_metrics.csv").select("name")
    checkpoint_root(spark)
    ready = ready_months(raw_names.unionByName(metric_names)).where("ready").select("year", "month").checkpoint()

    flow = read_station_flow(spark, metrics_dir).select("*", *file_period("source_file"))
    station_rows = flow.join(ready, ["year", "month"], "left_semi").where(F.col("station_id").isNotNull())
    metrics = station_rows.select(
        F.col("station_id").alias("StationId"),
        F.coalesce("departure_count", F.lit(0)).alias("DepartureCount"),
        F.coalesce("return_count", F.lit(0)).alias("ReturnCount"),
        F.format_string("%d-%d-01", F.col("year"), F.col("month")).alias("Month"),
    )
    # Written once: three exports and the counts below read only these trips.
    ready_path = f"{out_dir}/ready_trips"
    dated = trips.select(*TRIP_COLUMNS, *file_period("source_file")).where(F.col("departure").isNotNull())
    dated.join(ready, ["year", "month"], "left_semi").write.parquet(ready_path)
    ready_trips = spark.read.schema(MONTH_FOLDER_SCHEMA).parquet(ready_path)

    station_items = station_metric_items(metrics)
    write_batches(station_items, ["Month", "batch"], f"{out_dir}/station_metrics")
    daily = daily_trip_averages(ready_trips)
    day_items = daily.select("Day", typed_item(daily, daily.columns).alias("item"))
    write_item_batches(day_items, ["Day"], 25, f"{out_dir}/daily_means")
    trip_rows = trip_items(ready_trips.drop("year", "month"))
    write_item_batches(trip_rows, ["Departure", "Index"], 10, f"{out_dir}/trips")

    per_month_stations = station_rows.groupBy("year", "month").agg(F.count("*").alias("station_items"))
    per_month_trips = ready_trips.groupBy("year", "month").agg(
        F.count("*").alias("trip_items"),
        F.count_distinct(F.date_format("departure", "yyyy-MM-dd")).alias("days"),
    )
    return (
        ready.join(per_month_stations, ["year", "month"], "left")
        .join(per_month_trips, ["year", "month"], "left")
        .fillna(0, subset=["station_items", "trip_items", "days"])
    )


TRIPS_PUBLISH_SQL = r"""
WITH f AS (
  SELECT *, CAST(regexp_extract(source_file, '^(.+)_([0-9]{4})_([0-9]{1,2})\.csv$', 2) AS INTEGER) AS year,
            CAST(regexp_extract(source_file, '^(.+)_([0-9]{4})_([0-9]{1,2})\.csv$', 3) AS INTEGER) AS month
  FROM bike_trips),
st AS (
  SELECT year, month, count(*) AS station_items FROM (
    SELECT DISTINCT year, month, source_file, station_id FROM (
      SELECT year, month, source_file, departure_id AS station_id FROM f
      UNION ALL SELECT year, month, source_file, return_id FROM f)
    WHERE station_id IS NOT NULL)
  GROUP BY 1, 2),
tr AS (
  SELECT year, month, count(*) AS trip_items, count(DISTINCT strftime(departure, '%Y-%m-%d')) AS days
  FROM f WHERE departure IS NOT NULL GROUP BY 1, 2)
SELECT m.year, m.month, coalesce(st.station_items, 0) AS station_items, coalesce(tr.trip_items, 0) AS trip_items,
       coalesce(tr.days, 0) AS days
FROM (SELECT DISTINCT year, month FROM f) m LEFT JOIN st USING (year, month) LEFT JOIN tr USING (year, month)
"""


def run_station_month_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return station_month_metrics(read_table(spark, tables_dir, "bike_trips"))


def run_daily_trip_averages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return daily_trip_averages(read_table(spark, tables_dir, "bike_trips"), nulls_as_zero=True)


def run_daily_trip_averages_ignore_nulls(spark: SparkSession, tables_dir: str) -> DataFrame:
    return daily_trip_averages(read_table(spark, tables_dir, "bike_trips"), nulls_as_zero=False)


def run_trips_split_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    out = work_dir(spark, "trips_by_month")
    split_by_month(read_table(spark, tables_dir, "bike_trips"), out)
    return month_folders_summary(spark, out)


def run_trip_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    out = work_dir(spark, "trip_items")
    items = trip_items(read_table(spark, tables_dir, "bike_trips"))
    write_item_batches(items, ["Departure", "Index"], 10, out)
    return read_item_batches(spark, out, "Departure: string, Index: string, item: string")


def run_trips_publish(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    trips = read_table(spark, tables_dir, "bike_trips")
    root = work_dir(spark, "trips_publish")
    publish_station_flow(spark, station_flow(trips), f"{root}/metrics")
    return publish_ready_months(spark, trips, f"{root}/metrics", f"{root}/items")


def run_station_metric_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    out = work_dir(spark, "station_metric_items")
    items = station_metric_items(station_month_metrics(read_table(spark, tables_dir, "bike_trips")))
    write_batches(items, ["Month", "batch"], out)
    return read_item_batches(spark, out, "Month: string, StationId: string, item: string, batch: bigint")

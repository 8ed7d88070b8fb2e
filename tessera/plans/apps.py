"""App-store catalog: snapshots, change capture between them, and layered loading.

Catalog files ``apps_catalog_YYYY_MM-NNNNN.csv`` are monthly full snapshots split in
shards. A snapshot of a month is every non-blank line of that month's matching files,
one row per exact ``id`` (the lowest line number). Changes between snapshots are
captured as insert/delete records and merged into a table with the three-clause
merge of :mod:`tessera.operators.changes`.

The layered load keeps three tables with one shared schema: raw (every loaded line,
append-only), stage and master; see :mod:`tessera.streaming.apps`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from tessera.operators.changes import apply_changes, capture_changes
from tessera.operators.ranking import with_dense_rank
from tessera.operators.relational import first_per_key
from tessera.session import use_utc, work_dir
from tessera.sinks.append_log import AppendLog
from tessera.sinks.versioned import VersionedTable
from tessera.sources.tables import read_table

CATALOG_SCHEMA = StructType(
    [
        StructField("id", StringType()),
        StructField("ios_app_id", LongType()),
        StructField("title", StringType()),
        StructField("developer_name", StringType()),
        StructField("developer_ios_id", LongType()),
        StructField("ios_store_url", StringType()),
        StructField("seller_official_website", StringType()),
        StructField("age_rating", StringType()),
        StructField("total_average_rating", DecimalType(2, 1)),
        StructField("total_number_of_ratings", LongType()),
        StructField("average_rating_for_version", DecimalType(38, 1)),
        StructField("number_of_ratings_for_version", LongType()),
        StructField("original_release_date", StringType()),
        StructField("current_version_release_date", StringType()),
        StructField("price_usd", DecimalType(10, 2)),
        StructField("primary_genre", StringType()),
        StructField("all_genres", StringType()),
        StructField("languages", StringType()),
        StructField("description", StringType()),
    ]
)
CATALOG_COLUMNS = CATALOG_SCHEMA.fieldNames()
# A catalog file as landed: the catalog columns and each line's number in its file.
CATALOG_FILE_SCHEMA = StructType([*CATALOG_SCHEMA.fields, StructField("line_no", LongType())])
RAW_SCHEMA = StructType([*CATALOG_SCHEMA.fields, StructField("source_file", StringType()), StructField("line_no", LongType())])
FILE_PATTERN = r"^apps_catalog_[0-9]{4}_[0-9]{2}-[0-9]{5}\.csv$"
LINE_ORDER = ["source_file", "line_no"]


def is_blank() -> Column:
    """A blank line: every catalog column is NULL."""
    cond = F.lit(True)
    for c in CATALOG_COLUMNS:
        cond = cond & F.col(c).isNull()
    return cond


def loadable_lines(lines: DataFrame) -> DataFrame:
    """Lines of files whose name matches the catalog pattern, blank lines dropped."""
    return lines.where(F.col("source_file").rlike(FILE_PATTERN) & ~is_blank())


def file_month(source_file: Column) -> Column:
    """'YYYY-MM' from a catalog file name."""
    return F.regexp_replace(F.regexp_extract(source_file, r"^apps_catalog_([0-9]{4}_[0-9]{2})-", 1), "_", "-")


def all_snapshots(lines: DataFrame) -> DataFrame:
    """Every month's snapshot at once: ``month`` plus the catalog columns, one row per (month, id).

    One partial aggregation over all lines instead of one per month.
    """
    rows = loadable_lines(lines).withColumn("month", file_month(F.col("source_file")))
    picked = first_per_key(
        rows.select("month", *CATALOG_COLUMNS, "line_no", "source_file"), ["month", "id"], ["line_no", "source_file"]
    )
    return picked.select("month", *CATALOG_COLUMNS)


def version_history(lines: DataFrame) -> DataFrame:
    """The catalog columns with ``valid_from`` and ``valid_to``: one row per run of months in which an app does not change.

    Months are neighbours if no other snapshot lies between them. ``valid_to`` is the first month
    after the run, NULL for apps in the latest snapshot. Lines without an id are left out.
    """
    rows = all_snapshots(lines.where("id IS NOT NULL"))
    months = rows.select("month").distinct()
    timeline = Window.orderBy("month")
    months = months.select("month", F.row_number().over(timeline).alias("_nth"), F.lead("month").over(timeline).alias("_next"))
    # As text, so that equal values of any type are equal and NULL equals NULL.
    values = F.xxhash64(F.to_json(F.struct(*[x for x in CATALOG_COLUMNS if x != "id"]), {"ignoreNullFields": "false"}))
    rows = rows.join(F.broadcast(months), "month").withColumn("_values", values)
    by_month = Window.partitionBy("id").orderBy("_nth")
    same = (F.lag("_nth").over(by_month) == F.col("_nth") - 1) & (F.lag("_values").over(by_month) == F.col("_values"))
    rows = rows.withColumn("_new", F.when(same, 0).otherwise(1)).withColumn("_run", F.sum("_new").over(by_month))
    last = F.max_by("_next", "_nth").over(Window.partitionBy("id", "_run"))
    return rows.withColumn("valid_to", last).where("_new = 1").select(*CATALOG_COLUMNS, F.col("month").alias("valid_from"), "valid_to")


def run_apps_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return version_history(read_table(spark, tables_dir, "app_listings"))


def app_charts(lines: DataFrame) -> DataFrame:
    """``month, id, title, primary_genre, total_number_of_ratings, place, last_place, climbed``: monthly charts by genre.

    The app with the most ratings of a month and genre has place 1; apps with equally many share a
    place. ``last_place`` is the app's place in the same genre one snapshot before, if it had one.
    """
    rows = all_snapshots(lines.where("id IS NOT NULL")).select("month", "id", "title", "primary_genre", "total_number_of_ratings")
    months = rows.select("month").distinct().select("month", F.row_number().over(Window.orderBy("month")).alias("_nth"))
    known = rows.where("primary_genre IS NOT NULL AND total_number_of_ratings IS NOT NULL")
    placed = with_dense_rank(known, ["month", "primary_genre"], "total_number_of_ratings", "place").join(F.broadcast(months), "month")
    by_month = Window.partitionBy("id", "primary_genre").orderBy("_nth")
    last = F.when(F.lag("_nth").over(by_month) == F.col("_nth") - 1, F.lag("place").over(by_month))
    charts = placed.withColumn("last_place", last).withColumn("climbed", F.col("last_place") - F.col("place"))
    return charts.drop("_nth")


def run_app_charts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return app_charts(read_table(spark, tables_dir, "app_listings"))


def store_snapshots(spark: SparkSession, lines: DataFrame, path: str) -> DataFrame:
    """Every month's snapshot, computed once and stored partitioned by month."""
    all_snapshots(lines).write.mode("overwrite").partitionBy("month").parquet(path)
    return spark.read.schema(StructType([*CATALOG_SCHEMA.fields, StructField("month", StringType())])).parquet(path)


def sync_month_by_month(spark: SparkSession, lines: DataFrame, table_root: str) -> DataFrame:
    """Start from the first snapshot and apply, month by month, the changes to the next.

    The snapshots are computed once and stored partitioned by month, so each step
    reads two pruned partitions. Each merge result is written as a new version of the
    table, which also cuts the lineage so the plan does not grow with the months.
    """
    table = VersionedTable(spark, table_root, CATALOG_SCHEMA)
    stored = store_snapshots(spark, lines, f"{table_root}/_snapshots")
    ordered = sorted(r.month for r in stored.select("month").distinct().collect())
    if not ordered:
        return table.read()

    def month(m: str) -> DataFrame:
        return stored.where(F.col("month") == m).select(*CATALOG_COLUMNS)

    table.write(month(ordered[0]), 0)
    for version, (prev, nxt) in enumerate(zip(ordered, ordered[1:]), start=1):
        changes = capture_changes(month(prev), month(nxt), "id").withColumn("_version", F.lit(version))
        merged, _ = apply_changes(table.read(version - 1), changes, "id", ["_version"])
        table.write(merged, version)
    return table.read()


def add_new_apps(layer: AppendLog, rows: DataFrame, batch_id: int) -> DataFrame | None:
    """Append the rows whose id the layer lacks as batch ``batch_id``; return what was written.

    The layer above only grows, so its changes are plain inserts: one of a known id has no
    effect, and of several rows with a new id the first by file and line counts. Only the ids of
    earlier batches are read, and only new apps are written, so the cost follows the batch. A
    replayed batch writes the same rows again. Nothing is written for a batch without rows.
    """
    if rows.isEmpty():
        return None
    order = [x for x in LINE_ORDER if x in rows.columns]
    first = first_per_key(rows, ["id"], order) if order else rows
    known = layer.read_before(batch_id).select(F.col("id").alias("_known"))
    layer.write(first.join(known, F.col("id").eqNullSafe(F.col("_known")), "left_anti"), batch_id)
    return layer.read_batch(batch_id)


CAPTURE_CHANGES_SQL = """
WITH lines AS (
  SELECT * FROM app_listings
  WHERE regexp_full_match(source_file, 'apps_catalog_[0-9]{4}_[0-9]{2}-[0-9]{5}\\.csv')
    AND NOT (id IS NULL AND ios_app_id IS NULL AND title IS NULL AND developer_name IS NULL AND developer_ios_id IS NULL
             AND ios_store_url IS NULL AND seller_official_website IS NULL AND age_rating IS NULL
             AND total_average_rating IS NULL AND total_number_of_ratings IS NULL AND average_rating_for_version IS NULL
             AND number_of_ratings_for_version IS NULL AND original_release_date IS NULL
             AND current_version_release_date IS NULL AND price_usd IS NULL AND primary_genre IS NULL
             AND all_genres IS NULL AND languages IS NULL AND description IS NULL)),
snap AS (
  SELECT replace(regexp_extract(source_file, '^apps_catalog_([0-9]{4}_[0-9]{2})-', 1), '_', '-') AS month, *,
         row_number() OVER (PARTITION BY replace(regexp_extract(source_file, '^apps_catalog_([0-9]{4}_[0-9]{2})-', 1), '_', '-'), id
                            ORDER BY line_no, source_file) AS pos
  FROM lines),
b AS (SELECT * FROM snap WHERE month = '{before}' AND pos = 1),
a AS (SELECT * FROM snap WHERE month = '{after}' AND pos = 1),
j AS (
  SELECT CASE WHEN b.pos IS NOT NULL THEN b.id ELSE a.id END AS key, b.pos AS b_id, a.pos AS a_id,
         b.title AS b_title, a.title AS a_title, b.total_average_rating AS b_rating, a.total_average_rating AS a_rating,
         b.total_number_of_ratings AS b_n, a.total_number_of_ratings AS a_n, b.price_usd AS b_price, a.price_usd AS a_price,
         b.seller_official_website AS b_web, a.seller_official_website AS a_web,
         b.current_version_release_date AS b_cur, a.current_version_release_date AS a_cur,
         (b.ios_app_id IS NOT DISTINCT FROM a.ios_app_id AND b.title IS NOT DISTINCT FROM a.title
          AND b.developer_name IS NOT DISTINCT FROM a.developer_name AND b.developer_ios_id IS NOT DISTINCT FROM a.developer_ios_id
          AND b.ios_store_url IS NOT DISTINCT FROM a.ios_store_url AND b.seller_official_website IS NOT DISTINCT FROM a.seller_official_website
          AND b.age_rating IS NOT DISTINCT FROM a.age_rating AND b.total_average_rating IS NOT DISTINCT FROM a.total_average_rating
          AND b.total_number_of_ratings IS NOT DISTINCT FROM a.total_number_of_ratings
          AND b.average_rating_for_version IS NOT DISTINCT FROM a.average_rating_for_version
          AND b.number_of_ratings_for_version IS NOT DISTINCT FROM a.number_of_ratings_for_version
          AND b.original_release_date IS NOT DISTINCT FROM a.original_release_date
          AND b.current_version_release_date IS NOT DISTINCT FROM a.current_version_release_date
          AND b.price_usd IS NOT DISTINCT FROM a.price_usd AND b.primary_genre IS NOT DISTINCT FROM a.primary_genre
          AND b.all_genres IS NOT DISTINCT FROM a.all_genres AND b.languages IS NOT DISTINCT FROM a.languages
          AND b.description IS NOT DISTINCT FROM a.description) AS same
  FROM b FULL JOIN a ON b.id IS NOT DISTINCT FROM a.id)
SELECT key AS id, 'INSERT' AS _action, false AS _is_update, a_title AS title, a_rating AS total_average_rating,
       a_n AS total_number_of_ratings, a_price AS price_usd, a_web AS seller_official_website, a_cur AS current_version_release_date
FROM j WHERE b_id IS NULL
UNION ALL SELECT key, 'DELETE', false, b_title, b_rating, b_n, b_price, b_web, b_cur FROM j WHERE a_id IS NULL
UNION ALL SELECT key, 'DELETE', true, b_title, b_rating, b_n, b_price, b_web, b_cur FROM j WHERE b_id IS NOT NULL AND a_id IS NOT NULL AND NOT same
UNION ALL SELECT key, 'INSERT', true, a_title, a_rating, a_n, a_price, a_web, a_cur FROM j WHERE b_id IS NOT NULL AND a_id IS NOT NULL AND NOT same
""".replace("{before}", "2026-03").replace("{after}", "2026-04")

_LAST_SNAPSHOT_SQL = """
WITH lines AS (
  SELECT * FROM app_listings
  WHERE regexp_full_match(source_file, 'apps_catalog_[0-9]{4}_[0-9]{2}-[0-9]{5}\\.csv')
    AND NOT (id IS NULL AND ios_app_id IS NULL AND title IS NULL AND developer_name IS NULL AND developer_ios_id IS NULL
             AND ios_store_url IS NULL AND seller_official_website IS NULL AND age_rating IS NULL
             AND total_average_rating IS NULL AND total_number_of_ratings IS NULL AND average_rating_for_version IS NULL
             AND number_of_ratings_for_version IS NULL AND original_release_date IS NULL
             AND current_version_release_date IS NULL AND price_usd IS NULL AND primary_genre IS NULL
             AND all_genres IS NULL AND languages IS NULL AND description IS NULL)),
snap AS (
  SELECT replace(regexp_extract(source_file, '^apps_catalog_([0-9]{4}_[0-9]{2})-', 1), '_', '-') AS month, *,
         row_number() OVER (PARTITION BY replace(regexp_extract(source_file, '^apps_catalog_([0-9]{4}_[0-9]{2})-', 1), '_', '-'), id
                            ORDER BY line_no, source_file) AS pos
  FROM lines)
SELECT id, ios_app_id, title, total_average_rating, total_number_of_ratings, price_usd, seller_official_website, description
FROM snap WHERE pos = 1 AND month = (SELECT max(month) FROM snap)
"""

APPLY_CHANGES_SQL = _LAST_SNAPSHOT_SQL

APP_CHARTS_SQL = """
WITH lines AS (
  SELECT *, replace(regexp_extract(source_file, '^apps_catalog_([0-9]{4}_[0-9]{2})-', 1), '_', '-') AS month FROM app_listings
  WHERE regexp_full_match(source_file, 'apps_catalog_[0-9]{4}_[0-9]{2}-[0-9]{5}\\.csv') AND id IS NOT NULL),
snap AS (SELECT * FROM lines QUALIFY row_number() OVER (PARTITION BY month, id ORDER BY line_no, source_file) = 1),
months AS (SELECT month, row_number() OVER (ORDER BY month) AS nth FROM (SELECT DISTINCT month FROM snap)),
placed AS (
  SELECT month, nth, id, title, primary_genre, total_number_of_ratings,
         CAST(dense_rank() OVER (PARTITION BY month, primary_genre ORDER BY total_number_of_ratings DESC) AS INTEGER) AS place
  FROM snap JOIN months USING (month) WHERE primary_genre IS NOT NULL AND total_number_of_ratings IS NOT NULL)
SELECT a.month, a.id, a.title, a.primary_genre, a.total_number_of_ratings, a.place, b.place AS last_place, b.place - a.place AS climbed
FROM placed a LEFT JOIN placed b ON a.id = b.id AND a.primary_genre = b.primary_genre AND b.nth = a.nth - 1
"""


CAPTURE_COLUMNS = [
    "id", "_action", "_is_update", "title", "total_average_rating", "total_number_of_ratings", "price_usd",
    "seller_official_website", "current_version_release_date",
]
SYNC_COLUMNS = [
    "id", "ios_app_id", "title", "total_average_rating", "total_number_of_ratings", "price_usd",
    "seller_official_website", "description",
]
LAYERED_COLUMNS = [
    "id", "ios_app_id", "title", "developer_name", "total_average_rating", "total_number_of_ratings",
    "current_version_release_date", "price_usd", "seller_official_website", "description",
]


def run_capture_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines = read_table(spark, tables_dir, "app_listings")
    months = "2026-03", "2026-04"
    stored = store_snapshots(spark, lines.where(file_month(F.col("source_file")).isin(*months)), work_dir(spark, "snapshots"))
    before, after = (stored.where(F.col("month") == x).select(*CATALOG_COLUMNS) for x in months)
    return capture_changes(before, after, "id").select(*CAPTURE_COLUMNS)


def run_apply_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    lines = read_table(spark, tables_dir, "app_listings")
    return sync_month_by_month(spark, lines, work_dir(spark, "catalog_sync")).select(*SYNC_COLUMNS)

"""App-store review loading and the queries over the review store.

The export is cleaned (see :func:`tessera.functions.text.clean_text`), missing text
is filled with ``-``, and rows are upserted into a store keyed by ``reviewId``. The
store keeps, per review, the record with the greatest ``at`` (a missing ``at``
counts as the latest) and, on equal ``at``, the greatest export line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType, TimestampType

from tessera.functions.text import clean_text
from tessera.operators.relational import ranked_top_k
from tessera.operators.upsert import upsert
from tessera.session import use_utc, work_dir
from tessera.sinks.keyed import KeyedTable
from tessera.sources.tables import read_table

REVIEW_SCHEMA = StructType(
    [
        StructField("reviewId", StringType()),
        StructField("userName", StringType()),
        StructField("userImage", StringType()),
        StructField("content", StringType()),
        StructField("score", IntegerType()),
        StructField("thumbsUpCount", IntegerType()),
        StructField("reviewCreatedVersion", StringType()),
        StructField("at", TimestampType()),
        StructField("replyContent", StringType()),
        StructField("repliedAt", TimestampType()),
        StructField("line_no", LongType()),
    ]
)
TEXT_COLUMNS = ["userName", "userImage", "content", "reviewCreatedVersion", "replyContent"]
# How times are written in export files: ISO-8601 with microseconds and a zone offset.
EXPORT_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
FILL_TEXT = "-"


def latest_order() -> list:
    """Which record of a review is the latest: a missing time counts as the latest, then the later export line."""
    return [F.col("at").isNull(), F.col("at"), F.col("line_no")]


def review_text_clean(reviews: DataFrame) -> DataFrame:
    """``line_no, reviewId, content_clean`` for every export line."""
    return reviews.select("line_no", "reviewId", clean_text(F.col("content")).alias("content_clean"))


def prepare_reviews(reviews: DataFrame) -> DataFrame:
    """Clean ``content`` and fill NULL text columns with ``-``; numbers and times stay NULL."""
    cleaned = reviews.withColumn("content", clean_text(F.col("content")))
    return cleaned.fillna(FILL_TEXT, subset=TEXT_COLUMNS).select(*REVIEW_SCHEMA.fieldNames())


def reviews_load(store: DataFrame, export: DataFrame) -> DataFrame:
    """The store after upserting one export into it."""
    return upsert(store, prepare_reviews(export), ["reviewId"], latest_order())


def review_store(spark: SparkSession, store_root: str) -> KeyedTable:
    return KeyedTable(spark, store_root, REVIEW_SCHEMA, ["reviewId"], latest_order())


def load_into_store(spark: SparkSession, store_root: str, export: DataFrame, version: int) -> None:
    """Upsert ``export`` as load number ``version``; only the parts of the store that hold its reviews are rewritten.

    A replayed load changes nothing, whether it comes from a restarted stream or a rerun job.
    """
    review_store(spark, store_root).upsert(prepare_reviews(export), version)


def latest_reviews(store: DataFrame, k: int = 5, order_col: str = "at") -> DataFrame:
    """The first ``k`` reviews by ``order_col`` descending (NULLs last, ties by id), ranked 1..k.

    By default the newest; another column (such as ``thumbsUpCount``) ranks by that.
    """
    order = [F.col(order_col).desc_nulls_last(), F.col("reviewId").asc()]
    return ranked_top_k(store, order, k).select("rank", "reviewId", "content", "score", "at")


def short_reviews(store: DataFrame, below: int = 5) -> DataFrame:
    """Reviews whose stored content has fewer than ``below`` code points."""
    return store.where(F.length("content") < below).select("reviewId", "content", "score", "at")


def daily_review_score(store: DataFrame) -> DataFrame:
    """``date`` (epoch milliseconds of the UTC midnight) and the mean score of that day."""
    use_utc(store.sparkSession)
    day = F.unix_millis(F.date_trunc("day", F.col("at")))
    return store.groupBy(day.alias("date")).agg(F.avg("score").alias("avg_score"))


def complaint_words(store: DataFrame) -> DataFrame:
    """``word, low_reviews, high_reviews, lift``: how much more often a word occurs in bad reviews than in good ones.

    Low scores are 1 and 2, high ones 4 and 5. A review counts once for a word.
    """
    low, high = F.col("score").isin(1, 2), F.col("score").isin(4, 5)
    scored = store.where(low | high).select(low.alias("low"), "content")
    words = F.array_distinct(F.regexp_extract_all(F.lower("content"), F.lit(r"[\p{L}\p{N}]+"), F.lit(0)))
    counts = scored.select("low", F.explode(words).alias("word")).groupBy("word").agg(
        F.count_if("low").alias("low_reviews"), F.count_if(~F.col("low")).alias("high_reviews")
    )
    every = scored.agg(F.count_if("low").alias("_low"), F.count_if(~F.col("low")).alias("_high"))
    lift = F.try_divide(F.try_divide("low_reviews", "_low"), F.try_divide("high_reviews", "_high"))
    return counts.join(F.broadcast(every)).select("word", "low_reviews", "high_reviews", lift.alias("lift"))


def version_scores(store: DataFrame) -> DataFrame:
    """``version, reviews, avg_score, low_share, previous_version, score_change``: each app version against the one before.

    Versions are numbers joined by dots and ordered group by group. Reviews without such a version or
    without a score are left out. ``low_share`` is the share of scores 1 and 2.
    """
    scored = store.where(F.col("reviewCreatedVersion").rlike(r"^[0-9]+(\.[0-9]+)*\z") & F.col("score").isNotNull())
    versions = scored.groupBy(F.col("reviewCreatedVersion").alias("version")).agg(
        F.count("*").alias("reviews"), F.avg("score").alias("avg_score"), F.avg(F.col("score").isin(1, 2).cast("int")).alias("low_share")
    )
    # A number of any length, as its digits without leading zeros: the longer is the larger.
    number = lambda x: F.struct(F.length(F.ltrim(x, F.lit("0"))), F.ltrim(x, F.lit("0")))
    in_order = Window.orderBy(F.transform(F.split("version", r"\."), number), "version")
    versions = versions.withColumn("previous_version", F.lag("version").over(in_order))
    return versions.withColumn("score_change", F.col("avg_score") - F.lag("avg_score").over(in_order))


def run_version_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return version_scores(_store_after_load(spark, tables_dir))


def run_complaint_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    return complaint_words(_store_after_load(spark, tables_dir))


_CLEAN = r"nfc_normalize(trim(regexp_replace(regexp_replace(nfc_normalize({c}), '[^\p{{L}}\p{{N}}\x21-\x2F\x3A-\x40\x5B-\x60\x7B-\x7E ]', '', 'g'), ' {{2,}}', ' ', 'g')))"

REVIEW_TEXT_CLEAN_SQL = f"SELECT line_no, reviewId, {_CLEAN.format(c='content')} AS content_clean FROM store_reviews"

_STORE_SQL = f"""
WITH prepared AS (
  SELECT reviewId, coalesce(userName, '-') AS userName, coalesce(userImage, '-') AS userImage,
         coalesce({_CLEAN.format(c='content')}, '-') AS content, score, thumbsUpCount,
         coalesce(reviewCreatedVersion, '-') AS reviewCreatedVersion, "at",
         coalesce(replyContent, '-') AS replyContent, repliedAt, line_no
  FROM store_reviews),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY reviewId ORDER BY "at" DESC NULLS FIRST, line_no DESC) AS pos
  FROM prepared)
SELECT reviewId, userName, userImage, content, score, thumbsUpCount, reviewCreatedVersion, "at",
       replyContent, repliedAt, line_no
FROM ranked WHERE pos = 1
"""

REVIEWS_LOAD_SQL = _STORE_SQL

LATEST_REVIEWS_SQL = f"""
WITH store AS ({_STORE_SQL})
SELECT CAST(row_number() OVER (ORDER BY "at" DESC NULLS LAST, reviewId) AS INTEGER) AS rank,
       reviewId, content, score, "at"
FROM store ORDER BY "at" DESC NULLS LAST, reviewId LIMIT 5
"""

SHORT_REVIEWS_SQL = f"""
WITH store AS ({_STORE_SQL})
SELECT reviewId, content, score, "at" FROM store WHERE length(content) < 5
"""

DAILY_REVIEW_SCORE_SQL = f"""
WITH store AS ({_STORE_SQL})
SELECT epoch_ms(date_trunc('day', "at")) AS date, avg(score) AS avg_score FROM store GROUP BY 1
"""

VERSION_SCORES_SQL = f"""
WITH store AS ({_STORE_SQL}),
versions AS (
  SELECT reviewCreatedVersion AS version, count(*) AS reviews, avg(score) AS avg_score, avg(CAST(score <= 2 AS INTEGER)) AS low_share
  FROM store WHERE regexp_full_match(reviewCreatedVersion, '[0-9]+(\\.[0-9]+)*') AND score IS NOT NULL GROUP BY 1)
SELECT *, lag(version) OVER w AS previous_version, avg_score - lag(avg_score) OVER w AS score_change FROM versions
WINDOW w AS (ORDER BY list_transform(string_split(version, '.'), lambda x: CAST(x AS HUGEINT)), version)
"""


def _loaded_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    root = work_dir(spark, "review_store")
    load_into_store(spark, root, read_table(spark, tables_dir, "store_reviews"), version=1)
    return review_store(spark, root).read()


def run_review_text_clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    return review_text_clean(read_table(spark, tables_dir, "store_reviews"))


def run_reviews_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _loaded_store(spark, tables_dir)


def _store_after_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The store as one load of the export into an empty store leaves it, computed without writing."""
    empty = spark.createDataFrame([], REVIEW_SCHEMA)
    return reviews_load(empty, read_table(spark, tables_dir, "store_reviews"))


def run_latest_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    return latest_reviews(_store_after_load(spark, tables_dir))


def run_short_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    return short_reviews(_store_after_load(spark, tables_dir))


def run_daily_review_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    return daily_review_score(_store_after_load(spark, tables_dir))

import datetime as dt
import os
import tempfile
import unicodedata

import pytest
from pyspark.sql import functions as F

from tessera.functions.text import clean_text, nfc
from tessera.plans import reviews
from tests.oracle import assert_matches

CASES = [
    (reviews.run_review_text_clean, reviews.REVIEW_TEXT_CLEAN_SQL, False),
    (reviews.run_reviews_load, reviews.REVIEWS_LOAD_SQL, False),
    (reviews.run_latest_reviews, reviews.LATEST_REVIEWS_SQL, True),
    (reviews.run_version_scores, reviews.VERSION_SCORES_SQL, False),
    (reviews.run_short_reviews, reviews.SHORT_REVIEWS_SQL, False),
    (reviews.run_daily_review_score, reviews.DAILY_REVIEW_SCORE_SQL, False),
]


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_review_jobs_match_sql(spark, data_root, folder, job, sql, ordered):
    tables = f"{data_root}/{folder}"
    assert_matches(job(spark, tables), tables, sql, ordered=ordered)


def test_versions_are_ordered_by_their_numbers(spark):
    versions = ["24.9.0", "24.10.0", "24.10", "1.01", "1.1", "1." + "9" * 30, "-", "1..2", "v1", "1.2\n", None]
    store = spark.createDataFrame([(x, 5) for x in versions] + [("3.0", None)], "reviewCreatedVersion string, score int")
    before = {x.version: x.previous_version for x in reviews.version_scores(store).collect()}
    assert before == {"1.01": None, "1.1": "1.01", "1." + "9" * 30: "1.1", "24.9.0": "1." + "9" * 30, "24.10": "24.9.0", "24.10.0": "24.10"}


def _clean(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    return [r[0] for r in df.select(clean_text(F.col("t"))).collect()]


def test_clean_text_rules(spark):
    texts = ["café", "\U0001F600\U0001F44D", "a\nb", "a   b  ", "  Привет,  мир! ", None, "x​y\tz", "★ok — fine"]
    assert _clean(spark, texts) == ["café", "", "ab", "a b", "Привет, мир!", None, "xyz", "ok fine"]


def test_letters_that_meet_are_joined(spark):
    # Two Korean letter parts with a zero-width space between them, and an e with an accent behind a removed star.
    once = _clean(spark, ["\u1100\u200b\u1161", "e\u2605\u0301"])
    assert once == ["\uac00", "e"] == _clean(spark, once)


def test_nfc_of_all_that_composes_or_decomposes(spark):
    every = [chr(x) for x in range(0x110000) if unicodedata.decomposition(chr(x)) or unicodedata.combining(chr(x)) or 0xAC00 <= x < 0xAC40]
    marked = ["".join(every[i : i + 5]) for i in range(0, len(every), 5)]
    texts = [None, "", "null", *every, *marked, *(unicodedata.normalize("NFD", x) for x in every + marked)]
    found = spark.createDataFrame(list(enumerate(texts)), "i int, t string").select("i", nfc(F.col("t"))).collect()
    assert dict(map(tuple, found)) == {i: x and unicodedata.normalize("NFC", x) for i, x in enumerate(texts)}


def test_cleaning_starts_no_python_workers(spark, capsys):
    """Their memory would grow with the length of the texts."""
    spark.range(9).select(clean_text(F.col("id").cast("string"))).explain()
    plan = capsys.readouterr().out
    assert "Physical Plan" in plan and "Python" not in plan


def test_clean_text_is_idempotent(spark, sf001):
    df = spark.read.parquet(f"{sf001}/store_reviews.parquet").select(clean_text(F.col("content")).alias("c"))
    assert df.where(F.col("c") != clean_text(F.col("c"))).count() == 0


def _export(spark, rows):
    # made-up review rows for the test
    full = [(rid, None, None, content, 5, 0, None, at, None, None, line) for rid, content, at, line in rows]
    return spark.createDataFrame(full, reviews.REVIEW_SCHEMA)


def test_upsert_keeps_latest_and_replay_is_a_no_op(spark):
    t = dt.datetime(2025, 1, 1, 23, 59)
    export = _export(spark, [("r1", "old", t, 1), ("r1", "new", t + dt.timedelta(minutes=2), 2), ("r2", None, None, 3), ("r2", "x", t, 4)])
    empty = spark.createDataFrame([], reviews.REVIEW_SCHEMA)
    once = reviews.reviews_load(empty, export)
    twice = reviews.reviews_load(once, export)
    got = {(r.reviewId, r.content) for r in once.collect()}
    assert got == {("r1", "new"), ("r2", "-")}
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))


def test_stream_loads_each_export_once(spark):
    from tessera.streaming.reviews import start_reviews_load

    root = tempfile.mkdtemp(prefix="reviews-stream-")
    landing, store, ckpt = (os.path.join(root, n) for n in ("landing", "store", "ckpt"))
    t = dt.datetime(2025, 1, 1, 12)
    _export(spark, [("r1", "first", t, 1)]).write.mode("append").option("header", True).option("timestampFormat", reviews.EXPORT_TIME_FORMAT).csv(landing)
    start_reviews_load(spark, landing, store, ckpt).awaitTermination()
    _export(spark, [("r1", "second", t + dt.timedelta(hours=1), 2), ("r2", "b", t, 3)]).write.mode("append").option("header", True).option("timestampFormat", reviews.EXPORT_TIME_FORMAT).csv(landing)
    start_reviews_load(spark, landing, store, ckpt).awaitTermination()
    start_reviews_load(spark, landing, store, ckpt).awaitTermination()
    table = reviews.review_store(spark, store)
    stored = table.read().collect()
    assert {(r.reviewId, r.content) for r in stored} == {("r1", "second"), ("r2", "b")}
    assert {r.at for r in stored} == {t, t + dt.timedelta(hours=1)}
    assert len(table.staged.versions()) == 2

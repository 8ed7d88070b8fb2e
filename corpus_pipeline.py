"""Turn a table of documents into a training mix, stage by stage.

Every stage takes (spark, docs, tables_dir) and returns a DataFrame with the columns of documents.
The last adds the place of each piece of text in the mix. ``run`` writes the result of each stage as Parquet to the shared checkpoint
folder and reads it again, so a lost executor costs at most one stage.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.decontamination import find_benchmark
from tessera.llm.personal_data import mark_personal_data
from tessera.llm.quality_classifier import score_quality
from tessera.llm.simhash_dedup import near_duplicates
from tessera.llm.source_mixing import mix_texts
from tessera.session import work_dir


def _with_own_columns(docs: DataFrame, step: Callable[[DataFrame], DataFrame], used: tuple[str, ...]) -> DataFrame:
    """What ``step`` makes of ``docs``, with the caller's columns that are named like one in ``used`` kept as ``_own_<name>``."""
    own = [x for x in docs.columns if x.lower() in used]
    return step(docs.withColumns({f"_own_{x}": F.col(x) for x in own}))


def _as_before(judged: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of ``docs``, as the caller had them."""
    return judged.select(*(F.col(f"_own_{x}" if f"_own_{x}" in judged.columns else x).alias(x) for x in docs.columns))


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the quality classifier, fitted on the labels, rejects. Null and empty texts are judged like any other."""
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").select("doc_id", F.col("quality").alias("label"))
    judged = _with_own_columns(docs, lambda x: score_quality(x, labels), ("quality", "is_good", "n_chars"))
    return _as_before(judged.where("is_good"), docs)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of every group of near copies, that with the smallest doc_id.

    Every row is a document, so texts that share a doc_id, or have none, only go if they are near
    copies. Null and empty texts are near copies of each other.
    """
    known = F.coalesce(F.col("doc_id").cast("long"), F.lit(0))
    own = F.struct(F.col("doc_id").isNull().alias("unnamed"), known.alias("doc_id"), F.xxhash64("text").alias("text"))
    groups = near_duplicates(docs.select(own.alias("doc_id"), "text"))
    first = groups.where("doc_id = component_id").select(F.col("doc_id").alias("_own"))
    return docs.withColumn("_own", own).join(first, "_own", "left_semi").dropDuplicates(["_own"]).select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents of which a twentieth or more are passages of benchmark items. Null and empty texts stay."""
    benchmark = spark.read.parquet(f"{tables_dir}/benchmark.parquet")
    judged = _with_own_columns(docs, lambda x: find_benchmark(x, benchmark), ("n_words", "n_hit", "hit_spans", "item_ids", "contaminated"))
    return _as_before(judged.where("NOT contaminated"), docs)


def hide_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace personal data in the texts by its kind. A null text stays null."""
    found = _with_own_columns(docs, mark_personal_data, ("personal_data", "redacted_text"))
    return _as_before(found.withColumns({"text": F.col("redacted_text"), "n_chars": F.char_length("redacted_text").cast(docs.schema["n_chars"].dataType)}), docs)


def mix_by_source(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The training mix: pieces of the texts in order, those of small sources repeated."""
    return mix_texts(docs).withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


STAGES = [
    ("quality", keep_good),
    ("near_duplicates", keep_one_of_each),
    ("benchmark", drop_contaminated),
    ("personal_data", hide_personal_data),
    ("mix", mix_by_source),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents in ``tables_dir``."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        folder = work_dir(spark, f"corpus-{name}")
        stage(spark, docs, tables_dir).write.parquet(folder)
        docs = spark.read.parquet(folder)
    return docs

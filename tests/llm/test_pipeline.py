import os

import corpus_pipeline
from pyspark.sql import functions as F


def test_stages_keep_columns_and_take_effect(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    counts = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, folder).cache()
        assert kept.columns == docs.columns
        counts.append((docs.count(), kept.count()))
        docs = kept
    assert all(0 < after <= before for before, after in counts) and sum(x != y for x, y in counts) == 3
    assert docs.where(F.col("text").contains("@mail")).count() == 0


def test_run_over_documents_with_nulls(spark, data_root):
    mixed = corpus_pipeline.run(spark, os.path.join(data_root, "odd"))
    rows = mixed.orderBy("slot", "part").collect()
    assert all(x["words"] == len(x["text"].encode().split()) > 0 and x["n_chars"] == len(x["text"]) for x in rows)
    assert len({(x["slot"], x["part"]) for x in rows}) == len(rows) > 0


def test_mix_repeats_small_sources(spark):
    texts = [(i, f"large {i} " * 100, "a") for i in range(20)] + [(100, "small one " * 50, "b")]
    docs = spark.createDataFrame([(i, text, None, source, len(text)) for i, text, source in texts], "doc_id long, text string, lang string, source string, n_chars int")
    mixed = corpus_pipeline.mix_by_source(spark, docs, "").collect()
    assert "".join(x["text"] for x in mixed if x["source"] == "b").split() == ["small", "one"] * 150


def test_mix_keeps_documents_without_id(spark):
    texts = [(None, "first text " * 40), (None, "second text " * 40), (1, "third text " * 40)]
    docs = spark.createDataFrame([(i, text, None, "a", len(text)) for i, text in texts], "doc_id long, text string, lang string, source string, n_chars int")
    mixed = corpus_pipeline.mix_by_source(spark, docs, "").collect()
    assert sorted("".join(x["text"] for x in mixed).split()) == sorted(" ".join(text for _, text in texts).split())
    assert sum(x["words"] for x in mixed if x["doc_id"] is None) == 160


def test_near_copies_go_and_other_texts_stay(spark):
    schema = "doc_id long, text string, lang string, source string, n_chars int"
    texts = [(1, "alpha beta gamma delta one"), (1, "quite another text about rivers"), (2, "alpha beta gamma delta one"), (None, "a text of its own"), (None, "alpha beta gamma delta one")]
    docs = spark.createDataFrame([(i, text, None, "a", len(text)) for i, text in texts], schema)
    kept = corpus_pipeline.keep_one_of_each(spark, docs, "").collect()
    assert sorted((x["doc_id"] or 0, x["text"]) for x in kept) == [(0, "a text of its own"), (1, "alpha beta gamma delta one"), (1, "quite another text about rivers")]


def test_stages_leave_columns_of_the_same_name_alone(spark, data_root, odd_docs, no_docs):
    folder = os.path.join(data_root, "sf0.001")
    before = odd_docs.withColumns({"quality": F.lit("mine"), "n_words": F.lit(-7), "_n": F.lit(1)})
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, before, folder)
        assert after.dtypes == before.dtypes, name
        assert {(x["quality"], x["n_words"]) for x in after.collect()} <= {("mine", -7)}
        assert stage(spark, no_docs, folder).collect() == []

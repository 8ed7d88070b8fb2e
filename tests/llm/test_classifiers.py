import os
import random

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tessera.llm.language_id import KernelRidge, identify_language
from tessera.llm.quality_classifier import FactorisationMachine, score_quality
from tessera.llm.toxicity import score_toxicity
from tests.llm.conftest import DOCS, prose, rows

LABELS = "doc_id long, label int"


@pytest.fixture(scope="module")
def labelled(spark):
    """Every third text has insults, every fourth is junk. All are made up for the tests."""
    rng, texts = random.Random(9), []
    for i in range(600):
        words = prose(rng, rng.randint(20, 120)).split()
        if i % 3 == 0:
            for at in range(0, len(words), 12):
                words[at] = rng.choice(["stupid", "idiot", "moron"])
        texts.append(" ".join(f"{x}$$$" if i % 4 == 0 else x for x in words))
    return spark.createDataFrame(rows(texts), DOCS).cache()


def right(scored, column, expected):
    return scored.where("doc_id >= 400").agg(F.avg((F.col(column) == F.expr(expected)).cast("int"))).first()[0]


def test_toxic_texts_are_told_apart(spark, labelled):
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(400)] + [(None, 1), (3, None)], LABELS)
    assert right(score_toxicity(labelled, labels), "is_toxic", "doc_id % 3 = 0") > 0.95


def test_junk_is_told_apart(spark, labelled):
    labels = spark.createDataFrame([(i, int(i % 4 != 0)) for i in range(400)], LABELS)
    assert right(score_quality(labelled, labels), "is_good", "doc_id % 4 != 0") > 0.95


def test_odd_texts_get_a_score(spark, odd_docs, odd_texts, no_docs, labelled):
    labels = spark.createDataFrame([(i, i % 2) for i in range(len(odd_texts))], LABELS)
    none = spark.createDataFrame([], LABELS)
    for score, column in ((score_toxicity, "toxicity"), (score_quality, "quality")):
        for some in (labels, none):
            found = score(odd_docs, some).select(column).collect()
            assert len(found) == len(odd_texts) and all(0 <= x[0] <= 1 for x in found)
        assert score(no_docs, labels).collect() == []


def test_pairs_from_sums_of_squares():
    import numpy as np

    rng = np.random.default_rng(0)
    x = rng.random((5, 7)).astype(np.float32)
    model = FactorisationMachine(x, np.array([0, 1, 0, 1, 1.0]), np.ones(5), steps=3)
    vectors = model.table[:, 1:]
    pairs = [sum(vectors[i] @ vectors[j] * row[i] * row[j] for i in range(7) for j in range(i)) for row in x]
    assert np.allclose(model.raw(x, x * x), model.bias + x @ model.table[:, 0] + pairs, atol=1e-4)


def test_languages(spark, no_docs):
    rng, letters, texts = random.Random(4), {"xx": "abcde", "yy": "cdefg", "zz": "äöüab"}, []
    for i in range(300):
        some = letters[["xx", "yy", "zz"][i % 3]]
        texts.append(" ".join("".join(rng.choices(some, k=4)) for _ in range(rng.randint(5, 60))))
    docs = spark.createDataFrame(rows([*texts, None, "", "12 !", "...\n"]), DOCS)
    names = F.element_at(F.array(*map(F.lit, letters)), (F.col("doc_id") % 3 + 1).cast("int"))
    examples = docs.where("doc_id < 200").withColumn("label", names)
    found = identify_language(docs, examples)
    assert found.where("doc_id >= 200 AND doc_id < 300").agg(F.avg((F.col("language") == names).cast("int"))).first()[0] > 0.95
    assert {(x["language"], x["language_score"]) for x in found.where("doc_id >= 300").collect()} == {("und", 0.0)}
    assert {x["language"] for x in identify_language(docs, examples.limit(0)).collect()} == {"und"}
    assert identify_language(no_docs, examples).collect() == []


def test_language_of_very_long_texts(data_root):
    docs = pd.read_parquet(os.path.join(data_root, "sf0.1", "documents.parquet"), columns=["text", "lang"]).dropna()
    docs = docs.assign(text=docs["text"].str.lower(), label=docs["lang"])
    fitted, other = docs[::2].groupby("label").head(100), docs[1::2]
    model = KernelRidge(fitted)
    # Rare words, as long texts hold them, between those of each language. They are made up for the test.
    rng = np.random.default_rng(3)
    texts = []
    for language in model.languages:
        words = np.array(" ".join(other[other["label"] == language]["text"].head(300)).split())
        rare = ["".join(map(chr, x)) for x in rng.integers(97, 123, (5_000, 6))]
        texts.append(" ".join(f"{' '.join(some)} {x}" for some, x in zip(rng.choice(words, (5_000, 40)), rare)))
    best, _ = model.predict(pa.array(texts))
    assert [model.languages[i] for i in best] == model.languages

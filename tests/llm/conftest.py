import random

import pytest

SYLLABLES = "ka lo mi ru te sa no vi pe du gra sto".split()
DOCS = "doc_id long, text string, lang string, source string, n_chars long, n_words int, size string, quality string"


def prose(rng, words):
    return " ".join("".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(words))


def rows(texts, source=lambda i: f"s{i % 5}" if i % 7 else None):
    """Documents with the given texts, and columns named like some that the operators add."""
    return [(i, x, None, source(i), None if x is None else len(x), -1, "x", None) for i, x in enumerate(texts)]


@pytest.fixture(scope="session")
def odd_texts():
    """Null, empty and blank texts, one word, one very long word, a long text, copies and near copies."""
    rng = random.Random(5)
    shared = prose(rng, 40)
    base = prose(rng, 300)
    near = base.split(" ")
    near[150] = "changed"
    texts = [None, "", " \n\t ", "one", "Ünï çödé 日本", "w" * 5000, prose(rng, 20_000), base, base, " ".join(near), base.upper()]
    texts += [f"{prose(rng, 15)} {shared}  {prose(rng, 9)}" for _ in range(6)]
    texts += ["same same same " * 30, "same same same " * 20] + [prose(rng, rng.randint(1, 60)) for _ in range(40)]
    return texts


@pytest.fixture(scope="session")
def odd_docs(spark, odd_texts):
    return spark.createDataFrame(rows(odd_texts), DOCS).repartition(5).cache()


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], DOCS)

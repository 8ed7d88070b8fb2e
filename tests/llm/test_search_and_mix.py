import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.llm import top_k_search
from tessera.llm.source_mixing import mix_sources, mix_texts
from tessera.llm.top_k_search import top_k, whole_numbers


def all_pairs(ids, vectors, queries, k):
    out = []
    for i in queries:
        scores = vectors @ vectors[i]
        best = [j for j in np.lexsort((ids, -scores)) if ids[j] != ids[i]][:k]
        out += [(int(ids[i]), rank + 1, int(ids[j]), int(scores[j])) for rank, j in enumerate(best)]
    return sorted(out)


@pytest.mark.parametrize("kind", ["clusters", "noise", "copies"])
def test_top_k_equals_all_pairs(spark, monkeypatch, kind):
    monkeypatch.setattr(top_k_search, "CANDIDATES_PER_BLOCK", 400)
    monkeypatch.setattr(top_k_search, "QUERIES_PER_BLOCK", 20)
    rng = np.random.default_rng(1)
    vectors = rng.integers(-100, 100, (1000, 8))
    if kind == "clusters":
        vectors = vectors[rng.integers(0, 12, 1000)] * 10 + rng.integers(-3, 3, (1000, 8))
    if kind == "copies":
        vectors[:700] = vectors[0]
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(vectors)]
    table = spark.createDataFrame(rows, "vec_id long, vector array<double>")
    found = sorted(tuple(x) for x in top_k(table.where("vec_id % 25 = 0"), table, 5).collect())
    assert found == all_pairs(np.arange(1000), vectors, range(0, 1000, 25), 5)


def test_most_blocks_are_never_joined(spark, monkeypatch):
    """Forty far-apart clusters: a query only meets blocks that can hold one of its best candidates."""
    monkeypatch.setattr(top_k_search, "CANDIDATES_PER_BLOCK", 50)
    rng = np.random.default_rng(2)
    centres = rng.integers(-1000, 1000, (40, 16))
    vectors = centres[rng.integers(0, 40, 4000)] + rng.integers(-3, 3, (4000, 16))
    table = spark.createDataFrame([(i, [float(x) for x in v]) for i, v in enumerate(vectors)], "vec_id long, vector array<double>")
    queries, candidates = top_k_search.candidate_blocks(table.where("vec_id % 50 = 0"), table, 5)
    blocks = candidates.select("block").distinct().count()
    assert blocks >= 40 and queries.count() < 80 * blocks / 4
    found = sorted(tuple(x) for x in top_k(table.where("vec_id % 50 = 0"), table, 5).collect())
    assert found == all_pairs(np.arange(4000), vectors, range(0, 4000, 50), 5)


def test_inner_pairs_are_left_out(monkeypatch):
    """Two clusters on opposite sides: the search visits about half of all pairs of leaves or fewer."""
    rng = np.random.default_rng(3)
    points = np.where(rng.random((2000, 1)) < 0.5, 500.0, -500.0) + rng.integers(-5, 5, (2000, 6))
    seen = []
    visit = top_k_search._Best.visit
    monkeypatch.setattr(top_k_search._Best, "visit", lambda self, some, others, ids: (seen.append(len(some) * len(others)), visit(self, some, others, ids)))
    top_k_search.search(points[:500], np.arange(500), np.full(500, -np.inf), points, np.arange(2000), 5)
    assert sum(seen) < 0.6 * 500 * 2000


def test_vectors_of_several_lengths(spark):
    rows = [(i, [float(i)] * (1 + i % 3)) for i in range(30)] + [(99, [1.0] * 9)]
    table = spark.createDataFrame(rows, "vec_id long, vector array<double>")
    found = {x["query_id"]: x["vec_id"] for x in top_k(table, table, 1).collect()}
    assert len(found) == 29 + 1 and found[3] == 27 and found[27] == 24 and 99 not in found


def test_vectors_that_take_no_part(spark):
    bad = [None, [], [1.0, None], [1.0, float("nan")], [float("inf"), 0.0]]
    rows = [(i, x, 0) for i, x in enumerate(bad)] + [(10, [0.5, -0.001], 1), (11, [1.0, 1.0], 1), (None, [9.0, 9.0], 1)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, score int")
    table = table.withColumn("vector", whole_numbers(F.col("embedding")))
    assert sorted(tuple(x) for x in top_k(table, table).collect()) == [(10, 1, 11, 128 * 256 - 256), (11, 1, 10, 128 * 256 - 256)]
    assert top_k(table, table.limit(0)).collect() == []


def test_mix_follows_targets(odd_docs, odd_texts):
    found = {x["doc_id"]: x for x in mix_sources(odd_docs).collect()}
    sizes = [len((x or "").encode().split()) for x in odd_texts]
    assert [found[i]["size"] for i in range(len(sizes))] == sizes
    source = [f"s{i % 5}" if i % 7 else None for i in range(len(sizes))]
    weight, own = dict(zip(["s0", "s1", "s2", "s3", "s4", None], (5, 2, 1, 5, 2, 1))), dict.fromkeys(source, 0)
    for s, n in zip(source, sizes):
        own[s] += n
    target, free = {}, set(own)
    while free:
        left, total = sum(own.values()) - sum(target.values()), sum(weight[s] for s in free)
        full = {s for s in free if left * weight[s] / total > 3 * own[s]}
        target |= {s: 3 * own[s] for s in full} or {s: left * weight[s] / total for s in free}
        free = free - full if full else set()
    for s in own:
        some = [found[i] for i in range(len(sizes)) if source[i] == s]
        assert {x["source_size"] for x in some} == {own[s]}
        assert all(x["target"] == pytest.approx(target[s]) and x["taken"] <= 3 * x["size"] for x in some)
        assert abs(sum(x["taken"] for x in some) - target[s]) <= 64


def test_mix_is_the_same_again(odd_docs):
    once, again = ({x["doc_id"]: x["taken"] for x in mix_sources(x).collect()} for x in (odd_docs, odd_docs.repartition(3)))
    assert once == again


def test_mixed_texts_are_the_words_counted(odd_docs, odd_texts):
    mixed = mix_texts(odd_docs).collect()
    taken = dict.fromkeys(range(len(odd_texts)), 0)
    for x in mixed:
        words = odd_texts[x["doc_id"]].encode().split()
        assert x["text"].encode().split() == words[x["first_word"] : x["first_word"] + x["words"]] and x["words"] > 0
        taken[x["doc_id"]] += x["words"]
    assert taken == {x["doc_id"]: x["taken"] for x in mix_sources(odd_docs).collect()}
    places = [(x["slot"], x["part"]) for x in mixed]
    assert places == sorted(set(places))


def test_every_source_meets_its_target(spark):
    sizes = [20_000, 9_000, 15, 130, 1, 64, 0, 3_001]
    docs = spark.createDataFrame([(i, "word " * n, f"s{i}") for i, n in enumerate(sizes)], "doc_id long, text string, source string")
    found = mix_sources(docs).collect()
    assert len(found) == len(sizes) and all(abs(x["taken"] - x["target"]) <= 0.51 for x in found)
    assert {x["doc_id"]: x["taken"] for x in found if x["doc_id"] in (2, 3, 4, 6)} == {2: 45, 3: 390, 4: 3, 6: 0}
    early = mix_texts(docs).where("slot < 100").groupBy("source").agg(F.sum("words").alias("n")).collect()
    share = {x["source"]: x["target"] / sum(sizes) for x in (y.asDict() | {"source": f"s{y['doc_id']}"} for y in found)}
    assert all(abs(x["n"] / 6400 - share[x["source"]]) < 0.05 for x in early)


def test_mix_of_nothing(no_docs, odd_docs):
    assert mix_sources(no_docs).collect() == mix_texts(no_docs).collect() == []
    blank = mix_sources(odd_docs.withColumn("text", F.lit(None).cast("string"))).collect()
    assert {(x["size"], x["source_size"], x["taken"]) for x in blank} == {(0, 0, 0)}


def test_nearest_vectors_prune(spark):
    """Far clusters are left out: fewer leaves are read than there are."""
    rng = np.random.default_rng(2)
    centres = np.eye(8)[rng.integers(0, 8, 4000)] * 1000
    points = np.floor(centres + rng.normal(0, 5, (4000, 8)))
    seen = []
    visit = top_k_search._Best.visit
    top_k_search._Best.visit = lambda self, some, points, ids: (seen.append(len(ids)), visit(self, some, points, ids))[1]
    try:
        top_k_search.search(points[:1], np.array([-1]), np.array([-np.inf]), points, np.arange(4000), 5)
    finally:
        top_k_search._Best.visit = visit
    assert 0 < sum(seen) < 2000

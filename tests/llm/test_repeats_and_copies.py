import random
import re

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from tessera.llm import simhash_dedup, substring_dedup
from tessera.llm.components import connected_components
from tessera.llm.simhash_dedup import TRIPLES, near_duplicates
from tessera.llm.substring_dedup import remove_repeats, repeated_paths
from tests.llm.conftest import prose


def kept_words(texts, k):
    """Judge every run of k words by itself."""
    words = [re.findall(r"[^\x20\x09-\x0D]+", x or "") for x in texts]
    first = {}
    for i, own in enumerate(words):
        for at in range(len(own) - k + 1):
            first.setdefault(tuple(own[at : at + k]), i)
    out = []
    for i, own in enumerate(words):
        gone = {j for at in range(len(own) - k + 1) if first[tuple(own[at : at + k])] < i for j in range(at, at + k)}
        out.append((i, len(own), len(gone), " ".join(x for j, x in enumerate(own) if j not in gone)))
    return out


@pytest.mark.parametrize("k", [1, 3, 13])
def test_removes_words_of_earlier_runs(odd_docs, odd_texts, k):
    found = sorted(tuple(x) for x in remove_repeats(odd_docs, k).collect())
    assert found == kept_words(odd_texts, k)


def test_paths_name_their_source(odd_docs, odd_texts):
    for x in repeated_paths(odd_docs).collect():
        words, source = odd_texts[x["doc_id"]].split(), odd_texts[x["source_doc_id"]].split()
        n = x["edges"] + 12
        assert x["source_doc_id"] < x["doc_id"]
        assert words[x["start"] : x["start"] + n] == source[x["source_start"] : x["source_start"] + n]


def test_no_documents_no_repeats(no_docs):
    assert remove_repeats(no_docs).collect() == []


def test_repeated_rows_and_missing_ids_are_kept(spark):
    text = " ".join(map(str, range(20)))
    docs = spark.createDataFrame([(1, text), (1, text), (2, text), (None, text)], "doc_id long, text string")
    found = sorted((x["doc_id"] or 0, x["n_removed"]) for x in remove_repeats(docs).collect())
    assert found == [(0, 0), (1, 0), (1, 0), (2, 20)]


def test_texts_that_share_an_id_are_judged_apart(spark):
    rng = random.Random(2)
    first, second = prose(rng, 60), prose(rng, 200)
    rows = [(1, first), (2, second), (2, f"{prose(rng, 9)} {first}"), (2, "short"), (2, second), (3, f"{first} {second}")]
    found = remove_repeats(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted((x["doc_id"], x["n_words"], x["n_removed"]) for x in found.collect()) == [(1, 60, 0), (2, 1, 0), (2, 69, 60), (2, 200, 0), (2, 200, 0), (3, 260, 260)]


def test_one_word_repeated_many_times(spark):
    texts = ["same " * 900, "other " + "same " * 700]
    assert sorted(tuple(x) for x in remove_repeats(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()) == kept_words(texts, 13)


def common_phrase(count):
    """Texts that share one phrase, with other words around it; every fifth repeats the one before."""
    rng = random.Random(7)
    texts = [f"{prose(rng, 12)} as stated in the terms of use {prose(rng, 12)}" for _ in range(count)]
    return [texts[i - 1] if i % 5 == 4 else x for i, x in enumerate(texts)]


def test_edges_around_a_common_phrase_are_split(spark, monkeypatch):
    monkeypatch.setattr(substring_dedup, "BUCKET_BYTES", 2000)
    monkeypatch.setattr(substring_dedup, "CROWD_EDGES", 200)
    monkeypatch.setattr(substring_dedup, "COUNTED_EDGES", 2)
    largest = []
    for count in (500, 2000):
        texts = common_phrase(count)
        docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
        edges = substring_dedup.dealt_edges(*substring_dedup.with_text_keys(docs), 13)
        largest.append(edges.groupBy("bucket").agg(F.sum(F.octet_length("hashes")).alias("n")).agg(F.max("n")).first()[0])
        assert sorted(tuple(x) for x in remove_repeats(docs).collect()) == kept_words(texts, 13)
    assert largest[1] < 1.5 * largest[0]


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda x: x[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(x.encode(), 42) for x in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(x >> b & 1 for x in hashes) > len(hashes))


def plain_components(values, max_bits):
    """Smallest index reachable, by trying all pairs."""
    label = list(range(len(values)))
    changed = True
    while changed:
        changed = False
        for i in range(len(values)):
            for j in range(len(values)):
                if (values[i] ^ values[j]).bit_count() <= max_bits and label[j] < label[i]:
                    label[i], changed = label[j], True
    return label


@pytest.mark.parametrize("block", [2, 8192])
def test_groups_equal_those_of_all_pairs(odd_docs, odd_texts, monkeypatch, block):
    monkeypatch.setattr(simhash_dedup, "BLOCK", block)
    values = [plain_fingerprint(x) for x in odd_texts]
    found = sorted((x["doc_id"], x["fingerprint"] % 2**64, x["component_id"]) for x in near_duplicates(odd_docs).collect())
    assert found == list(zip(range(len(values)), values, plain_components(values, 4)))


def test_links_of_a_dense_cloud_keep_every_component(spark):
    rng = np.random.default_rng(3)
    centres = rng.integers(0, 2**63, 6, dtype=np.uint64)
    values = sorted({int(c) ^ sum(1 << int(b) for b in rng.integers(0, 63, 4)) for c in centres for _ in range(60)})
    links = simhash_dedup.fingerprint_links(spark.createDataFrame([(x,) for x in values], "fingerprint long"))
    parts = {x["node"]: x["component"] for x in connected_components(links).collect()}
    assert [parts.get(x, x) for x in values] == [values[i] for i in plain_components(values, 4)]


def test_every_four_positions_hold_a_triple():
    fours = simhash_dedup.combinations(range(8), 4)
    assert all(any({*x} <= {*four} for x in TRIPLES) for four in fours)


def test_no_documents_no_groups(no_docs):
    assert near_duplicates(no_docs).collect() == []


def test_chain_is_one_component(spark):
    links = spark.createDataFrame([(i + 1, i) for i in range(40)] + [(100, 101), (100, 101)], "a long, b long")
    found = {x["node"]: x["component"] for x in connected_components(links).collect()}
    assert found == {**{i: 0 for i in range(41)}, 100: 100, 101: 100}

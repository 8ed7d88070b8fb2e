import hashlib
import os
import random
import re
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tessera.llm import sharding, token_alignment
from tessera.llm.sharding import run_sharding, shard_documents
from tessera.llm.spelling_variants import count_words, group_variants, run_spelling_variants
from tessera.llm.token_alignment import align_tokens, cut_text, load_tokenizers, run_token_alignment


def counts_of(found, shards):
    slots = {i: [] for i in range(shards)}
    for x in found:
        slots[x["shard"]].append(x["slot"])
    assert all(sorted(x) == list(range(len(x))) for x in slots.values())
    return [len(x) for x in slots.values()]


@pytest.mark.parametrize("together", [4, 4096])
def test_shards_are_even_and_gapless(odd_docs, odd_texts, monkeypatch, together):
    monkeypatch.setattr(sharding, "RANKED_TOGETHER", together)
    found = shard_documents(odd_docs, 7).collect()
    counts = counts_of(found, 7)
    assert sum(counts) == len(odd_texts) and max(counts) - min(counts) <= 1
    sizes = {x["doc_id"]: (x["size"], x["text_crc32"]) for x in found}
    assert sizes == {i: (len((x or "").encode()) + 1, zlib.crc32((x or "").encode())) for i, x in enumerate(odd_texts)}


@pytest.mark.parametrize("ids", ["known", "missing"])
def test_many_copies_are_spread(spark, monkeypatch, ids):
    monkeypatch.setattr(sharding, "RANKED_TOGETHER", 50)
    rows = [(i if ids == "known" else None, "copy" if i % 3 else f"text {i}") for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = shard_documents(docs, 16).collect()
    assert set(counts_of(found, 16)) == {187, 188}


def test_one_more_shard_moves_few(spark):
    docs = spark.range(20_000).select(F.col("id").alias("doc_id"), F.concat(F.lit("text "), "id").alias("text"))
    before, after = ({x["doc_id"]: x["shard"] for x in shard_documents(docs, n).collect()} for n in (16, 17))
    moved = [x for x in before if before[x] != after[x]]
    assert len(moved) < 0.15 * 20_000 and sum(after[x] != 16 for x in moved) < 0.08 * 20_000
    again = {x["doc_id"]: x["shard"] for x in shard_documents(docs.repartition(3), 16).collect()}
    assert again == before


def test_few_copies_stay_together(spark):
    docs = spark.range(8000).select(F.col("id").alias("doc_id"), F.concat(F.lit("text "), F.floor(F.col("id") / 4)).alias("text"))
    shards = {}
    for x in shard_documents(docs, 16).collect():
        shards.setdefault(x["doc_id"] // 4, set()).add(x["shard"])
    assert sum(len(x) > 1 for x in shards.values()) <= 16 * 17


def test_no_documents(spark, no_docs):
    folder = os.environ["TOKENIZER_DIR"]
    assert shard_documents(no_docs).collect() == []
    assert align_tokens(no_docs, f"{folder}/{token_alignment.BYTE_BPE}", f"{folder}/{token_alignment.PIECE_BPE}").collect() == []
    assert group_variants(count_words(no_docs)).collect() == []


@pytest.fixture(scope="module")
def plain_tokenizers():
    """The tokenizers as their own libraries read them, and the bytes of each token."""
    folder = os.environ["TOKENIZER_DIR"]
    paths = [f"{folder}/{x}" for x in (token_alignment.BYTE_BPE, token_alignment.PIECE_BPE)]
    a, b = Tokenizer.from_file(paths[0]), SentencePieceProcessor(model_file=paths[1])
    a.encode_special_tokens = True
    contents = []
    for path in paths:
        with open(path, "rb") as file:
            contents.append(file.read())
    known = load_tokenizers(*contents)
    return a, b, known.a_bytes.to_pylist(), known.b_bytes.to_pylist(), paths


def plain_alignment(texts, tokenizers):
    """Compare every token of one side with every later one of the other, one text at a time."""
    a, b, a_bytes, b_bytes, _ = tokenizers
    links, out, documents = {}, {}, Counter()
    for i, text in enumerate(texts):
        ids = (a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)) if text else ([], [])
        if not text or any(b"".join(known[x] for x in some) != (" " + text).encode() for some, known in zip(ids, (a_bytes, b_bytes))):
            out[i], links[i] = (0, 0, 0, 0, ""), []
            continue
        spans = []
        for some, known in zip(ids, (a_bytes, b_bytes)):
            at = 0
            spans.append([(at, at := at + len(known[x]), x) for x in some])
        found, first = [], 0
        for start, end, x in spans[0]:
            while spans[1][first][1] <= start:
                first += 1
            at = first
            while at < len(spans[1]) and spans[1][at][0] < end:
                found.append((x, spans[1][at][2]))
                at += 1
        cuts = sorted({x[1] for x in spans[0]} & {x[1] for x in spans[1]})
        groups, before, places = [], 0, [0, 0]
        for cut in cuts:
            sides = []
            for side in (0, 1):
                own = []
                while places[side] < len(spans[side]) and spans[side][places[side]][1] <= cut:
                    own.append(str(spans[side][places[side]][2]))
                    places[side] += 1
                sides.append(",".join(own))
            groups.append("|".join(sides))
        out[i] = (len(ids[0]), len(ids[1]), len(cuts), len(found), hashlib.sha256(";".join(groups).encode()).hexdigest())
        links[i] = found
        documents.update(set(found))
    most = {}
    for (x, _), n in documents.items():
        most[x] = max(most.get(x, 0), n)
    return [(i, *out[i][:4], sum(documents[x] == most[x[0]] for x in links[i]), sum(documents[x] for x in links[i]), out[i][4]) for i in out]


@pytest.mark.parametrize("limits", [(1 << 18, 100_000), (50, 20)])
def test_alignment_equals_plain_one(spark, odd_texts, monkeypatch, plain_tokenizers, limits):
    monkeypatch.setattr(token_alignment, "FREQUENT_PAIRS", limits[1])
    monkeypatch.setattr(cut_text, "__defaults__", (limits[0],))
    more = ["a▁b", "  two  spaces ", "<|endoftext|> and <s>", "tab\tand\r\nlines\n\n", "zero\x00byte", "don't it's 12345 !?", "😀 ﬁne é é", "x", " "]
    texts = odd_texts + more
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    found = sorted(tuple(x) for x in align_tokens(docs, *plain_tokenizers[-1]).collect())
    assert found == plain_alignment(texts, plain_tokenizers)


def test_cut_texts_give_the_same_tokens(plain_tokenizers):
    rng = random.Random(1)
    for _ in range(200):
        text = "".join(rng.choices(["a", "the", " ", " ", "  ", "\n", "'s", "7", "é", "!", "日"], k=60))
        pieces = cut_text(text, 5)
        assert " ".join(pieces) == text
        a, b = plain_tokenizers[:2]
        assert a.encode(" " + text, add_special_tokens=False).ids == [x for piece in pieces for x in a.encode(" " + piece, add_special_tokens=False).ids]
        assert b.encode(text) == [x for piece in pieces for x in b.encode(piece)]


def test_alignment_of_a_million_spaces(spark, plain_tokenizers):
    texts = [" " * 1_000_000 + "end", "w" * 1_000_000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert sorted(tuple(x) for x in align_tokens(docs, *plain_tokenizers[-1]).collect()) == plain_alignment(texts, plain_tokenizers)


def plain_variants(counts, min_letters, min_count):
    """Compare every word with every other."""
    words = {x: n for x, n in counts.items() if len(x) >= min_letters and n >= min_count}

    def near(x, y):
        x, y = sorted((x, y), key=len)
        if len(x) == len(y):
            return sum(a != b for a, b in zip(x, y)) == 1
        return len(x) + 1 == len(y) and any(y[:i] + y[i + 1 :] == x for i in range(len(y)))

    form, n_near = {}, {}
    for x, n in words.items():
        some = [y for y in words if near(x, y)]
        best = min(some, key=lambda y: (-words[y], y), default=None)
        form[x], n_near[x] = best if best and words[best] >= 2 * n else None, len(some)

    def root(x):
        return root(form[x]) if form[x] else x

    return sorted((x, form[x] or "", root(x), n, n_near[x], words.get(form[x], 0)) for x, n in words.items())


def listed(found):
    return sorted((x["word"], x["form"] or "", x["root"], x["n"], x["n_near"], x["form_n"] or 0) for x in found.collect())


def test_variants_equal_those_of_all_pairs(spark):
    rng = random.Random(4)
    counts = {"".join(rng.choices("abéÿ", k=rng.randint(1, 7))): rng.randint(1, 40) for _ in range(500)}
    counts |= {"w" * 3000: 9, "w" * 3001: 3, "w" * 1500 + "v" + "w" * 1499: 4}
    table = spark.createDataFrame(list(counts.items()), "word string, n long")
    assert listed(group_variants(table, 3, 2)) == plain_variants(counts, 3, 2)


def test_forms_are_followed_to_the_last(spark):
    counts = {"a" * 5 + "b" * i + "c" * (9 - i): 3 * 2**i for i in range(10)}
    table = spark.createDataFrame(list(counts.items()), "word string, n long")
    assert {x["root"] for x in group_variants(table).collect()} == {"a" * 5 + "b" * 9}


@pytest.mark.parametrize("noise", [0, 3, 97])
def test_words_are_counted_with_and_without_noise(odd_docs, odd_texts, noise):
    want = Counter()
    for i, text in enumerate(odd_texts):
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            word = re.sub("[A-Z]", lambda x: x[0].lower(), run)
            h = zlib.crc32(f"{i}:{word}".encode())
            want[word[: h % len(word)] + word[h % len(word) + 1 :] if noise and h % noise == 0 else word] += 1
    assert {x["word"]: x["n"] for x in count_words(odd_docs, noise).collect()} == want


def test_columns_of_the_jobs(spark, odd_dir):
    assert run_sharding(spark, odd_dir).dtypes == [("doc_id", "bigint"), ("size", "bigint"), ("text_crc32", "bigint"), ("law", "string"), ("shard", "int"), ("slot", "bigint"), ("grown_shard", "int")]
    numbers = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]
    assert run_token_alignment(spark, odd_dir).dtypes == [*((x, "bigint") for x in numbers), ("groups_sha256", "string")]
    assert run_spelling_variants(spark, odd_dir).dtypes == [("word", "string"), ("form", "string"), ("root", "string"), ("n", "bigint"), ("n_near", "bigint"), ("form_n", "bigint")]

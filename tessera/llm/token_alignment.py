"""Align the tokens of two tokenizers over the same texts.

A byte-level BPE tokenizer (side A) and a sentence-piece one (side B) cut the bytes of a text at
different places. Within a batch, ``pandas.merge_asof``, keyed by piece of text, finds for the
start of each token the token of the other side that covers it. Both directions together give all
pairs of overlapping tokens; where a token and the one that covers its start begin together, both
sides have just ended a token, so a group of tokens ends there.

Texts are read in pieces cut at single spaces. No token of either side crosses such a space, so a
long text costs no more memory than a piece. The links found are written once. Pairs of token ids
are then counted over all documents, and the counts joined back: frequent pairs, whose number is
bounded, are sent to every task, so that none of them gathers in one; the others are shuffled.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache, partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
from pyspark.broadcast import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tessera.llm.words import slices
from tessera.session import work_dir

BYTE_BPE, PIECE_BPE = "byte_bpe_50k.json", "piece_bpe_32k.model"
PIECE_CHARS = 1 << 18
#: At most so many pairs of token ids, of some 50 bytes, are sent to every task.
FREQUENT_PAIRS = 100_000
ROWS_AT_ONCE = 1 << 17

#: How byte-level BPE splits a text before it merges bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_CUT = re.compile(r"(?<=\S) (?=\S)")
_SEPARATORS = ",|;"

_COUNTS = ("n_a", "n_b", "n_groups", "n_links")
_FOUND = "row long, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, pair long, times int"


class Tokenizers(NamedTuple):
    """Both tokenizers, with the bytes of each token by id."""

    a: tiktoken.Encoding
    #: The same as ``a``. Slower, but it can also read a million spaces in a row.
    a_slow: Tokenizer
    b: sentencepiece.SentencePieceProcessor
    a_bytes: pa.Array
    b_bytes: pa.Array
    #: Every id as text, followed by each separator in turn.
    ids: pa.Array


def _byte_letters() -> dict[str, int]:
    """The letter that stands for each byte: printable Latin-1 for itself, the others from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [x for x in range(256) if x not in printable]
    return {chr(x): x for x in printable} | {chr(256 + i): x for i, x in enumerate(others)}


@lru_cache(maxsize=1)
def load_tokenizers(byte_bpe: bytes, piece_bpe: bytes) -> Tokenizers:
    """From the contents of a tokenizer's JSON file and of a sentence-piece model."""
    described = json.loads(byte_bpe)
    special = {x["content"] for x in described["added_tokens"]}
    letter = _byte_letters()
    ranks = {bytes(letter[x] for x in token): i for token, i in described["model"]["vocab"].items() if token not in special}
    a = tiktoken.Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
    by_id = {i: token for token, i in ranks.items()}
    b = sentencepiece.SentencePieceProcessor(model_proto=piece_bpe)
    pieces = [bytes([int(x[3:5], 16)]) if b.is_byte(i) else x.replace("▁", " ").encode() for i, x in enumerate(map(b.id_to_piece, range(b.get_piece_size())))]
    size = max(len(pieces), max(by_id) + 1)
    ids = pa.array([f"{i}{x}" for x in _SEPARATORS for i in range(size)])
    a_slow = Tokenizer.from_str(byte_bpe.decode())
    a_slow.encode_special_tokens = True
    return Tokenizers(a, a_slow, b, pa.array([by_id.get(i, b"") for i in range(size)], pa.binary()), pa.array(pieces, pa.binary()), ids)


def cut_text(text: str, limit: int = PIECE_CHARS) -> list[str]:
    """Pieces that make up the text when joined by one space, of about ``limit`` characters where it has single spaces."""
    pieces, start = [], 0
    while len(text) - start > limit and (found := _CUT.search(text, start + limit)):
        pieces.append(text[start : found.start()])
        start = found.end()
    return [*pieces, text[start:]]


def _covering(starts: pd.DataFrame, others: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """For every token the place of the other side's token that covers its start, and whether both start together."""
    found = pd.merge_asof(starts, others.assign(at=others["start"], nth=np.arange(len(others))), on="start", by="piece")
    return found["nth"].to_numpy(), found["at"].to_numpy() == starts["start"].to_numpy()


def _flat(tokens: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    """All ids, and how many each piece has."""
    sizes = np.fromiter(map(len, tokens), np.int64, len(tokens))
    return np.fromiter((x for some in tokens for x in some), np.int64, sizes.sum()), sizes


def _octets(values: pa.Array) -> memoryview:
    """The bytes of all values, one after the other. Arrow's buffers hold signed ones."""
    return memoryview(values.buffers()[2] or b"").cast("B")


def _offsets(sizes: np.ndarray) -> np.ndarray:
    return np.concatenate(([0], np.cumsum(sizes)))


class Alignment(NamedTuple):
    """What one batch of pieces gives: for each piece its counts (None if its bytes are not kept) and groups, and all links."""

    counts: list[tuple[int, ...] | None]
    groups: list[memoryview]
    #: Of every link: the piece and the ids of both tokens.
    links: tuple[np.ndarray, np.ndarray, np.ndarray]


def _encode(piece: str, tokenizers: Tokenizers) -> list[int]:
    if len(piece) <= 2 * PIECE_CHARS:
        return tokenizers.a.encode_ordinary(" " + piece)
    return tokenizers.a_slow.encode(" " + piece, add_special_tokens=False).ids


def align(pieces: list[str], tokenizers: Tokenizers) -> Alignment:
    """Align the tokens of " " + piece for every piece."""
    sides, kept = [], np.ones(len(pieces), dtype=bool)
    wanted = [b" " + x.encode() for x in pieces]
    encoded = [_encode(x, tokenizers) for x in pieces], tokenizers.b.encode(pieces, num_threads=1)
    for tokens, known in zip(encoded, (tokenizers.a_bytes, tokenizers.b_bytes)):
        ids, sizes = _flat(tokens)
        made = known.take(pa.array(ids))
        length = pc.binary_length(made).to_numpy().astype(np.int64)
        ends = _offsets(length)[_offsets(sizes)]
        joined = _octets(made)
        kept &= [joined[x:y] == text for x, y, text in zip(ends, ends[1:], wanted)]
        sides.append((ids, np.repeat(np.arange(len(pieces)), sizes), length))
    starts = []
    for ids, piece, length in sides:
        some = kept[piece]
        ids, piece, length = ids[some], piece[some], length[some]
        starts.append((ids, pd.DataFrame({"start": np.cumsum(length) - length, "piece": piece})))
    (a, at_a), (b, at_b) = starts
    over_a, begins_a = _covering(at_a, at_b)
    over_b, begins_b = _covering(at_b, at_a)
    inner = ~begins_b
    piece_a, piece_b = at_a["piece"].to_numpy(), at_b["piece"].to_numpy()
    links = np.concatenate([piece_a, piece_b[inner]]), np.concatenate([a, a[over_b[inner]]]), np.concatenate([b[over_a], b[inner]])

    order, text = [], []
    for side, (ids, begins) in enumerate(((a, begins_a), (b, begins_b))):
        order.append(2 * np.cumsum(begins) + side)
        text.append(ids + len(tokenizers.ids) // 3 * np.where(np.append(begins[1:], True), 1 + side, 0)[: len(ids)])
    listed = tokenizers.ids.take(pa.array(np.concatenate(text)[np.argsort(np.concatenate(order), kind="stable")]))
    count = lambda x: np.bincount(x, minlength=len(pieces))
    n_a, n_b, n_groups, n_links = count(piece_a), count(piece_b), count(piece_a[begins_a]), count(links[0])
    ends = _offsets(pc.binary_length(listed).to_numpy().astype(np.int64))[_offsets(n_a + n_b)]
    joined = _octets(listed)
    counts = [x if ok else None for x, ok in zip(zip(n_a.tolist(), n_b.tolist(), n_groups.tolist(), n_links.tolist()), kept)]
    return Alignment(counts, [joined[x : max(x, y - 1)] for x, y in zip(ends, ends[1:])], links)


class _Document:
    """What the pieces of one document add up to."""

    def __init__(self):
        self.counts, self.groups, self.whole = np.zeros(4, np.int64), hashlib.sha256(), True

    def add(self, counts: tuple[int, ...] | None, groups: memoryview) -> None:
        if counts is None:
            self.whole = False
            return
        if self.counts[0]:
            self.groups.update(b";")
        self.counts += counts
        self.groups.update(groups)


def _batches(texts: list[str | None]) -> Iterator[tuple[list[str], list[int]]]:
    """Pieces with their documents, about ``PIECE_CHARS`` times four characters at a time."""
    pieces, owner, size = [], [], 0
    for i, text in enumerate(texts):
        for piece in cut_text(text) if text else ():
            pieces.append(piece)
            owner.append(i)
            size += len(piece)
            if size >= 4 * PIECE_CHARS:
                yield pieces, owner
                pieces, owner, size = [], [], 0
    if pieces:
        yield pieces, owner


def _tally(owner: np.ndarray, pair: np.ndarray, times: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every pair of each owner once, with how often it occurs (or the sum of ``times``)."""
    order = np.lexsort((pair, owner))
    owner, pair = owner[order], pair[order]
    new = np.flatnonzero(np.concatenate(([True], (owner[1:] != owner[:-1]) | (pair[1:] != pair[:-1])))) if len(owner) else np.zeros(0, np.int64)
    total = np.diff(np.append(new, len(owner))) if times is None else np.add.reduceat(times[order], new) if len(new) else times
    return owner[new], pair[new], total


def _align_documents(batches: Iterator[pa.RecordBatch], files: Broadcast) -> Iterator[pa.RecordBatch]:
    """One row for each document with its counts, and one for each pair of ids that it links."""
    tokenizers = load_tokenizers(*files.value)
    kind = pa.schema([("row", pa.int64()), ("doc_id", pa.int64()), *((x, pa.int64()) for x in _COUNTS), ("groups_sha256", pa.string()), ("pair", pa.int64()), ("times", pa.int32())])
    width = len(tokenizers.b_bytes)
    for batch in batches:
        for first, texts in slices(batch.column(2)):
            row, doc_id = (batch.column(i).slice(first, len(texts)) for i in (0, 1))
            found, links = [_Document() for _ in range(len(texts))], []
            for pieces, owner in _batches(texts.to_pylist()):
                aligned = align(pieces, tokenizers)
                for i, counts, groups in zip(owner, aligned.counts, aligned.groups):
                    found[i].add(counts, groups)
                piece, a, b = aligned.links
                links.append(_tally(np.array(owner, np.int64)[piece], a * width + b))
            counts = np.array([x.counts if x.whole else np.zeros(4, np.int64) for x in found])
            hashes = [x.groups.hexdigest() if x.whole and x.counts[0] else "" for x in found]
            none = pa.nulls(len(texts))
            yield pa.RecordBatch.from_arrays([row, doc_id, *map(pa.array, counts.T), pa.array(hashes), none.cast(pa.int64()), none.cast(pa.int32())], schema=kind)
            if not links:
                continue
            owner, pair, times = (np.concatenate(x) for x in zip(*links))
            if len(links) > 1:
                owner, pair, times = _tally(owner, pair, times)
            whole = np.array([x.whole for x in found])[owner]
            owner, pair, times = owner[whole], pair[whole], times[whole]
            for i in range(0, len(owner), ROWS_AT_ONCE):
                some = slice(i, i + ROWS_AT_ONCE)
                none = pa.nulls(len(owner[some]), pa.int64())
                yield pa.RecordBatch.from_arrays([row.take(pa.array(owner[some])), *[none] * 5, none.cast(pa.string()), pa.array(pair[some]), pa.array(times[some].astype(np.int32))], schema=kind)


def align_tokens(docs: DataFrame, byte_bpe: str, piece_bpe: str) -> DataFrame:
    """How the tokens of both tokenizers overlap in every document, and how usual its pairs are.

    byte_bpe, piece_bpe: paths of the tokenizers' files, which only the driver reads. Returned are
    doc_id; n_a and n_b, the tokens of each side; n_groups, the shortest stretches that tokens of
    both sides fill; n_links, the pairs of tokens that overlap; n_best, those links whose pair of ids is
    in as many documents as any pair of the same A id; count_sum, over all links, in how many
    documents their pair is; and groups_sha256, the digest of all groups' ids, written like
    ``a1,a2|b1;a3|b2``. Strings of special tokens in a text are ordinary text. A null or empty text, or
    one whose bytes the tokens of either side don't give back, has no tokens: its numbers are 0 and its
    digest is empty. Repeated rows are separate documents. Other columns are not read.
    """
    spark = docs.sparkSession
    files = spark.sparkContext.broadcast(tuple(spark.read.format("binaryFile").load(x).select("content").first()[0] for x in (byte_bpe, piece_bpe)))
    folder = work_dir(spark, "token-links")
    texts = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"), "text")
    texts.mapInArrow(partial(_align_documents, files=files), _FOUND).write.parquet(folder)
    found = spark.read.parquet(folder)

    links = found.where("pair IS NOT NULL").select("row", "pair", "times")
    counts = count_pairs(links, sentence_pieces=load_tokenizers(*files.value).b.get_piece_size()).checkpoint()
    total = counts.agg(F.sum("n")).first()[0] or 0
    frequent = F.col("n") * FREQUENT_PAIRS > total
    marked = links.join(F.broadcast(counts.where(frequent)), "pair", "left")
    rare = marked.where("n IS NULL").select("row", "pair", "times").join(counts.where(~frequent), "pair")
    every = marked.where("n IS NOT NULL").unionByName(rare)
    sums = every.groupBy("row").agg(F.sum(F.when(F.col("is_best"), F.col("times"))).alias("n_best"), F.sum(F.col("times") * F.col("n")).alias("count_sum"))
    zero = lambda x: F.coalesce(x, F.lit(0)).cast("long").alias(x)
    return found.where("pair IS NULL").join(sums, "row", "left").select("doc_id", *_COUNTS, zero("n_best"), zero("count_sum"), "groups_sha256")


def count_pairs(links: DataFrame, sentence_pieces: int) -> DataFrame:
    """pair, n (how many documents have it) and is_best (no pair of its A id is in more)."""
    counts = links.groupBy("pair").agg(F.count("*").alias("n"))
    a = F.floor(F.col("pair") / sentence_pieces)
    # One row for each id of the vocabulary.
    most = counts.groupBy(a.alias("a")).agg(F.max("n").alias("most"))
    return counts.withColumn("a", a).join(F.broadcast(most), "a").select("pair", "n", (F.col("n") == F.col("most")).alias("is_best"))


def run_token_alignment(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How the tokens of a byte-level and a sentence-piece tokenizer overlap in each document.

    tokenizer_dir: the folder of both vocabulary files; by default the one that TOKENIZER_DIR names.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return align_tokens(docs, f"{folder}/{BYTE_BPE}", f"{folder}/{PIECE_BPE}")

"""Score the quality of texts with a factorisation machine.

Features are the shares of hashed words, statistics of the text's structure, and the recorded
length of the document. Besides a weight, every feature has a short vector; the product of two
vectors is the weight of their interaction. The sum over all pairs is worked out in linear time
from the square of the sum and the sum of the squares.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.columns import add_columns
from tessera.llm.samples import labelled_sample, sigmoid
from tessera.llm.words import find_words, slices

SAMPLE_PER_LABEL = 1500
CELLS = 2048
RANK = 6
#: Added to the number of words, so that the few words of a short text weigh less.
FEW_WORDS = 30
ROWS_AT_ONCE = 512
THRESHOLD = 0.7

_BYTES = np.arange(256)
_CLASSES = [
    (_BYTES >= 65) & (_BYTES <= 90),
    (_BYTES >= 97) & (_BYTES <= 122),
    (_BYTES >= 48) & (_BYTES <= 57),
    np.isin(_BYTES, list(b".,;:?'\"()-")),
    np.isin(_BYTES, list(b"!#$%&*+/<=>@[]\\^_`{|}~")),
    np.isin(_BYTES, list(b"\n")),
    _BYTES > 127,
]


def features(texts: pa.Array, lengths: pa.Array) -> np.ndarray:
    """A row for each text: shares of words by hash, then shares of character classes and sizes."""
    words = find_words(texts, lower=True)
    n = words.per_row()
    hashes = words.hashes()
    cell = (hashes % np.uint64(CELLS)).astype(np.int64)
    shares = np.bincount(words.row * CELLS + cell, minlength=len(texts) * CELLS).reshape(-1, CELLS) / (n + FEW_WORDS)[:, None]
    again = np.flatnonzero((hashes[1:] == hashes[:-1]) & (words.row[1:] == words.row[:-1]))
    plain = find_words(texts)
    offsets = np.concatenate(([0], np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy(zero_copy_only=False))))
    size = np.maximum(np.diff(offsets), 1)
    structure = []
    for some in _CLASSES:
        seen = np.concatenate(([0], np.cumsum(some[plain.data])))
        structure.append(np.diff(seen[offsets]) / size)
    recorded = lengths.fill_null(0).to_numpy(zero_copy_only=False)
    structure += [np.bincount(words.row[again], minlength=len(texts)) / np.maximum(n, 1), (shares > 0).sum(axis=1) / np.maximum(np.minimum(n, CELLS), 1)]
    structure += [np.log1p(n) / 10, np.diff(offsets) / np.maximum(n, 1) / 10, np.log1p(np.maximum(recorded, 0)) / 10]
    return np.column_stack([shares * 4, *structure]).astype(np.float32)


class FactorisationMachine:
    def __init__(self, x: np.ndarray, y: np.ndarray, weight: np.ndarray, steps: int = 150, rate: float = 0.05, penalty: float = 1e-4):
        """Fit by gradient steps with Adam. Without rows of both labels every score is the share of label 1."""
        share = float(np.average(y, weights=weight)) if len(y) else 0.5
        share = min(max(share, 0.01), 0.99)
        self.bias = np.float32(np.log(share / (1 - share)))
        self.table = np.zeros((x.shape[1], 1 + RANK), dtype=np.float32)
        if len(set(y)) < 2:
            return
        self.table[:, 1:] = np.random.default_rng(7).normal(0, 0.05, (x.shape[1], RANK))
        first, second, squares = np.zeros_like(self.table), np.zeros_like(self.table), x * x
        for step in range(1, steps + 1):
            summed = x @ self.table[:, 1:]
            error = (weight * (sigmoid(self.raw(x, squares)) - y) / len(y)).astype(np.float32)
            slope = np.empty_like(self.table)
            slope[:, 0] = x.T @ error
            slope[:, 1:] = x.T @ (error[:, None] * summed) - (squares.T @ error)[:, None] * self.table[:, 1:]
            slope += penalty * self.table
            first += 0.1 * (slope - first)
            second += 0.01 * (slope * slope - second)
            self.table -= rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
            self.bias -= np.float32(rate * error.sum())

    def raw(self, x: np.ndarray, squares: np.ndarray) -> np.ndarray:
        vectors = self.table[:, 1:]
        pairs = ((x @ vectors) ** 2).sum(axis=1) - squares @ (vectors * vectors).sum(axis=1)
        return self.bias + x @ self.table[:, 0] + 0.5 * pairs

    def score(self, x: np.ndarray) -> np.ndarray:
        return sigmoid(self.raw(x, x * x).astype(np.float64))


def _fit(sample: pd.DataFrame) -> FactorisationMachine:
    texts, lengths = pa.array(sample["text"], pa.string()), pa.array(sample["n_chars"], pa.int64(), from_pandas=True)
    parts = [features(some, lengths.slice(i, len(some))) for i, some in slices(texts, rows=ROWS_AT_ONCE)]
    x = np.concatenate([np.zeros((0, CELLS + len(_CLASSES) + 5), np.float32), *parts])
    return FactorisationMachine(x, sample["label"].to_numpy(float), sample["weight"].to_numpy(float))


def score_quality(docs: DataFrame, labels: DataFrame, per_label: int = SAMPLE_PER_LABEL) -> DataFrame:
    """``docs`` (doc_id, text, n_chars) with quality, from 0 to 1, and is_good.

    labels: doc_id and label, 1 for good documents. About ``per_label`` rows of either label are
    used to fit. Every text is scored whole. A null or empty text is scored by its sizes alone; a
    null n_chars is counted from the text. Without labels of both kinds the score is the share of
    good labels, or a half without any. Columns named like the added ones are replaced.
    """
    docs = docs.withColumn("n_chars", F.coalesce(F.col("n_chars").cast("long"), F.char_length("text").cast("long")))
    model = docs.sparkSession.sparkContext.broadcast(_fit(labelled_sample(docs, labels, per_label, ("text", "n_chars"))))

    def compute(texts: pa.Array, lengths: pa.Array) -> list[pa.Array]:
        parts = [model.value.score(features(some, lengths.slice(i, len(some)))) for i, some in slices(texts, rows=ROWS_AT_ONCE)]
        score = np.concatenate([np.zeros(0), *parts])
        return [pa.array(score, pa.float64()), pa.array(score >= THRESHOLD)]

    return add_columns(docs, "quality double, is_good boolean", compute, ("text", "n_chars"))


def run_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document; a quarter of the documents, by checksum of the id, is held out from fitting."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text", "n_chars")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").where(~held_out).select("doc_id", F.col("quality").alias("label"))
    scored = score_quality(docs, labels)
    return scored.select("doc_id", held_out.alias("held_out"), F.col("quality").alias("score"), F.col("is_good").cast("int").alias("predicted"))

"""Tell the language of texts with a string kernel.

A text is the set of byte sequences of one to four bytes that occur in it. The kernel of two
texts is the share of sequences that they have in common. Very long texts would hold nearly every
sequence, so they are read in windows, and their kernel values are the means over all of these. A number of sampled texts serve as
Nyström landmarks: the kernel values of a text with them are its features. One ridge regression
for each language, fitted against the rest, turns these into scores; all texts of a batch are
scored by two matrix products.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.columns import add_columns
from tessera.llm.samples import labelled_sample
from tessera.llm.words import mix, raw, slices

SAMPLE_PER_LANGUAGE = 300
LANDMARKS_PER_LANGUAGE = 40
SPECTRUM = 4
CELLS = 4096
WINDOW_BYTES = 1 << 15
ROWS_AT_ONCE = 512
SHORT_CHARS = (12, 40, 150)
UNDETERMINED = "und"


def presence(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A row for each window, with a one in the cell of each byte sequence that occurs in it, and the windows of each text.

    A text is one window, or several of equal size if it is longer than ``WINDOW_BYTES``.
    """
    data, offsets = raw(texts.fill_null(""))
    sizes = np.diff(offsets)
    windows = np.maximum(-(-sizes // WINDOW_BYTES), 1)
    text = np.repeat(np.arange(len(texts)), windows)
    nth = np.arange(len(text)) - np.repeat(np.cumsum(windows) - windows, windows)
    starts = offsets[:-1][text] + sizes[text] * nth // windows[text]
    row = np.repeat(np.arange(len(text)), np.diff(np.append(starts, len(data))))
    seen = np.zeros((len(text), CELLS), dtype=np.float32)
    code = np.zeros(len(data), dtype=np.uint64)
    for n in range(1, min(SPECTRUM, len(data)) + 1):
        code = (code[: len(data) - n + 1] << np.uint64(8)) | data[n - 1 :]
        whole = row[: len(code)] == row[n - 1 :]
        cell = mix(code + np.uint64(n << 40)) % np.uint64(CELLS)
        seen[row[: len(code)][whole], cell[whole].astype(np.int64)] = 1
    return seen, windows


class KernelRidge:
    def __init__(self, sample: pd.DataFrame, penalty: float = 0.1):
        """sample: text in lower case, and label. Short pieces of the texts are learnt from as well."""
        self.languages = sorted(set(sample["label"]))
        if not self.languages:
            return
        pieces = [sample[["text", "label"]]]
        for n in SHORT_CHARS:
            pieces.append(pd.DataFrame({"text": [x[len(x) // 3 :][:n] for x in sample["text"]], "label": sample["label"]}))
        every = pd.concat(pieces, ignore_index=True)
        every = every[every["text"].str.strip() != ""]
        marks = sample.groupby("label").head(LANDMARKS_PER_LANGUAGE)
        marks = marks.assign(text=marks["text"].str[: WINDOW_BYTES // 4])  # a landmark is one window
        self.marks = self._sets(marks["text"])
        self.sizes = np.sqrt(np.maximum(self.marks.sum(axis=1), 1))
        near = np.concatenate([self.kernel(some) for _, some in slices(pa.array(every["text"], pa.string()), rows=ROWS_AT_ONCE)])
        values, vectors = np.linalg.eigh(self.kernel(pa.array(marks["text"], pa.string())).astype(float))
        kept = values > 1e-4 * values.max()
        root = vectors[:, kept] / np.sqrt(values[kept])
        x = np.column_stack([near @ root, np.ones(len(near))])
        y = (every["label"].to_numpy()[:, None] == np.array(self.languages)).astype(float)
        weights = np.linalg.solve(x.T @ x + penalty * np.eye(x.shape[1]), x.T @ y)
        self.weights, self.bias = (root @ weights[:-1]).astype(np.float32), weights[-1].astype(np.float32)

    @staticmethod
    def _sets(texts: pd.Series) -> np.ndarray:
        return np.concatenate([presence(some)[0] for _, some in slices(pa.array(texts, pa.string()), rows=ROWS_AT_ONCE)])

    def kernel(self, texts: pa.Array) -> np.ndarray:
        seen, windows = presence(texts)
        near = seen @ self.marks.T / self.sizes / np.sqrt(np.maximum(seen.sum(axis=1), 1))[:, None]
        return np.add.reduceat(near, np.cumsum(windows) - windows) / windows[:, None].astype(np.float32)

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Index of the best language and its score."""
        scores = self.kernel(texts) @ self.weights + self.bias
        best = scores.argmax(axis=1)
        return best, np.clip(scores[np.arange(len(best)), best], 0, 1)


def identify_language(docs: DataFrame, examples: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE) -> DataFrame:
    """``docs`` with language and language_score, from 0 to 1.

    examples: doc_id, text and label, the known language; about ``per_language`` rows of each
    are used to fit. Every text is judged whole. A text that is null or has no letter, and every
    text if there are no examples, gets the language ``und`` and the score 0. Columns named like
    the added ones are replaced.
    """
    plain = examples.select("doc_id", F.lower("text").alias("text"), "label").where("text IS NOT NULL")
    sample = labelled_sample(plain.drop("label"), plain.select("doc_id", "label"), per_language)
    model = docs.sparkSession.sparkContext.broadcast(KernelRidge(sample))

    def compute(texts: pa.Array, judged: pa.Array) -> list[pa.Array]:
        languages = np.array([*model.value.languages, UNDETERMINED], dtype=object)
        known = judged.is_valid().to_numpy(zero_copy_only=False) & (len(languages) > 1)
        best, score = np.full(len(texts), len(languages) - 1), np.zeros(len(texts))
        if known.any():
            parts = [model.value.predict(some) for _, some in slices(judged.filter(pa.array(known)), rows=ROWS_AT_ONCE)]
            best[known], score[known] = (np.concatenate(x) for x in zip(*parts))
        return [pa.array(languages[best], pa.string()), pa.array(score, pa.float64())]

    judged = docs.withColumn("_judged", F.when(F.col("text").rlike(r"\p{L}"), F.lower("text")))
    return add_columns(judged, "language string, language_score double", compute, ("text", "_judged")).drop("_judged")


def run_language_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document; a third of the documents, by checksum of the id, is held out from fitting."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    examples = docs.where(~held_out & F.col("lang").isNotNull()).select("doc_id", "text", F.col("lang").alias("label"))
    found = identify_language(docs.select("doc_id", "text"), examples)
    return found.select("doc_id", held_out.alias("held_out"), F.col("language").alias("lang_pred"), F.col("language_score").alias("score"))

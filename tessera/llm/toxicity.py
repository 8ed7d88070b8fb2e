"""Score texts for toxicity by how much better they compress with a dictionary of toxic text.

Two zstandard dictionaries are made from labelled documents. Both hold the commonest words of
ordinary texts; the toxic one also holds the words that toxic texts use far more often. A text
is cut into windows of a few words, each window is compressed with both, and the difference in
length is its compression distance. How these distances are spread over the text gives the
score, on a scale calibrated on the labelled documents.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.columns import add_columns
from tessera.llm.samples import fit_logistic, labelled_sample, sigmoid

SAMPLE_PER_LABEL = 2000
WINDOW_WORDS = 10
ORDINARY_BYTES = 16_000
TOXIC_BYTES = 12_000
COMMON_WORDS = 9000
CUTOFFS = (8.0, 15.0, 30.0, 60.0, 120.0)
THRESHOLD = 0.3

#: Lower case for A-Z, a space for every other ASCII character that is no letter.
_LETTERS = bytes(x + 32 if 65 <= x <= 90 else x if 97 <= x <= 122 or x > 127 else 32 for x in range(256))


def _words(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(_LETTERS).split()


def _evidence(toxic: np.ndarray, ordinary: np.ndarray, n_toxic: int, n_ordinary: int) -> np.ndarray:
    """Log-likelihood ratio of the counts of words, zero where toxic texts use a word no more often.

    A count is the number of different words that a word follows, so copies of a text add nothing.
    """

    def log_likelihood(k, n, p):
        p = np.clip(p, 1e-12, 1 - 1e-12)
        return k * np.log(p) + (n - k) * np.log(1 - p)

    both = (toxic + ordinary) / (n_toxic + n_ordinary)
    apart = log_likelihood(toxic, n_toxic, toxic / n_toxic) + log_likelihood(ordinary, n_ordinary, ordinary / n_ordinary)
    ratio = 2 * (apart - log_likelihood(toxic, n_toxic, both) - log_likelihood(ordinary, n_ordinary, both))
    return np.where(toxic / n_toxic > ordinary / n_ordinary, ratio, 0.0)


def _dictionaries(sample: pd.DataFrame, cutoffs: tuple[float, ...]) -> list[tuple[bytes, bytes]]:
    """An ordinary and a toxic dictionary for each cutoff of the evidence that makes a word toxic."""
    pairs = {0: set(), 1: set()}
    for text, label in sample[["text", "label"]].itertuples(index=False):
        words = _words(text)
        pairs[label].update(zip(words, words[1:]))
    counts = {x: Counter(word for _, word in pairs[x]) for x in pairs}
    known = sorted(counts[1])
    evidence = _evidence(np.array([counts[1][x] for x in known]), np.array([counts[0][x] for x in known]), len(pairs[1]) + 1, len(pairs[0]) + 1)
    by_evidence = np.argsort(evidence, kind="stable")
    common = [x for x, _ in sorted(counts[0].items(), key=lambda x: (x[1], x[0]))[-COMMON_WORDS:]]
    made = []
    for cutoff in cutoffs:
        marked = [known[i] for i in by_evidence if evidence[i] > cutoff]
        rest = b" " + b" ".join(x for x in common if x not in set(marked))[-ORDINARY_BYTES:] + b" "
        toxic = b" ".join(marked)[-TOXIC_BYTES:] + b" "
        made.append((rest + bytes(len(toxic)), rest + toxic))
    return made


class CompressionDistance:
    """Two dictionaries and the calibration of the distances between them."""

    def __init__(self, ordinary: bytes, toxic: bytes):
        self.ordinary, self.toxic = ordinary, toxic

    def calibrate(self, sample: pd.DataFrame) -> float:
        """Fit the scale of the score; returns the mean log loss."""
        found = np.array([self.distances(x) for x in sample["text"]])
        y, weight = sample["label"].to_numpy(float), sample["weight"].to_numpy(float)
        self.mean, self.spread = found.mean(axis=0), found.std(axis=0) + 1e-6
        self.beta = fit_logistic((found - self.mean) / self.spread, y, weight)
        p = np.clip(self._scale(found), 1e-6, 1 - 1e-6)
        return float(-(weight * (y * np.log(p) + (1 - y) * np.log(1 - p))).mean())

    def _scale(self, found: np.ndarray) -> np.ndarray:
        return sigmoid((found - self.mean) / self.spread @ self.beta[:-1] + self.beta[-1])

    def __getstate__(self) -> dict:
        return {k: v for k, v in vars(self).items() if k != "_compressors"}

    def compressors(self) -> list[zstandard.ZstdCompressor]:
        """Made once in each process, since they can't be sent."""
        if "_compressors" not in vars(self):
            how = zstandard.ZstdCompressionParameters(
                window_log=15, hash_log=14, chain_log=14, search_log=6, min_match=4, target_length=32, strategy=zstandard.STRATEGY_BTLAZY2, write_content_size=False, write_dict_id=False
            )
            self._compressors = []
            for content in (self.ordinary, self.toxic):
                known = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
                known.precompute_compress(compression_params=how)
                self._compressors.append(zstandard.ZstdCompressor(dict_data=known, compression_params=how))
        return self._compressors

    def distances(self, text: str | None) -> tuple[float, ...]:
        """Mean, largest and mean positive distance of the windows, and the shares of clear and of strong ones."""
        words = _words(text)
        if not words:
            return 0.0, 0.0, 0.0, 0.0, 0.0
        windows = [b" " + b" ".join(words[i : i + WINDOW_WORDS]) + b" " for i in range(0, len(words), WINDOW_WORDS)]
        ordinary, toxic = ([len(x) for x in c.multi_compress_to_buffer(windows)] for c in self.compressors())
        saved = np.array(ordinary) - np.array(toxic)
        return saved.mean(), min(saved.max(), 12), np.maximum(saved, 0).mean(), (saved >= 2).mean(), (saved >= 4).mean()

    def score(self, texts: list[str | None]) -> np.ndarray:
        return self._scale(np.array([self.distances(x) for x in texts]))


class Constant:
    """The score of every text where there is nothing to learn from."""

    def __init__(self, rate: float):
        self.rate = rate

    def score(self, texts: list[str | None]) -> np.ndarray:
        return np.full(len(texts), self.rate)


def fit(sample: pd.DataFrame) -> CompressionDistance | Constant:
    """sample: text, label (1 toxic, 0 ordinary) and weight.

    The cutoff is the one whose dictionaries, made from four fifths of the rows, tell the labels
    of the others best. Without enough rows of both labels the score is the share of label 1.
    """
    test = np.arange(len(sample)) % 5 == 0
    if any(sample[x]["label"].nunique() < 2 for x in (test, ~test)):
        return Constant(float(np.average(sample["label"], weights=sample["weight"])) if len(sample) else 0.0)
    losses = [CompressionDistance(*x).calibrate(sample[test]) for x in _dictionaries(sample[~test], CUTOFFS)]
    model = CompressionDistance(*_dictionaries(sample, (CUTOFFS[int(np.argmin(losses))],))[0])
    model.calibrate(sample)
    return model


def score_toxicity(docs: DataFrame, labels: DataFrame, per_label: int = SAMPLE_PER_LABEL) -> DataFrame:
    """``docs`` with toxicity, from 0 to 1, and is_toxic.

    labels: doc_id and label, 1 for toxic documents. About ``per_label`` rows of either label
    are used to fit. Every text is scored whole; a null or empty text, or one without letters,
    gets the score of a text without toxic windows. Without labels of both kinds the score is the
    share of toxic labels. Columns named like the added ones are replaced.
    """
    model = docs.sparkSession.sparkContext.broadcast(fit(labelled_sample(docs, labels, per_label)))

    def compute(texts: pa.Array) -> list[pa.Array]:
        score = np.concatenate([np.zeros(0), *(model.value.score(texts.slice(i, 256).to_pylist()) for i in range(0, len(texts), 256))])
        return [pa.array(score, pa.float64()), pa.array(score >= THRESHOLD)]

    return add_columns(docs, "toxicity double, is_toxic boolean", compute)


def run_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document; a quarter of the documents, by checksum of the id, is held out from fitting."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").where(~held_out).select("doc_id", F.col("toxic").alias("label"))
    scored = score_toxicity(docs, labels)
    return scored.select("doc_id", held_out.alias("held_out"), F.col("toxicity").alias("score"), F.col("is_toxic").cast("int").alias("predicted"))

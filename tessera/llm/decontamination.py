"""Find benchmark passages in documents with a prefix-filtered set join.

A benchmark item is cut into windows of ``window`` consecutive words (a shorter item is one
window). A document contains a window only if it contains each of its shingles, so it is
enough to look for one: the rarest by the word counts of the whole corpus, the window's prefix.
Where a document has that shingle, the window's length and the shingle's place in it say where
the window must lie; if it fits into the document there, its words are compared one by one.

Documents are never shuffled. The windows are handed to the tasks in blocks of at most
``WINDOWS_AT_ONCE``; a larger benchmark takes further passes over the documents.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.columns import add_columns
from tessera.llm.words import NOT_ALNUM, find_words, run_hashes, slices
from tessera.session import checkpoint_root

WINDOW_WORDS = 13
SHINGLE_WORDS = 4
WINDOWS_AT_ONCE = 100_000
COUNT_CELLS = 1 << 17


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(COUNT_CELLS, dtype=np.int64)
    for batch in batches:
        for _, texts in slices(batch.column(0)):
            hashes = find_words(texts, NOT_ALNUM, lower=True).hashes()
            counts += np.bincount((hashes % np.uint64(COUNT_CELLS)).astype(np.int64), minlength=COUNT_CELLS)
    cells = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(cells.astype(np.int32)), pa.array(counts[cells])], names=["cell", "n"])


def word_counts(docs: DataFrame) -> np.ndarray:
    """How often the words of all texts occur, in a table of fixed size that hashed words share."""
    cells = docs.select("text").mapInArrow(_word_counts, "cell int, n long").groupBy("cell").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(COUNT_CELLS, dtype=np.int64)
    counts[cells["cell"].to_numpy(dtype=np.int64)] = cells["n"]
    return counts


def _windows(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids, found = [], []
        for first, texts in slices(batch.column(1)):
            words = find_words(texts, NOT_ALNUM, lower=True)
            data, bounds = words.data.tobytes(), words.bounds()
            for row in range(len(texts)):
                own = [data[s:e] for s, e in zip(words.starts[bounds[row] : bounds[row + 1]], words.ends[bounds[row] : bounds[row + 1]])]
                some = {b" ".join(own[i : i + window]) for i in range(max(1, len(own) - window + 1))} - {b""}
                ids += [batch.column(0)[first + row]] * len(some)
                found += some
        yield pa.RecordBatch.from_arrays([pa.array(ids, pa.string()), pa.array(found, pa.binary()).cast(pa.string())], names=["item_id", "window"])


class Prefixes:
    """Some windows, found by their rarest shingle."""

    def __init__(self, rows: list, counts: np.ndarray):
        items = defaultdict(set)
        for row in rows:
            items[row["window"].encode()].add(row["item_id"])
        self.windows = sorted(items)
        self.items = [sorted(items[x]) for x in self.windows]
        words = find_words(pa.array(self.windows, pa.binary()), NOT_ALNUM)
        hashes, bounds = words.hashes(), words.bounds()
        rarity = np.log(1.0 + counts[(hashes % np.uint64(COUNT_CELLS)).astype(np.int64)])
        self.length = np.diff(bounds)
        by_size = defaultdict(list)
        for i, (begin, n) in enumerate(zip(bounds[:-1], self.length)):
            size = min(SHINGLE_WORDS, n)
            common = np.convolve(rarity[begin : begin + n], np.ones(size), "valid")
            by_size[int(size)].append((i, begin, int(np.argmin(common))))
        self.lookup = {}
        for size, found in by_size.items():
            i, begin, offset = np.array(found).T
            shingle, at = run_hashes(hashes, words.row, size)
            shingle = shingle[np.searchsorted(at, begin + offset)]
            order = np.argsort(shingle, kind="stable")
            some = np.zeros(1 << 20, dtype=bool)
            some[(shingle & np.uint64(len(some) - 1)).astype(np.int64)] = True
            self.lookup[size] = (some, shingle[order], i[order], offset[order])

    def find(self, texts: pa.Array) -> tuple[np.ndarray, dict[int, list], dict[int, set]]:
        """Words of each text; by text, the word ranges of the windows found and the items they are from."""
        words = find_words(texts, NOT_ALNUM, lower=True)
        hashes, bounds = words.hashes(), words.bounds()
        spans, items, data = defaultdict(list), defaultdict(set), None
        for size, (some, shingles, window, offset) in self.lookup.items():
            seen, at = run_hashes(hashes, words.row, size)
            likely = some[(seen & np.uint64(len(some) - 1)).astype(np.int64)]
            seen, at = seen[likely], at[likely]
            left, right = np.searchsorted(shingles, seen, "left"), np.searchsorted(shingles, seen, "right")
            each = right - left
            at = np.repeat(at, each)
            pick = np.repeat(left - np.cumsum(each) + each, each) + np.arange(len(at))
            start, which = at - offset[pick], window[pick]
            row = words.row[at]
            end = start + self.length[which]
            fits = (start >= bounds[row]) & (end <= bounds[row + 1])
            for s, e, i, r in zip(start[fits].tolist(), end[fits].tolist(), which[fits].tolist(), row[fits].tolist()):
                data = data or words.data.tobytes()
                if b" ".join([data[a:b] for a, b in zip(words.starts[s:e].tolist(), words.ends[s:e].tolist())]) == self.windows[i]:
                    spans[r].append((s - int(bounds[r]), e - int(bounds[r])))
                    items[r].update(self.items[i])
        return np.diff(bounds), spans, items


def _joined(spans: list) -> list:
    """The same ranges without overlaps, in order."""
    out = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def find_benchmark(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """``docs`` with what each text shares with the texts of ``benchmark`` (item_id, text).

    Adds n_words; hit_spans, the word ranges [start, end) covered by windows of items, without
    overlaps; n_hit, the words in them; item_ids, the items with such windows, sorted as strings;
    contaminated, true if at least one word and a twentieth of all words are hit. Words are runs
    of ASCII letters and digits and of all other non-ASCII characters, with A-Z in lower case.

    Null or empty texts have no words on either side, so they are never contaminated. Items
    without an item_id are left out. Repeated documents are judged one by one, repeated items
    count once. Columns of ``docs`` with the name of an added one are replaced.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    items = benchmark.where("item_id IS NOT NULL AND text IS NOT NULL").select(F.col("item_id").cast("string"), "text")
    windows = items.mapInArrow(lambda x: _windows(x, window), "item_id string, window string").distinct()
    blocks = 1 + windows.count() // WINDOWS_AT_ONCE
    counts = word_counts(docs)
    block = F.pmod(F.xxhash64("item_id", "window"), F.lit(blocks))
    empty = F.array().cast("array<struct<start:int,end:int>>")
    found = docs.drop("n_words", "n_hit", "contaminated").withColumns({"hit_spans": empty, "item_ids": F.array().cast("array<string>")})
    for i in range(blocks):
        prefixes = spark.sparkContext.broadcast(Prefixes(windows.where(block == i).collect(), counts))
        found = _add_hits(found, prefixes)
        if i + 1 < blocks:
            found = found.checkpoint()
            prefixes.unpersist()
    n_hit = F.aggregate("hit_spans", F.lit(0).cast("long"), lambda n, x: n + x["end"] - x["start"])
    found = found.withColumns({"item_ids": F.array_sort("item_ids"), "n_hit": n_hit})
    return found.withColumn("contaminated", (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words")))


def _add_hits(docs: DataFrame, prefixes) -> DataFrame:
    def compute(texts: pa.Array, spans: pa.Array, items: pa.Array) -> list[pa.Array]:
        n_words = []
        spans = {i: [(x["start"], x["end"]) for x in v] for i, v in enumerate(spans.to_pylist()) if v}
        items = {i: set(v) for i, v in enumerate(items.to_pylist()) if v}
        for first, some in slices(texts):
            n, new_spans, new_items = prefixes.value.find(some)
            n_words.append(n)
            for row, found in new_spans.items():
                spans[first + row] = _joined(spans.get(first + row, []) + found)
                items[first + row] = items.get(first + row, set()) | new_items[row]
        kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
        return [
            pa.array(np.concatenate([np.zeros(0, np.int64), *n_words]), pa.int64()),
            pa.array([[{"start": s, "end": e} for s, e in spans.get(i, ())] for i in range(len(texts))], kind),
            pa.array([list(items.get(i, ())) for i in range(len(texts))], pa.list_(pa.string())),
        ]

    new = "n_words long, hit_spans array<struct<start:int,end:int>>, item_ids array<string>"
    return add_columns(docs, new, compute, ("text", "hit_spans", "item_ids"))


def run_benchmark_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document consists of 13-word passages of benchmark items, and of how many items."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    found = find_benchmark(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
    digest = F.sha2(F.array_join("item_ids", ","), 256)
    return found.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"), digest.alias("items_sha256"), "contaminated")

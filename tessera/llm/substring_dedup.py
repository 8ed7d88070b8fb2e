"""Remove passages that an earlier document already has, by compacting a De Bruijn graph of words.

Every run of ``k`` words of a text is an edge of the graph. An edge seen in several documents
keeps the coordinates of its source: the smallest doc_id that has it, and the place there.
Repeated edges that follow each other both in the document and in the source form a path
without branches, which is compacted to one row. Joined to its text by doc_id, a path names the
words to remove.

How the work is spread: an edge goes to the bucket of its smallest five-word hash, which
neighbouring edges share, so they travel and compact together. The number of buckets follows
the size of the texts. Before the shuffle, a task keeps of each edge only the occurrences in the
smallest doc_id it has read; what later documents of the same task repeat is settled on the
spot. A passage in every document therefore reaches its bucket once for each task, not once for
each document. Five words that very many different edges share, such as a common phrase with
other words around it, are found by a first pass, and their edges are dealt over several buckets
by the hash of the whole edge. Equal edges still meet, so this changes no result.

Edges are compared by a 64-bit hash and by 32 bits of the five-word hash, and a path by the
coordinates of all its edges. Where different texts share a doc_id, each is told by its own hash.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.words import find_words, mix, run_hashes, slices

ANCHOR_WORDS = 5
BUCKET_BYTES = 4 << 20
EDGES_AT_ONCE = 1 << 20
#: More edges than this around the same five words are split.
CROWD_EDGES = 1 << 18
#: One of so many edges is counted to find these words. It decides where edges go, not what is found.
COUNTED_EDGES = 64

_PACKED = ("docs", "keys", "starts", "sizes", "checks", "hashes", "source_docs", "source_starts")
_EDGES = "bucket int, " + ", ".join(f"{x} binary" for x in _PACKED)
_PATHS = "doc_id long, text_key long, start int, edges int, source_doc_id long, source_start int"


def _pack(values: np.ndarray, cuts: np.ndarray) -> pa.Array:
    """One binary value for each stretch between two cuts."""
    offsets = (cuts * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(cuts) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(values))])


def _unpack(column: pa.ChunkedArray, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(x for x in column.to_pylist() if x), dtype=kind)


def _runs(*together: np.ndarray, steady: tuple[np.ndarray, ...]) -> np.ndarray:
    """Where a new run begins: ``together`` must grow by one, ``steady`` must stay equal."""
    new = np.ones(len(steady[0]), dtype=bool)
    if len(new) > 1:
        new[1:] = np.logical_or.reduce([x[1:] != x[:-1] + 1 for x in together] + [x[1:] != x[:-1] for x in steady])
    return np.flatnonzero(new)


def _sizes(begins: np.ndarray, total: int) -> np.ndarray:
    return np.diff(np.append(begins, total)).astype(np.int32)


def _first(same: np.ndarray) -> np.ndarray:
    """For sorted values, the index of the first equal one."""
    begins = np.flatnonzero(np.concatenate(([True], ~same)))
    return np.repeat(begins, np.diff(np.append(begins, len(same) + 1)))


def _bucket(edge: np.ndarray, anchor: np.ndarray, buckets: int, crowded: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """The bucket of every edge: that of its anchor, or one of several if the anchor is crowded."""
    anchors, parts = crowded
    if len(anchors):
        at = np.minimum(np.searchsorted(anchors, anchor), len(anchors) - 1)
        anchor = np.where(anchors[at] == anchor, mix(anchor + edge % parts[at]), anchor)
    return (anchor % np.uint64(buckets)).astype(np.int32)


def _settle(doc, key, start, edge, anchor, buckets: int, crowded: tuple[np.ndarray, np.ndarray]) -> Iterator[pa.RecordBatch]:
    """Rows for the buckets, and one row with the paths that these documents settle among themselves."""
    kind = pa.schema([("bucket", pa.int32()), *((x, pa.binary()) for x in _PACKED)])

    def rows(bucket: np.ndarray, cuts: np.ndarray, **packed: pa.Array) -> pa.RecordBatch:
        none = pa.nulls(len(bucket), pa.binary())
        # Keys are all zero unless different texts share a doc_id, and then not sent.
        keys = _pack(packed.pop("key"), cuts) if key.any() else none
        return pa.RecordBatch.from_arrays([pa.array(bucket, pa.int32()), *(keys if x == "keys" else packed.get(x, none) for x in _PACKED)], schema=kind)

    order = np.lexsort((start, key, doc))
    doc, key, start, edge, anchor = (x[order] for x in (doc, key, start, edge, anchor))
    order = np.argsort(edge, kind="stable")
    source = np.empty(len(order), dtype=np.int64)
    source[order] = order[_first(edge[order][1:] == edge[order][:-1])]
    known = doc[source] < doc

    if known.any():
        d, t, s = doc[known], key[known], start[known]
        sd, st, ss = (x[source[known]] for x in (doc, key, start))
        at = _runs(s, ss, steady=(d, t, sd, st))
        cuts = np.array([0, len(at)])
        bucket = (mix(d[:1].astype(np.uint64)) % np.uint64(buckets)).astype(np.int32)
        yield rows(bucket, cuts, docs=_pack(d[at], cuts), key=t[at], starts=_pack(s[at], cuts), sizes=_pack(_sizes(at, len(d)), cuts), source_docs=_pack(sd[at], cuts), source_starts=_pack(ss[at], cuts))

    bucket = _bucket(edge, anchor, buckets, crowded)
    order = np.flatnonzero(~known)
    order = order[np.argsort(bucket[order], kind="stable")]
    d, t, start, edge, anchor, bucket = (x[order] for x in (doc, key, start, edge, anchor, bucket))
    at = _runs(start, steady=(d, t, anchor, bucket))
    # A run's size is sent as one byte, so longer runs are cut.
    at = np.flatnonzero((np.arange(len(d)) - np.repeat(at, _sizes(at, len(d)))) % 255 == 0)
    first = _runs(steady=(bucket,))
    cuts = np.append(np.searchsorted(at, first), len(at))
    yield rows(bucket[first], cuts, docs=_pack(d[at], cuts), key=t[at], starts=_pack(start[at], cuts), sizes=_pack(_sizes(at, len(d)).astype(np.uint8), cuts), checks=_pack((anchor[at] >> np.uint64(32)).astype(np.uint32), cuts), hashes=_pack(edge, np.append(first, len(edge))))


def _read_edges(batches: Iterator[pa.RecordBatch], k: int) -> Iterator[tuple[np.ndarray, ...]]:
    """doc_id, text key, first word, hash and anchor of every edge, about EDGES_AT_ONCE at a time."""
    width = min(ANCHOR_WORDS, k)
    held, count = [], 0
    for batch in batches:
        ids = batch.column(0).to_numpy()
        keys = batch.column(2).to_numpy() if batch.num_columns > 2 else np.zeros(len(ids), np.int64)
        for first, texts in slices(batch.column(1)):
            words = find_words(texts)
            hashes = words.hashes()
            edge, at = run_hashes(hashes, words.row, k)
            if not len(at):
                continue
            small, _ = run_hashes(hashes, np.zeros(len(hashes), np.int8), width)
            anchor = np.lib.stride_tricks.sliding_window_view(small, k - width + 1).min(axis=1)[at]
            row = words.row[at]
            held.append((ids[first + row], keys[first + row], (at - words.bounds()[row]).astype(np.int32), edge, anchor))
            count += len(at)
            if count >= EDGES_AT_ONCE:
                yield tuple(map(np.concatenate, zip(*held)))
                held, count = [], 0
    if held:
        yield tuple(map(np.concatenate, zip(*held)))


def _edges(batches: Iterator[pa.RecordBatch], k: int, buckets: int, crowded: tuple[np.ndarray, np.ndarray]) -> Iterator[pa.RecordBatch]:
    for edges in _read_edges(batches, k):
        yield from _settle(*edges, buckets, crowded)


def _count_anchors(batches: Iterator[pa.RecordBatch], k: int, one_of: int) -> Iterator[pa.RecordBatch]:
    for _, _, _, edge, anchor in _read_edges(batches, k):
        counted = np.flatnonzero((edge >> np.uint64(20)) % np.uint64(one_of) == 0)
        _, first = np.unique(edge[counted], return_index=True)
        anchors, n = np.unique(anchor[counted[first]], return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(anchors.view(np.int64)), pa.array(n, pa.int64())], names=["anchor", "n"])


def _text_keys(table: pa.Table) -> np.ndarray:
    """One key for each value in ``docs``; rows without keys stand for zeros."""
    docs, keys = (table[x].to_pylist() for x in ("docs", "keys"))
    return np.frombuffer(b"".join(bytes(len(doc)) if key is None else key for doc, key in zip(docs, keys)), np.int64)


def _compact(table: pa.Table) -> pa.Table:
    """Paths of one bucket, with those that tasks have settled before."""
    kinds = (np.int64, np.int64, np.int32, np.int32, np.int64, np.int32)
    settled = table.filter(pc.is_null(table["hashes"]))
    table = table.filter(pc.is_valid(table["hashes"]))
    docs, *rest = (_unpack(settled[x], t) for x, t in (("docs", np.int64), ("starts", np.int32), ("sizes", np.int32), ("source_docs", np.int64), ("source_starts", np.int32)))
    out = [[docs, _text_keys(settled), *rest]]
    edge, size = _unpack(table["hashes"], np.uint64), _unpack(table["sizes"], np.uint8).astype(np.int32)
    if len(edge):
        begin = np.cumsum(size) - size
        doc, key, check = (np.repeat(x, size) for x in (_unpack(table["docs"], np.int64), _text_keys(table), _unpack(table["checks"], np.uint32)))
        start = (np.repeat(_unpack(table["starts"], np.int32) - begin, size) + np.arange(len(edge))).astype(np.int32)
        order = np.lexsort((start, key, doc, check, edge))
        doc, key, start, check, edge = (x[order] for x in (doc, key, start, check, edge))
        source = _first((edge[1:] == edge[:-1]) & (check[1:] == check[:-1]))
        found = np.flatnonzero(doc[source] < doc)
        found = found[np.lexsort((start[found], key[found], doc[found]))]
        if len(found):
            d, t, s = doc[found], key[found], start[found]
            sd, st, ss = (x[source[found]] for x in (doc, key, start))
            at = _runs(s, ss, steady=(d, t, sd, st))
            out.append([d[at], t[at], s[at], _sizes(at, len(d)), sd[at], ss[at]])
    names = ("doc_id", "text_key", "start", "edges", "source_doc_id", "source_start")
    return pa.table([pa.array(np.concatenate(x).astype(t)) for x, t in zip(zip(*out), kinds)], names=names)


def with_text_keys(docs: DataFrame) -> tuple[DataFrame, int]:
    """doc_id and text of every row, and the bytes of all texts.

    If different texts share a doc_id somewhere, a column text_key with a hash of the text is added.
    """
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    own = F.xxhash64("text")
    per_id = texts.where("doc_id IS NOT NULL AND text IS NOT NULL").groupBy("doc_id")
    per_id = per_id.agg(F.sum(F.octet_length("text")).alias("size"), (F.min(own) != F.max(own)).alias("shared"))
    size, shared = per_id.agg(F.sum("size"), F.bool_or("shared")).first()
    return texts.withColumn("text_key", own) if shared else texts, int(size or 0)


def dealt_edges(texts: DataFrame, size: int, k: int) -> DataFrame:
    """The edges of all texts, packed by task and bucket. No bucket grows with the number of texts.

    Anchors with more than ``CROWD_EDGES`` edges, or an eight-millionth of all bytes if that is
    more, are split. The driver holds 16 bytes for each of them, and there are fewer than four million.
    """
    texts = texts.where("doc_id IS NOT NULL AND text IS NOT NULL")
    buckets, limit = 1 + size // BUCKET_BYTES, max(CROWD_EDGES, size >> 23)
    counts = texts.mapInArrow(partial(_count_anchors, k=k, one_of=COUNTED_EDGES), "anchor long, n long").groupBy("anchor")
    found = counts.agg((F.sum("n") * COUNTED_EDGES).alias("n")).where(F.col("n") > limit).toArrow()
    anchors, n = found["anchor"].to_numpy().view(np.uint64), found["n"].to_numpy()
    order = np.argsort(anchors)
    crowded = anchors[order], (n[order] * 4 // limit).astype(np.uint64)
    return texts.mapInArrow(partial(_edges, k=k, buckets=buckets, crowded=crowded), _EDGES)


def _paths(texts: DataFrame, size: int, k: int) -> DataFrame:
    return dealt_edges(texts, size, k).groupBy("bucket").applyInArrow(_compact, _PATHS)


def repeated_paths(docs: DataFrame, k: int = 13) -> DataFrame:
    """Runs of k-word edges of a document that also start in a document with a smaller doc_id.

    Returns doc_id, text_key (a hash of the text if different texts share a doc_id, else 0), start (index of the first word), edges (how
    many consecutive edges; the path covers ``edges + k - 1`` words), source_doc_id and
    source_start. Together the rows cover every repeated edge at least once. Null texts and rows
    without a doc_id take no part.
    """
    return _paths(*with_text_keys(docs), k)


def _cut(batches: Iterator[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        names = batch.schema.names
        kept, total, removed = [], [], []
        paths = batch.column(names.index("_paths"))
        for text, path in zip(batch.column(names.index("_text")), paths):
            words = (text.as_py() or "").encode().split()
            total.append(len(words))
            if path.is_valid and len(path):
                change = np.zeros(len(words) + 1, dtype=np.int32)
                spans = path.values.flatten()
                start, edges = spans[0].to_numpy(), spans[1].to_numpy()
                np.add.at(change, start, 1)
                np.add.at(change, start + edges + k - 1, -1)
                keep = np.cumsum(change)[:-1] == 0
                words = [words[i] for i in np.flatnonzero(keep)]
            removed.append(total[-1] - len(words))
            kept.append(b" ".join(words))
        rest = [batch.column(i) for i, x in enumerate(names) if x not in ("_paths", "_text")]
        yield pa.RecordBatch.from_arrays(
            [*rest, pa.array(total, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string())],
            names=[*(x for x in names if x not in ("_paths", "_text")), "n_words", "n_removed", "kept_text"],
        )


def remove_repeats(docs: DataFrame, k: int = 13) -> DataFrame:
    """doc_id, n_words, n_removed and kept_text of every document.

    Words are separated by ASCII white space. A word goes if a run of ``k`` words around it also
    starts in a document with a smaller doc_id; all runs are judged on the texts as given. The
    kept words are joined by one space. A null or empty text has no words and an empty kept_text;
    a row without a doc_id keeps all its words. Rows that repeat a doc_id are all returned, each
    judged by its own text. Other columns of ``docs`` are not read.
    """
    texts, size = with_text_keys(docs)
    own = [x for x in texts.columns if x != "text"]
    paths = _paths(texts, size, k).groupBy(own).agg(F.collect_list(F.struct("start", "edges")).alias("_paths"))
    joined = texts.withColumnRenamed("text", "_text").join(paths, own, "left").drop("text_key")
    return joined.mapInArrow(partial(_cut, k=k), "doc_id long, n_words long, n_removed long, kept_text string")


def digest(text: Column) -> Column:
    return F.sha2(text, 256)


def run_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words each document keeps once passages of 13 words that an earlier one has are cut."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return remove_repeats(docs).select("doc_id", "n_words", "n_removed", digest(F.col("kept_text")).alias("kept_sha256"))

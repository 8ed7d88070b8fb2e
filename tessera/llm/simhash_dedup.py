"""Group near-duplicate documents whose 64-bit SimHash fingerprints differ in few bits.

Two fingerprints that differ in at most four bits have at least four of their eight bytes in
common. Distinct fingerprints are therefore listed in an inverted index by the values of bytes
at given positions. A posting list holds three positions at once; the twenty triples used have
one inside every set of four positions, so no pair is missed and lists stay short. Pairs that
meet in a list are kept if the tally of their equal bytes reaches the guaranteed minimum, and
are then verified by counting the differing bits.

Equal fingerprints are collapsed before they are compared. What a list contributes is a
spanning forest of its links, never all of its pairs. A long list is cut into blocks, and every
two blocks are compared in a group of their own.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.columns import add_columns
from tessera.llm.components import connected_components
from tessera.session import checkpoint_root

SHINGLE_WORDS = 4
MAX_BITS = 4
SEED = 42
BLOCK = 1 << 13

_GROUPS = ((0, 1, 2), (3, 4, 5), (6, 7))
#: Three of eight byte positions: all in one group, or two in a group and one in the next.
TRIPLES = [x for x in combinations(range(8), 3) if any(len({*x} & {*g}) == 3 or (len({*x} & {*g}) == 2 and {*x} & {*_GROUPS[(i + 1) % 3]}) for i, g in enumerate(_GROUPS))]


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of a text: a bit is set if it is set in over half of the hashes of its shingles."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    if len(words) <= shingle_words:
        return xxhash.xxh64_intdigest(joined, SEED)
    sizes = np.fromiter(map(len, words), np.int64, len(words)) + 1
    ends = np.cumsum(sizes)
    starts = (ends - sizes)[: len(words) - shingle_words + 1].tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], SEED) for a, b in zip(starts, (ends[shingle_words - 1 :] - 1).tolist())], dtype="<u8")
    ones = np.zeros(64, dtype=np.int64)
    for i in range(0, len(hashes), 1 << 15):
        part = hashes[i : i + (1 << 15)]
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``docs`` with the column fingerprint, the 64 bits as a signed long."""

    def compute(texts: pa.Array) -> list[pa.Array]:
        made = np.array([fingerprint((x.as_py() or "").encode(), shingle_words) for x in texts], dtype=np.uint64)
        return [pa.array(made.view(np.int64))]

    return add_columns(docs, "fingerprint long", compute)


def _join_roots(parent: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Merge the trees of a[i] and b[i] for every i; every node then points to its root."""
    while len(a):
        low, high = np.minimum(parent[a], parent[b]), np.maximum(parent[a], parent[b])
        apart = low != high
        a, b = a[apart], b[apart]
        np.minimum.at(parent, high[apart], low[apart])
        while (parent != parent[parent]).any():
            parent = parent[parent]
    return parent


def _forest(group: np.ndarray, value: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect all values of a group that are near each other, at most one for each value."""
    parent = np.arange(len(value))
    octets = value.view(np.uint8).reshape(-1, 8)
    at, step = np.arange(len(value)), 1
    while True:
        at = at[at + step < len(value)]
        at = at[group[at] == group[at + step]]
        if not len(at):
            break
        apart = at[parent[at] != parent[at + step]]
        shared = (octets[apart] == octets[apart + step]).sum(axis=1)
        apart = apart[shared >= 8 - max_bits]
        near = apart[np.bitwise_count(value[apart] ^ value[apart + step]) <= max_bits]
        parent = _join_roots(parent, near, near + step)
        step += 1
    child = np.flatnonzero(parent != np.arange(len(value)))
    return value[child], value[parent[child]]


def _links(batches: Iterator[pa.RecordBatch], max_bits: int) -> Iterator[pa.RecordBatch]:
    """Links within the groups of a sorted partition. A group that a batch cuts is carried on."""
    held = None

    def found(group, value):
        a, b = _forest(group, value, max_bits)
        return pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], names=["a", "b"])

    for batch in batches:
        if not batch.num_rows:
            continue
        group, value = batch.column(0).to_numpy(), batch.column(1).to_numpy().view(np.uint64)
        if held is not None:
            group, value = np.concatenate([held[0], group]), np.concatenate([held[1], value])
        last = int(np.flatnonzero(group != group[-1])[-1]) + 1 if group[0] != group[-1] else 0
        held = group[last:], value[last:]
        if last:
            yield found(group[:last], value[:last])
    if held is not None:
        yield found(*held)


def fingerprint_links(distinct: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints with at most ``max_bits`` (up to 4) differing bits."""
    if not 0 <= max_bits <= 4:
        raise ValueError("max_bits must be from 0 to 4")
    octet = [F.shiftrightunsigned("fingerprint", 8 * i).bitwiseAND(F.lit(255)) for i in range(8)]
    keys = [F.lit(i << 24) + octet[x] + octet[y] * 256 + octet[z] * 65536 for i, (x, y, z) in enumerate(TRIPLES)]
    lists = distinct.select("fingerprint", F.explode(F.array(*keys)).alias("key"))
    sizes = lists.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    blocks = F.ceil(F.col("n") / BLOCK).cast("int")
    own = F.pmod(F.xxhash64("fingerprint"), F.col("blocks")).cast("int")
    lists = lists.join(sizes, "key").withColumn("blocks", blocks).withColumn("own", own)
    pairs = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda x: F.struct(F.least(x, "own").alias("x"), F.greatest(x, "own").alias("y")))
    grouped = lists.select(F.explode(pairs).alias("pair"), "key", "fingerprint")
    grouped = grouped.select(F.when(F.col("pair.y") == 0, F.col("key")).otherwise(F.xxhash64("key", "pair")).alias("group"), "fingerprint")
    sorted_lists = grouped.repartition("group").sortWithinPartitions("group", "fingerprint")
    return sorted_lists.mapInArrow(lambda x: _links(x, max_bits), "a long, b long")


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """doc_id, fingerprint (signed long) and component_id of every document.

    Words are separated by ASCII white space, A-Z count as a-z. A text of fewer words than a
    shingle is one shingle; a null or empty text has the fingerprint zero and is linked like any
    other. component_id is the smallest doc_id that can be reached over links of at most
    ``max_bits`` bits; null if no doc_id is known. Repeated rows are all returned. Other columns
    are not read.
    """
    checkpoint_root(docs.sparkSession)
    marked = fingerprints(docs.select("doc_id", "text"), shingle_words).select("doc_id", "fingerprint").checkpoint()
    distinct = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first")).checkpoint()
    parts = connected_components(fingerprint_links(distinct.select("fingerprint"), max_bits)).withColumnRenamed("node", "fingerprint")
    smallest = parts.join(distinct, "fingerprint").groupBy("component").agg(F.min("first").alias("smallest"))
    linked = parts.join(smallest, "component").select("fingerprint", "smallest")
    named = distinct.join(linked, "fingerprint", "left").select("fingerprint", F.coalesce("smallest", "first").alias("component_id"))
    # Written, so that the join below shuffles both sides and can split a fingerprint that many copies share.
    named = named.checkpoint()
    return marked.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def run_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fingerprint of each document and the group of near copies that it belongs to."""
    found = near_duplicates(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")

"""Exact search for the vectors with the highest inner products, by two-sided cover trees.

Candidates are dealt into blocks by the nearest of some sampled vectors, so that a block has a centre
and a radius, and queries into groups in the same way. The k-th best score among the sampled vectors
is a score that each query reaches at least; a block whose centre and radius don't allow it is never
joined with the query. Where a group meets a block, both are put into one cover tree: a node has a
centre and a radius that cover all its members, and its children cover them with half that radius.
The search walks down pairs of nodes, one for its queries and one for its candidates, and leaves out a
pair with all it holds if no inner product between them reaches the worst k-th score of the queries.
The best of each block are merged at the end.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.columns import add_columns

CANDIDATES_PER_BLOCK = 8192
QUERIES_PER_BLOCK = 2048
#: Vectors that are sampled on the driver, whatever the size of the table, and how many of them at most are centres.
SAMPLED = 4096
MAX_CELLS = 1024
LEAF = 64
MAX_CENTRES = 64


class CoverTree:
    """The points at ``members``, of which those from ``n_candidates`` on are queries; each node holds its centre, radius and children."""

    def __init__(self, points: np.ndarray, members: np.ndarray, n_candidates: int, centre: int | None = None):
        self.candidates, self.queries = members[members < n_candidates], members[members >= n_candidates] - n_candidates
        self.centre = points[members[0] if centre is None else centre]
        self.norm = float(np.sqrt((self.centre**2).sum()))
        self.radius = float(np.sqrt(((points[members] - self.centre) ** 2).sum(axis=1).max())) * (1 + 1e-9)
        self.children = []
        if len(members) > LEAF and self.radius > 0:
            self._cover(points, members, n_candidates)
        elif len(members) > LEAF:
            self.children = [CoverTree(points, members[i : i + LEAF], n_candidates) for i in range(0, len(members), LEAF)]

    def _cover(self, points: np.ndarray, left: np.ndarray, n_candidates: int) -> None:
        """Balls of half the radius while they hold several points; what stays alone is put into leaves."""
        alone = []
        for _ in range(MAX_CENTRES):
            if not len(left):
                break
            near = ((points[left] - points[left[0]]) ** 2).sum(axis=1) <= (self.radius / 2) ** 2
            near[0] = True
            if near.sum() * 8 > LEAF:
                self.children.append(CoverTree(points, left[near], n_candidates, left[0]))
            else:
                alone.append(left[near])
            left = left[~near]
        rest = np.concatenate([*alone, left])
        self.children += [CoverTree(points, rest[i : i + LEAF], n_candidates) for i in range(0, len(rest), LEAF)]

    def limit(self, other: CoverTree) -> float:
        """No inner product of a member of this node and one of the other is higher."""
        product = float(self.centre @ other.centre)
        limit = product + self.norm * other.radius + other.norm * self.radius + self.radius * other.radius
        return limit + 1e-9 * (abs(product) + self.norm * other.norm + abs(limit)) + 1e-6


class _Best:
    """The best candidates that each query has found so far. ``bar`` is the score that a candidate must reach to count."""

    def __init__(self, queries: np.ndarray, query_ids: np.ndarray, least: np.ndarray, k: int):
        self.queries, self.ids, self.bar = queries, query_ids, least.copy()
        self.scores = np.full((len(query_ids), k), -np.inf)
        self.found = np.full((len(query_ids), k), np.iinfo(np.int64).max)

    def visit(self, some: np.ndarray, points: np.ndarray, ids: np.ndarray) -> None:
        scores = self.queries[some] @ points.T
        scores[self.ids[some][:, None] == ids] = -np.inf
        worth = ((scores >= self.bar[some][:, None]) & np.isfinite(scores)).any(axis=0)
        if not worth.any():
            return
        scores = np.concatenate([self.scores[some], scores[:, worth]], axis=1)
        found = np.concatenate([self.found[some], np.broadcast_to(ids[worth], (len(some), worth.sum()))], axis=1)
        best = np.lexsort((found, -scores), axis=1)[:, : self.scores.shape[1]]
        self.scores[some], self.found[some] = np.take_along_axis(scores, best, 1), np.take_along_axis(found, best, 1)
        self.bar[some] = np.maximum(self.bar[some], self.scores[some, -1])


def search(queries: np.ndarray, query_ids: np.ndarray, least: np.ndarray, points: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """query id, candidate id and score of the k best candidates of every query, ties to the smaller id.

    Candidates with a score below the query's ``least`` may be left out.
    """
    every = np.concatenate([points, queries])
    tree = CoverTree(every, np.arange(len(every)), len(points))
    best = _Best(queries, query_ids, least, k)
    waiting = [(tree.limit(tree), tree, tree)]
    while waiting:
        limit, ours, theirs = waiting.pop()
        if limit < best.bar[ours.queries].min():
            continue
        if ours.children and (ours.radius >= theirs.radius or not theirs.children):
            waiting += [(x.limit(theirs), x, theirs) for x in ours.children if len(x.queries)]
        elif theirs.children:
            pairs = [(ours.limit(x), ours, x) for x in theirs.children if len(x.candidates)]
            waiting += sorted(pairs, key=lambda x: x[0])
        else:
            best.visit(ours.queries, points[theirs.candidates], ids[theirs.candidates])
    row, place = np.nonzero(np.isfinite(best.scores))
    return query_ids[row], best.found[row, place], best.scores[row, place]


def _matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    vectors = vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def _by_length(vectors: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places and values of the vectors of each length."""
    lengths = pc.list_value_length(vectors).to_numpy(zero_copy_only=False)
    for length in np.unique(lengths):
        rows = np.flatnonzero(lengths == length)
        yield rows, _matrix(vectors.take(pa.array(rows)))


class Cells:
    """Sampled candidates, by length of their vectors. The first of them are the centres of cells."""

    def __init__(self, sample: pa.Table, n_cells: int):
        self.sampled = {}
        for rows, points in _by_length(sample["vector"].combine_chunks()):
            self.sampled[points.shape[1]] = points, sample["vec_id"].to_numpy()[rows]
        self.n_cells = n_cells

    def centres(self, length: int) -> np.ndarray:
        """Different vectors; the origin for a length that isn't in the sample."""
        if length not in self.sampled:
            return np.zeros((1, length))
        return np.unique(self.sampled[length][0][: self.n_cells], axis=0)

    def nearest(self, vectors: pa.Array) -> list[pa.Array]:
        """Cell and distance to its centre."""
        cell, away = np.zeros(len(vectors), np.int32), np.zeros(len(vectors))
        for rows, points in _by_length(vectors):
            centres = self.centres(points.shape[1])
            cell[rows] = ((centres**2).sum(axis=1) - 2 * points @ centres.T).argmin(axis=1)
            away[rows] = np.sqrt(((points - centres[cell[rows]]) ** 2).sum(axis=1))
        return [pa.array(cell), pa.array(away)]

    def reached(self, ids: pa.Array, vectors: pa.Array, blocks: dict[int, list[tuple[int, float, range]]], k: int) -> list[pa.Array]:
        """The score that the k-th best candidate of each query has at least, and the blocks that may hold one with that score.

        blocks: by length, the cell, radius and block numbers of all cells that hold candidates.
        """
        least, reached = np.full(len(ids), -np.inf), [[]] * len(ids)
        ids = ids.to_numpy()
        for rows, points in _by_length(vectors):
            length = points.shape[1]
            if length in self.sampled:
                others, other_ids = self.sampled[length]
                scores = points @ others.T
                scores[ids[rows][:, None] == other_ids] = -np.inf
                if len(other_ids) >= k:
                    least[rows] = np.partition(scores, -k, axis=1)[:, -k]
            some = blocks.get(length, [])
            if some:
                cells, radius, numbers = zip(*some)
                products = points @ self.centres(length)[list(cells)].T
                limits = products + np.sqrt((points**2).sum(axis=1))[:, None] * np.array(radius)
                worth = limits + 1e-9 * (np.abs(products) + np.abs(limits)) + 1e-6 >= least[rows][:, None]
                for row, x in zip(rows, worth):
                    reached[row] = [n for i in np.flatnonzero(x) for n in numbers[i]]
        return [pa.array(least), pa.array(reached, pa.list_(pa.int32()))]


def whole_numbers(vector: Column, scale: int = 256) -> Column:
    """Each component times ``scale``, rounded down; null if the vector or a component is null, NaN or infinite."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf")))
    return F.when(F.forall(vector, finite), F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("double")))


def _numbered(dealt: DataFrame, most: int, name: str, together: bool = False) -> tuple[DataFrame, dict[int, list[tuple[int, float, range]]]]:
    """``dealt`` with the number of a part of its cell with about ``most`` rows; by length, the cell, radius and numbers of all cells.

    together: small cells share a number as long as they hold no more than ``most`` rows.
    """
    keys = ["length", "cell"]
    cells, first, held, rows = {}, 0, 0, []
    for x in sorted(dealt.groupBy(*keys).agg(F.count("*").alias("n"), F.max("away").alias("radius")).collect()):
        parts = 1 + x["n"] // most
        if held and not (together and held + x["n"] <= most):
            first, held = rows[-1][2] + rows[-1][3], 0
        held += x["n"]
        cells.setdefault(x["length"], []).append((x["cell"], x["radius"] * (1 + 1e-9), range(first, first + parts)))
        rows.append((x["length"], x["cell"], first, parts))
    known = dealt.sparkSession.createDataFrame(rows, "length int, cell int, first int, parts int")
    number = (F.col("first") + F.pmod(F.xxhash64("vec_id"), "parts")).cast("int")
    return dealt.join(F.broadcast(known), keys).withColumn(name, number).drop("cell", "away", "first", "parts"), cells


def candidate_blocks(queries: DataFrame, candidates: DataFrame, k: int) -> tuple[DataFrame, DataFrame]:
    """Queries with query_group, least and one row for each block they must meet; candidates with their block."""
    spark = candidates.sparkSession
    total = candidates.count()
    sample = candidates.where(F.rand(7) < 1.2 * SAMPLED / max(total, 1)).limit(SAMPLED).toArrow()
    cells = spark.sparkContext.broadcast(Cells(sample, min(MAX_CELLS, 1 + 2 * total // CANDIDATES_PER_BLOCK)))
    deal = lambda x: add_columns(x, "cell int, away double", lambda v: cells.value.nearest(v), ["vector"]).withColumn("length", F.size("vector"))
    candidates, blocks = _numbered(deal(candidates), CANDIDATES_PER_BLOCK, "block")
    queries, _ = _numbered(deal(queries), QUERIES_PER_BLOCK, "query_group", together=True)
    known = spark.sparkContext.broadcast(blocks)
    reached = lambda ids, vectors: cells.value.reached(ids, vectors, known.value, k)
    queries = add_columns(queries, "least double, blocks array<int>", reached, ["vec_id", "vector"])
    return queries.withColumn("block", F.explode("blocks")).drop("blocks"), candidates


def top_k(queries: DataFrame, candidates: DataFrame, k: int = 5) -> DataFrame:
    """query_id, rank (from 1), vec_id and score of the ``k`` candidates with the highest inner products.

    Both tables have vec_id and vector (doubles that hold whole numbers, so that scores below
    2 ** 53 are exact). A candidate with the query's own id does not count; ties go to the smaller
    vec_id. Null ids and null or empty vectors take no part; vectors are only compared with those
    of the same length. Where there are fewer candidates, all are returned; an empty table gives
    no rows. Repeated candidates count as often as they occur. The driver holds at most ``SAMPLED``
    vectors and one row for each cell; they only decide which blocks are left out, not the result.
    """
    valid = "vec_id IS NOT NULL AND size(vector) > 0"
    queries, candidates = (x.select(F.col("vec_id").cast("long"), "vector").where(valid) for x in (queries, candidates))
    queries, candidates = candidate_blocks(queries, candidates, k)
    meetings = queries.select("block", F.col("query_group").alias("met_by")).distinct()
    candidates = candidates.join(meetings, "block")
    kind = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.int64())])

    def best(some: pa.Table, others: pa.Table) -> pa.Table:
        if not some.num_rows or not others.num_rows:
            return kind.empty_table()
        found = search(_matrix(some["vector"]), some["vec_id"].to_numpy(), some["least"].to_numpy(), _matrix(others["vector"]), others["vec_id"].to_numpy(), k)
        return pa.Table.from_arrays([pa.array(x.astype(np.int64)) for x in found], schema=kind)

    found = queries.groupBy("query_group", "block").cogroup(candidates.groupBy("met_by", "block")).applyInArrow(best, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def run_nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five vectors with the highest inner products for every fiftieth vector."""
    vectors = spark.read.parquet(f"{tables_dir}/embeddings.parquet").select("vec_id", whole_numbers(F.col("embedding")).alias("vector"))
    return top_k(vectors.where("vec_id % 50 = 0"), vectors)

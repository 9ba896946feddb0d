"""Nearest neighbours by inner product, through low-dimensional stable projections.

Vectors are projected onto a few random Gaussian directions and indexed by a
kd-tree over the projections. A query walks the tree's leaves from the
nearest projected box outwards and scores the real vectors in them. For a
Gaussian projection, the ratio of squared projected to squared true distance
follows a chi-square distribution, so once the next box is so far away that
a vector beating the current k-th best would have landed there only with
small probability, the walk stops.

Largest inner product becomes smallest distance by giving each vector one
more component that brings all of a block to the same length.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starcube.llm.common import table

DIRECTIONS = 8
LEAF = 128
QUERIES_AT_ONCE = 256


def chi_square_quantile(p: float, degrees: int) -> float:
    """The value below which a chi-square variable of even ``degrees`` lies with chance ``p``."""
    def below(x: float) -> float:
        return 1 - math.exp(-x / 2) * sum((x / 2) ** i / math.factorial(i) for i in range(degrees // 2))

    low, high = 0.0, 1e3
    for _ in range(80):
        middle = (low + high) / 2
        low, high = (middle, high) if below(middle) < p else (low, middle)
    return high


class ProjectedIndex:
    """A kd-tree over the projections of one block of vectors of equal dimension."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, k: int, confidence: float, seed: int = 0):
        self._limit = chi_square_quantile(confidence, DIRECTIONS)
        # Equal vectors are one point of the tree. Of their ids only the k + 1
        # smallest can be among a query's k nearest, its own id left out.
        order = np.lexsort((ids, *vectors.T))
        ids, vectors = ids[order], vectors[order]
        new = np.ones(len(ids), bool)
        new[1:] = (vectors[1:] != vectors[:-1]).any(axis=1)
        once = new.copy()
        once[1:] |= ids[1:] != ids[:-1]
        ids, vectors, new = ids[once], vectors[once], new[once]
        # Where an id has several vectors, so many more rows hold the k nearest ids.
        self._k = k * int(np.unique(ids, return_counts=True)[1].max())
        point, starts = np.cumsum(new) - 1, np.flatnonzero(new)
        few = np.arange(len(ids)) - starts[point] <= k
        self._point, self._ids, points = point[few], ids[few], vectors[starts]
        self._copies = np.bincount(self._point, minlength=len(points))
        self._first = np.cumsum(self._copies) - self._copies
        self._raw = points
        self._scale = np.abs(points).max()
        points = points / self._scale
        norms = np.einsum("ij,ij->i", points, points)
        self._length = math.sqrt(norms.max())
        lift = np.sqrt(np.maximum(norms.max() - norms, 0))[:, None]
        self._directions = np.random.default_rng(seed).standard_normal((points.shape[1] + 1, DIRECTIONS))
        projected = np.hstack([points, lift]) / self._length @ self._directions
        leaves = self._split(projected, np.arange(len(points)))
        self._rows = np.concatenate(leaves)
        self._unit = points[self._rows] / self._length
        self._sizes = np.array([len(leaf) for leaf in leaves])
        self._from = np.cumsum(self._sizes) - self._sizes
        self._low = np.stack([projected[leaf].min(axis=0) for leaf in leaves])
        self._high = np.stack([projected[leaf].max(axis=0) for leaf in leaves])

    def _split(self, projected: np.ndarray, rows: np.ndarray) -> list[np.ndarray]:
        if len(rows) <= LEAF:
            return [rows]
        own = projected[rows]
        axis = np.argmax(own.max(axis=0) - own.min(axis=0))
        half = len(rows) // 2
        rows = rows[np.argpartition(own[:, axis], half)]
        return self._split(projected, rows[:half]) + self._split(projected, rows[half:])

    def search(self, ids: np.ndarray, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """What holds the ``k`` nearest ids found of every query: query id, vector id and score."""
        keep = min(self._k + 1, len(self._raw))
        scaled = queries / np.abs(queries).max(axis=1, keepdims=True)
        unit = scaled / np.linalg.norm(scaled, axis=1, keepdims=True)
        place = unit @ self._directions[:-1]
        gap = np.maximum(np.maximum(self._low - place[:, None], place[:, None] - self._high), 0)
        bound = np.einsum("qld,qld->ql", gap, gap)
        order = np.argsort(bound, axis=1)
        best = np.full((len(queries), keep), -np.inf)
        found = np.zeros((len(queries), keep), np.int64)
        live, done, step = np.arange(len(queries)), 0, 1
        while len(live) and done < len(self._sizes):
            leaves = order[live, done:done + step]
            done, step = done + leaves.shape[1], step * 2
            scores = np.full((*leaves.shape, LEAF), -np.inf)
            flat = leaves.ravel()
            by_leaf = np.argsort(flat, kind="stable")
            for group in np.split(by_leaf, np.flatnonzero(np.diff(flat[by_leaf])) + 1):
                leaf, (row, slot) = flat[group[0]], np.divmod(group, leaves.shape[1])
                start, size = self._from[leaf], self._sizes[leaf]
                scores[row, slot, :size] = unit[live[row]] @ self._unit[start:start + size].T
            at = (self._from[leaves][:, :, None] + np.arange(LEAF)).reshape(len(live), -1)
            scores = np.hstack([best[live], scores.reshape(len(live), -1)])
            top = np.argpartition(-scores, keep - 1, axis=1)[:, :keep]
            best[live] = np.take_along_axis(scores, top, 1)
            found[live] = np.take_along_axis(np.hstack([found[live], at]), top, 1)
            if done < len(self._sizes):
                # Both ends have length one, so the squared distance is 2 - 2 * product.
                reach = self._limit * (2 - 2 * best[live].min(axis=1))
                live = live[bound[live, order[live, done]] <= reach]
        query, slot = np.nonzero(np.isfinite(best))
        points = self._rows[found[query, slot]]
        with np.errstate(over="ignore"):
            exact = (queries[query] * self._raw[points]).sum(axis=1)
        copies = self._copies[points]
        query, exact = np.repeat(query, copies), np.repeat(exact, copies)
        ends = np.cumsum(copies)
        near = self._ids[np.repeat(self._first[points] - ends + copies, copies) + np.arange(len(query))]
        other = near != ids[query]
        query, exact, near = query[other], exact[other], near[other]
        order = np.lexsort((near, -exact, query))
        query, exact, near = query[order], exact[order], near[order]
        rank = np.arange(len(query)) - np.searchsorted(query, query)
        return ids[query[rank < self._k]], near[rank < self._k], exact[rank < self._k]


def _usable(ids: pa.Array, vectors: pa.Array) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Ids and vectors by dimension, without those that can take no part."""
    rows: dict[int, list] = {}
    for i, v in zip(ids.to_pylist(), vectors):
        if i is not None and v.is_valid and len(v):
            own = v.values.cast(pa.float64()).to_numpy(zero_copy_only=False)
            if np.isfinite(own).all() and own.any():
                rows.setdefault(len(own), []).append((i, own))
    return {d: (np.array([i for i, _ in own], np.int64), np.stack([v for _, v in own])) for d, own in rows.items()}


def nearest_neighbours(queries: DataFrame, vectors: DataFrame, k: int = 20, id_col: str = "vec_id",
                       vector_col: str = "embedding", confidence: float = 0.99,
                       rows_per_block: int = 16384) -> DataFrame:
    """The ``k`` vectors with the largest inner product found for every query.

    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score`` (computed
    in double precision on the original vectors), ties to the smaller id. A
    query does not find its own id. Vectors are dealt at random into blocks
    of about ``rows_per_block``, each indexed whole in one task, and every
    query visits every block; a block then holds a bounded number of rows and
    queries stream through it. ``confidence`` is the chance that the stopping
    test does not end a walk before a true neighbour.

    Each neighbour is named once. Rows that repeat an id and its vector count
    as one, and where an id has several vectors, as a query or as a
    neighbour, its best score counts.

    Null ids and vectors that are null, empty, zero or have null or
    non-finite components take no part, and vectors of different dimension
    do not match. Ids are whole numbers.
    """
    blocks = max(1, math.ceil(vectors.count() / rows_per_block))
    columns = [F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector")]
    data = vectors.select(F.pmod(F.xxhash64(id_col), F.lit(blocks)).cast("int").alias("block"),
                          F.lit(0).alias("asks"), *columns)
    asked = queries.select(F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"),
                           F.lit(1).alias("asks"), *columns)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, held, index = None, [], None
        for whole in batches:
            marks = whole.column(0).to_numpy() * 2 + whole.column(1).to_numpy()
            edges = [0, *(np.flatnonzero(np.diff(marks)) + 1), len(marks)]
            for start, stop in zip(edges, edges[1:]):
                if start == stop:
                    continue
                part, asks = whole.slice(start, stop - start), marks[start] % 2
                if block != marks[start] // 2:
                    block, held, index = marks[start] // 2, [], None
                own = _usable(part.column(2), part.column(3))
                if not asks:
                    held.append(own)
                    continue
                if index is None:
                    index = {}
                    for d in set().union(*held):
                        ids, rows = zip(*(h[d] for h in held if d in h))
                        index[d] = ProjectedIndex(np.concatenate(ids), np.concatenate(rows), k, confidence)
                    held = []
                for d in own.keys() & index.keys():
                    for i in range(0, len(own[d][0]), QUERIES_AT_ONCE):
                        found = index[d].search(*(x[i:i + QUERIES_AT_ONCE] for x in own[d]))
                        yield pa.RecordBatch.from_arrays(list(map(pa.array, found)), ["query_id", "vec_id", "score"])

    found = (data.union(asked).repartition(blocks, "block").sortWithinPartitions("block", "asks")
             .mapInArrow(search, "query_id long, vec_id long, score double"))
    # Dealt by query, the rows serve both the scores and the ranks.
    found = found.repartition("query_id").groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def embedding_neighbours(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one, among all others."""
    vectors = table(spark, source_dir, "embeddings")
    return nearest_neighbours(vectors.where("vec_id % 20 = 0"), vectors)

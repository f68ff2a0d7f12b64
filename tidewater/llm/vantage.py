"""Nearest neighbours by cosine, with a vantage-point tree for every shard.

Vectors are dealt into shards of bounded size.  A task builds the tree of a shard
from its vectors and then streams all queries through it in blocks; the best of
every shard meet per query.  On vectors of length one, the straight-line distance
orders like the cosine and obeys the triangle inequality: a branch is skipped if it
cannot hold anything nearer than the worst neighbour so far, times ``factor``.  With
factor one the search is exact; smaller factors skip more and may miss neighbours.

Vectors that are null, zero, or hold a null or non-finite number take no part,
neither as queries nor as neighbours.  Ties go to the smaller id.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

LEAF = 128
#: Distances are compared with this much room for rounding.
ROOM = 1e-7


class Tree:
    """A vantage-point tree over the rows of ``vectors``, searched by blocks of queries."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, spare: int):
        # Of equal vectors only the smallest ids can be among the nearest.
        order = np.argsort(ids, kind="stable")
        ids, vectors = ids[order], np.ascontiguousarray(vectors[order])
        _, group = np.unique(vectors.view(f"V{vectors.shape[1] * 8}").ravel(), return_inverse=True)
        by_group = np.argsort(group, kind="stable")
        first = np.concatenate(([True], np.diff(group[by_group]) > 0))
        place = np.arange(len(ids)) - np.maximum.accumulate(np.where(first, np.arange(len(ids)), 0))
        keep = np.sort(by_group[place < spare])
        self.ids, self.vectors = ids[keep], vectors[keep]
        self.units = self.vectors / np.linalg.norm(self.vectors, axis=1, keepdims=True)
        self.random = np.random.default_rng(0)
        self.root = self._build(np.arange(len(self.ids)))

    def _build(self, rows: np.ndarray) -> tuple:
        if len(rows) <= LEAF:
            return (rows,)
        point = self.units[self.random.choice(rows)]
        distance = self._distances(point[None], rows)[0]
        middle = np.median(distance)
        near = distance <= middle
        if near.all():
            return (rows,) if distance.max() - distance.min() < ROOM else self._halves(rows, distance, distance < middle, point)
        return self._halves(rows, distance, near, point)

    def _halves(self, rows: np.ndarray, distance: np.ndarray, near: np.ndarray, point: np.ndarray) -> tuple:
        return point, distance[near].max(), distance[~near].min(), self._build(rows[near]), self._build(rows[~near])

    def _distances(self, points: np.ndarray, rows: np.ndarray) -> np.ndarray:
        return np.sqrt(np.maximum(2 - 2 * points @ self.units[rows].T, 0))

    def search(self, own: np.ndarray, queries: np.ndarray, count: int, factor: float) -> tuple[np.ndarray, ...]:
        """Query row, id and cosine of up to ``count`` neighbours of each query but itself."""
        self.own, self.factor = own, factor
        self.points = queries / np.linalg.norm(queries, axis=1, keepdims=True)
        # Some more are kept than asked for, so that rounding cannot decide a tie.
        self.best = np.full((len(own), 2 * count), np.inf)
        self.rows = np.full((len(own), 2 * count), -1)
        self.count = count
        self._visit(self.root, np.arange(len(own)))
        query, place = np.nonzero(self.rows >= 0)
        row = self.rows[query, place]
        a, b = queries[query], self.vectors[row]
        cosine = (a * b).sum(1) / (np.sqrt((a * a).sum(1)) * np.sqrt((b * b).sum(1)))
        order = np.lexsort((self.ids[row], -cosine, query))
        first = np.searchsorted(query[order], query[order])
        order = order[np.arange(len(order)) - first < count]
        return query[order], self.ids[row[order]], cosine[order]

    def _visit(self, node: tuple, queries: np.ndarray) -> None:
        if not len(queries):
            return
        if len(node) == 1:
            self._compare(node[0], queries)
            return
        point, inside, outside, near, far = node
        distance = np.sqrt(np.maximum(2 - 2 * self.points[queries] @ point, 0))
        first_near = distance <= (inside + outside) / 2
        for side in (True, False):
            chosen, d = queries[first_near == side], distance[first_near == side]
            self._visit(near if side else far, chosen)
            reach = self.best[chosen, self.count - 1] * self.factor + ROOM
            self._visit(far if side else near, chosen[(outside - d if side else d - inside) <= reach])

    def _compare(self, rows: np.ndarray, queries: np.ndarray) -> None:
        distance = self._distances(self.points[queries], rows)
        distance[self.ids[rows] == self.own[queries, None]] = np.inf
        both = np.concatenate((self.best[queries], distance), axis=1)
        each = np.concatenate((self.rows[queries], np.broadcast_to(rows, distance.shape)), axis=1)
        top = np.argsort(both, axis=1, kind="stable")[:, :self.best.shape[1]]
        self.best[queries] = np.take_along_axis(both, top, 1)
        self.rows[queries] = np.where(np.isfinite(self.best[queries]), np.take_along_axis(each, top, 1), -1)


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: finite numbers, not all zero."""
    number = vector.cast("array<double>")
    finite = F.forall(number, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(number, lambda x: x != 0), F.lit(False))


def nearest(vectors: DataFrame, queries: DataFrame, count: int = 5, factor: float = 1.0, shard_rows: int = 16_384,
            key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score`` of each query's nearest vectors, itself excluded.

    Both tables hold ``key`` (whole numbers) and ``vector`` (all of one length).
    """
    def clean(df: DataFrame) -> DataFrame:
        return df.filter(F.col(key).isNotNull() & usable(F.col(vector))).select(
            F.col(key).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("vector"))

    shards = max(1, -(-vectors.count() // shard_rows))
    dealt = clean(vectors).select(F.pmod(F.xxhash64("id"), F.lit(shards)).alias("shard"), F.lit(False).alias("asks"), "id", "vector")
    asked = clean(queries).select(F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shards - 1).cast("long"))).alias("shard"),
                                  F.lit(True).alias("asks"), "id", "vector")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, held, tree = None, [], None
        for batch in batches:
            shard_of, asks, ids = (batch.column(i).to_numpy(zero_copy_only=False) for i in range(3))
            if not len(ids):
                continue
            values = batch.column(3).flatten().to_numpy().reshape(len(ids), -1)
            cuts = np.flatnonzero((np.diff(shard_of) != 0) | (np.diff(asks.astype(int)) != 0)) + 1
            for part in np.split(np.arange(len(ids)), cuts):
                if shard_of[part[0]] != shard:
                    shard, held, tree = shard_of[part[0]], [], None
                if not asks[part[0]]:
                    held.append((ids[part], values[part]))
                    continue
                if tree is None and held:
                    tree, held = Tree(*map(np.concatenate, zip(*held)), spare=2 * count), []
                if tree is not None:
                    query, found, score = tree.search(ids[part], values[part], count, factor)
                    yield pa.RecordBatch.from_arrays([pa.array(ids[part][query]), pa.array(found), pa.array(score)],
                                                     ["query_id", "vec_id", "score"])

    found = (dealt.union(asked).repartition(shards, "shard").sortWithinPartitions("shard", "asks")
                  .mapInArrow(search, "query_id long, vec_id long, score double"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= count)
                 .select("query_id", "rank", "vec_id", "score"))

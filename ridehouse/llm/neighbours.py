"""Nearest neighbours by cosine, with a vantage-point tree in each shard.

Vectors are scaled to length one, where the distance between two of them is a
metric that falls as their cosine rises.  A tree node keeps one vector, the
vantage point, and splits the others at their median distance from it.  A
query whose k-th best distance so far is t needs the far side only if the border
is nearer than t; ``relax`` times t is what is asked for.  With ``relax`` one, no
neighbour is missed; smaller values skip more and miss some.

Queries form blocks, and each pair of a shard and a block is one group, so no
task holds more than one of each.  All queries of a block walk the tree
together.  Of equal vectors only those with the smallest ids can be among
the nearest, so a shard drops the others before it builds its tree.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SHARD, QUERIES, LEAF = 8192, 8192, 64
#: Room for rounding when distances are compared.
SLACK = 1e-6


def _usable(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Leave out vectors that are null, zero or hold something that is no finite number."""
    for batch in batches:
        vectors = batch.column("vector")
        bounds = np.concatenate(([0], np.cumsum(vectors.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))))
        flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)  # null becomes NaN
        bad = np.concatenate(([0], np.cumsum(~np.isfinite(flat))))
        some = np.concatenate(([0], np.cumsum(np.nan_to_num(flat) != 0)))
        bounds = bounds.astype(np.int64)
        good = (bad[bounds[1:]] == bad[bounds[:-1]]) & (some[bounds[1:]] > some[bounds[:-1]])
        yield batch.filter(pa.array(good))


def _matrix(table: pa.Table, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and vectors of the rows whose vectors have ``width`` components."""
    vectors = table.column("vector").combine_chunks()
    fits = vectors.value_lengths().to_numpy() == width
    flat = vectors.filter(pa.array(fits)).flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return table.column("id").to_numpy()[fits], flat.reshape(-1, width)


class VantageTree:
    """Vectors of one shard; ``ids`` break ties, the smaller first."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        self.norms = np.sqrt((vectors * vectors).sum(axis=1))
        self.unit = vectors / self.norms[:, None]
        self.root = self._node(np.arange(len(ids)))

    def _node(self, rows: np.ndarray):
        if len(rows) <= LEAF:
            return rows
        away = self._distances(self.unit[rows[:1]], rows)[0]
        order = np.argsort(away, kind="stable")
        half = len(rows) // 2
        return rows[0], away[order[half]], self._node(rows[order[:half]]), self._node(rows[order[half:]])

    def _distances(self, unit: np.ndarray, rows: np.ndarray) -> np.ndarray:
        return np.sqrt(np.maximum(0, 2 - 2 * (unit @ self.unit[rows].T)))

    def search(self, ids: np.ndarray, queries: np.ndarray, k: int, relax: float) -> tuple[np.ndarray, np.ndarray]:
        """Cosines and ids of the ``k`` nearest of each query, best first; a query is not its own neighbour."""
        self.query_ids, self.queries = ids, queries
        self.query_norms = np.sqrt((queries * queries).sum(axis=1))
        self.query_unit = queries / self.query_norms[:, None]
        self.scores = np.full((len(ids), k), -np.inf)
        self.found = np.full((len(ids), k), np.iinfo(np.int64).max)
        self._walk(self.root, np.arange(len(ids)), relax)
        return self.scores, self.found

    def _walk(self, node, active: np.ndarray, relax: float) -> None:
        if not len(active):
            return
        if isinstance(node, np.ndarray):
            for begin in range(0, len(active), 256):
                self._compare(node, active[begin : begin + 256])
            return
        vantage, border, inner, outer = node
        away = self._distances(self.query_unit[active], np.array([vantage]))[:, 0]
        inside = away < border
        self._walk(inner, active[inside], relax)
        self._walk(outer, active[~inside], relax)
        worst = np.maximum(self.scores[active, -1], -1)
        reach = relax * np.sqrt(np.maximum(0, 2 - 2 * worst)) + SLACK
        reach[np.isinf(self.scores[active, -1])] = np.inf  # not yet k neighbours
        near = np.abs(away - border) <= reach
        self._walk(outer, active[inside & near], relax)
        self._walk(inner, active[~inside & near], relax)

    def _compare(self, rows: np.ndarray, active: np.ndarray) -> None:
        # summed the same way for every pair, so equal vectors score exactly alike
        dots = (self.queries[active, None, :] * self.vectors[None, rows, :]).sum(axis=2)
        scores = dots / (self.query_norms[active, None] * self.norms[None, rows])
        ids = np.broadcast_to(self.ids[rows], scores.shape)
        scores = np.where(ids == self.query_ids[active, None], -np.inf, scores)
        scores = np.concatenate((self.scores[active], scores), axis=1)
        ids = np.concatenate((self.found[active], ids), axis=1)
        best = np.lexsort((ids, -scores), axis=1)[:, : self.scores.shape[1]]
        self.scores[active] = np.take_along_axis(scores, best, axis=1)
        self.found[active] = np.take_along_axis(ids, best, axis=1)


def _search(k: int, relax: float):
    def group(queries: pa.Table, rows: pa.Table) -> pa.Table:
        parts = []
        widths = queries.column("vector").combine_chunks().value_lengths().unique().to_pylist() if len(rows) else []
        for width in widths:
            ids, vectors = _matrix(rows, width)
            if not len(ids):
                continue
            order = np.argsort(ids)
            ids, vectors = ids[order], vectors[order]
            keys = np.ascontiguousarray(vectors).view([("", np.void, width * 8)])[:, 0]
            _, same = np.unique(keys, return_inverse=True)
            by_value = np.argsort(same, kind="stable")
            first = np.searchsorted(same[by_value], same[by_value])
            kept = np.sort(by_value[np.arange(len(ids)) - first <= k])  # one more, as a query skips itself
            wanted, sought = _matrix(queries, width)
            scores, found = VantageTree(ids[kept], vectors[kept]).search(wanted, sought, k, relax)
            real = np.isfinite(scores)
            parts.append((np.repeat(wanted, real.sum(axis=1)), found[real], scores[real]))
        columns = [np.concatenate(x) for x in zip(*parts)] if parts else [np.empty(0, t) for t in ("i8", "i8", "f8")]
        return pa.table(dict(zip(("query_id", "id", "score"), columns)))

    return group


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 5, relax: float = 1.0) -> DataFrame:
    """The ``k`` rows of ``vectors`` nearest to each of ``queries`` (both ``id``, ``vector``).

    Returns ``query_id``, ``rank`` from 1, ``id`` and ``score``, the cosine; ties go
    to the smaller id, and a query is not its own neighbour.  Vectors that are
    null, zero, not finite or without an id take no part, and vectors of
    different lengths are never compared.
    """
    vectors, queries = (
        x.select(F.col("id").cast("long"), F.col("vector").cast("array<double>"))
        .where("id is not null and vector is not null")
        .mapInArrow(_usable, "id long, vector array<double>")
        for x in (vectors, queries)
    )
    shards, blocks = (
        -(-max(1, x.count()) // size) for x, size in ((vectors, SHARD), (queries, QUERIES))
    )

    def dealt(rows: DataFrame, own: str, parts: int, other: str, others: int) -> DataFrame:
        return rows.withColumn(own, F.pmod(F.xxhash64("id"), F.lit(parts))).withColumn(
            other, F.explode(F.sequence(F.lit(0), F.lit(others - 1)))
        )

    found = (
        dealt(queries, "block", blocks, "shard", shards)
        .withColumn("shard", F.col("shard").cast("long"))
        .groupBy("shard", "block")
        .cogroup(
            dealt(vectors, "shard", shards, "block", blocks)
            .withColumn("block", F.col("block").cast("long"))
            .groupBy("shard", "block")
        )
        .applyInArrow(_search(k, relax), "query_id long, id long, score double")
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "id", "score"
    )

"""Approximate nearest neighbours by inner product from low-dimensional stable projections.

Vectors get one more component that makes all equally long, so the largest
inner product is the smallest distance. A few Gaussian projections keep
distances up to a chi-square factor. A kd-tree over the projections hands out
rows by projected distance; each is verified on its original vector, until the
chi-square test says that a row still unseen is unlikely to be nearer than the
last of the neighbours found.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripkit.llm.tables import embeddings
from tripkit.llm.vector_grid import search, usable, vectors_of

PROJECTIONS = 8  # even, for the closed form of the chi-square distribution


def chi_square(x: float, degrees: int = PROJECTIONS) -> float:
    """Distribution function for an even number of degrees of freedom."""
    return 1 - math.exp(-x / 2) * sum((x / 2) ** i / math.factorial(i) for i in range(degrees // 2))


def kd_leaves(points: np.ndarray, leaf: int) -> list[np.ndarray]:
    """Row numbers of the leaves of a kd-tree that halves the widest side of each cell."""
    leaves, open_ = [], [np.arange(len(points))]
    while open_:
        rows = open_.pop()
        if len(rows) <= leaf:
            leaves.append(rows)
            continue
        own = points[rows]
        side = int(np.argmax(own.max(axis=0) - own.min(axis=0)))
        order = np.argpartition(own[:, side], len(rows) // 2)
        open_ += [rows[order[: len(rows) // 2]], rows[order[len(rows) // 2 :]]]
    return leaves


class ProjectedIndex:
    """Distinct vectors in the leaves of a kd-tree over their projections."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, leaf: int = 512, seed: int = 5):
        distinct, group = np.unique(vectors, axis=0, return_inverse=True)
        order = np.argsort(group.ravel(), kind="stable")
        self.ids, self.ends = ids[order], np.cumsum(np.bincount(group.ravel()))
        squares = (distinct**2).sum(axis=1)
        self.square = float(squares.max())
        lifted = np.column_stack([distinct, np.sqrt(np.maximum(self.square - squares, 0))])
        self.stable = np.random.default_rng(seed).standard_normal((lifted.shape[1], PROJECTIONS))
        projected = lifted @ self.stable
        leaves = kd_leaves(projected, leaf)
        self.low = np.array([projected[rows].min(axis=0) for rows in leaves])
        self.high = np.array([projected[rows].max(axis=0) for rows in leaves])
        self.groups = np.concatenate(leaves)
        self.bounds = np.cumsum([0, *map(len, leaves)])
        self.vectors = distinct[self.groups]

    def nearest(self, query_id: int, query: np.ndarray, most: int, sure: float) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the neighbours found, best first, ties by smaller id."""
        at = query @ self.stable[:-1]
        outside = np.maximum(np.maximum(self.low - at, at - self.high), 0)
        away = (outside**2).sum(axis=1)
        length = float(query @ query)
        best_scores, best = np.empty(0), np.empty(0, np.int64)
        for leaf in np.argsort(away, kind="stable"):
            if len(best) > most:  # one more than asked for, as the query itself may be among them
                distance = length + self.square - 2 * best_scores.min()
                if away[leaf] > 0 and (distance <= 0 or chi_square(away[leaf] / distance) >= sure):
                    break
            begin, end = self.bounds[leaf], self.bounds[leaf + 1]
            scores = self.vectors[begin:end] @ query
            new = np.arange(begin, end)
            if len(best) > most:
                better = scores > best_scores.min()
                scores, new = scores[better], new[better]
                if not len(new):
                    continue
            best_scores, best = np.concatenate([best_scores, scores]), np.concatenate([best, new])
            if len(best) > most + 1:
                top = np.argpartition(-best_scores, most)[: most + 1]
                best_scores, best = best_scores[top], best[top]
        # Equal vectors get equal scores here; of each, the smallest ids suffice.
        exact = (self.vectors[best] * query).sum(axis=1)
        ids, scores = [], []
        for score, group in zip(exact, self.groups[best], strict=True):
            own = self.ids[self.ends[group - 1] if group else 0 : self.ends[group]][: most + 1]
            ids.append(own)
            scores.append(np.full(len(own), score))
        ids, scores = np.concatenate(ids), np.concatenate(scores)
        ids, scores = ids[ids != query_id], scores[ids != query_id]
        order = np.lexsort((ids, -scores))[:most]
        return ids[order], scores[order]


def nearest(rows: DataFrame, queries: DataFrame, most: int, sure: float = 0.95) -> DataFrame:
    """About the ``most`` rows with the largest inner product for each query.

    ``sure`` is the probability with which a nearer row would have been met
    before the search stops. Both tables hold ``vec_id`` and ``embedding``; a
    query never finds rows of its own id, and an id that repeats counts once.
    Vectors that are NULL, empty, zero or hold NULL or non-finite components take
    no part, nor do rows without an id. Other columns are ignored.
    """

    def within(a: pa.Table, b: pa.Table) -> pa.Table:
        index = ProjectedIndex(*vectors_of(a))
        query_ids, vectors = vectors_of(b)
        found = [index.nearest(query, vector, most, sure) for query, vector in zip(query_ids, vectors, strict=True)]
        of = np.repeat(query_ids, [len(ids) for ids, _ in found])
        return pa.table({"query_id": of, "vec_id": np.concatenate([x for x, _ in found]), "score": np.concatenate([x for _, x in found])})

    good = F.col("vec_id").isNotNull() & usable(F.col("embedding")) & F.exists("embedding", lambda x: x != 0)
    return search(rows.where(good), queries.where(good), within, "double", most, chunk=512)


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every 20th embedding, its 20 nearest others."""
    rows = embeddings(spark, tables_dir)
    return nearest(rows, rows.where("vec_id % 20 = 0"), 20)

"""Exact top-k search by integer inner product over a bit-sliced index.

The index holds, for each vector component and each bit of its quantised value,
a bitmap over the rows. A query's weighted sum of components is added up for all
rows at once with full adders on bitmaps, which gives the bitmaps of the sum.
Walking them from the most significant one down narrows the rows to the best;
rows tied at the boundary are resolved by id, and exact scores follow.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripkit.llm.tables import embeddings
from tripkit.llm.vector_grid import search, usable, vectors_of


def quantised(vectors: np.ndarray, scale: int) -> np.ndarray:
    return np.floor(scale * vectors).astype(np.int64)


def _bitmap(flags: np.ndarray) -> np.ndarray:
    """Bitmaps over the first axis, in 64-bit words."""
    packed = np.packbits(flags, axis=0, bitorder="little")
    padded = np.zeros((-(-len(packed) // 8) * 8, *packed.shape[1:]), np.uint8)
    padded[: len(packed)] = packed
    return np.ascontiguousarray(padded.T).view(np.uint64)


def _rows(bitmap: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.unpackbits(bitmap.view(np.uint8), bitorder="little"))


class BitSlicedIndex:
    """Bitmaps of the bits of every component, counted from the component's minimum."""

    def __init__(self, values: np.ndarray):
        shifted = values - values.min(axis=0)
        self.bits = max(1, int(shifted.max()).bit_length())
        up = [_bitmap((shifted >> bit & 1).astype(np.uint8)) for bit in range(self.bits)]
        # A negative weight adds the complement instead: it differs by a constant for all rows.
        self.slices = {1: up, -1: [~s for s in up]}
        self.all = _bitmap(np.ones((len(values), 1), np.uint8))[0]

    def weighted_sum(self, weights: list[int]) -> list[np.ndarray]:
        """Bitmaps of the bits of each row's weighted sum, up to a constant, lowest first."""
        columns: list[list[np.ndarray]] = []
        for component, weight in enumerate(weights):
            slices = self.slices[1 if weight > 0 else -1]
            size = abs(weight)
            while len(columns) < size.bit_length() + self.bits:
                columns.append([])
            for shift in range(size.bit_length()):
                if size >> shift & 1:
                    for bit in range(self.bits):
                        columns[shift + bit].append(slices[bit][component])
        total = []
        for column in columns:  # grows while carries come
            carries: list[np.ndarray] = []
            while len(column) > 2:
                a, b, c = column.pop(), column.pop(), column.pop()
                half = a ^ b
                column.append(half ^ c)
                carries.append((a & b) | (half & c))
            if len(column) == 2:
                a, b = column
                column = [a ^ b]
                carries.append(a & b)
            total.append(column[0] if column else np.zeros_like(self.all))
            if carries:
                if len(total) == len(columns):
                    columns.append([])
                columns[len(total)].extend(carries)
        return total

    def top(self, weights: list[int], most: int, without: int | None) -> np.ndarray:
        """Row numbers of the ``most`` greatest sums, lower numbers first among equals."""
        sure, open_ = np.zeros_like(self.all), self.all.copy()
        if without is not None:
            open_[without // 64] &= ~np.uint64(1 << without % 64)
        n_sure = 0
        for bits in reversed(self.weighted_sum(weights)):
            ones = open_ & bits
            count = int(np.bitwise_count(ones).sum())
            if n_sure + count > most:
                open_ = ones
            else:
                sure |= ones
                n_sure += count
                open_ = open_ & ~bits
                if n_sure == most:
                    break
        return np.concatenate([_rows(sure), _rows(open_)[: most - n_sure]])


def top_by_inner_product(rows: DataFrame, queries: DataFrame, most: int, scale: int = 256) -> DataFrame:
    """The ``most`` rows with the greatest integer inner product for each query.

    Components become ``floor(scale * x)``. Both tables hold ``vec_id`` and
    ``embedding``; a query never finds rows of its own id, and an id that repeats
    counts once. Vectors that are NULL, empty or hold NULL or non-finite
    components take no part, nor do rows without an id. Other columns are ignored.
    """

    def within(a: pa.Table, b: pa.Table) -> pa.Table:
        (ids, vectors), (query_ids, query_vectors) = vectors_of(a), vectors_of(b)
        values, weights = quantised(vectors, scale), quantised(query_vectors, scale)
        index = BitSlicedIndex(values)
        found, of, scores = [], [], []
        for query, weight in zip(query_ids, weights, strict=True):
            own = int(np.searchsorted(ids, query))
            best = index.top(weight.tolist(), most, own if own < len(ids) and ids[own] == query else None)
            found.append(ids[best])
            of.append(np.full(len(best), query))
            scores.append(values[best] @ weight)
        return pa.table({"query_id": np.concatenate(of), "vec_id": np.concatenate(found), "score": np.concatenate(scores)})

    good = F.col("vec_id").isNotNull() & usable(F.col("embedding"))
    return search(rows.where(good), queries.where(good), within, "long", most)


def top_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every 50th embedding, the five others with the highest quantised inner product."""
    rows = embeddings(spark, tables_dir)
    return top_by_inner_product(rows, rows.where("vec_id % 50 = 0"), 5)

"""Deal vectors and query vectors into cells, so that each query meets every row in some cell."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CELL = ["size", "block", "chunk"]


def usable(vector: Column) -> Column:
    """Whether a vector is there and holds finite numbers only."""
    infinite = float("inf")
    return F.coalesce(F.size(vector) > 0, F.lit(False)) & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < infinite))


def vectors_of(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Ids in ascending order, each once, and their vectors in double precision."""
    ids, first = np.unique(table.column("vec_id").to_numpy(), return_index=True)
    flat = table.column("embedding").combine_chunks().flatten().to_numpy()
    return ids, flat.reshape(table.num_rows, -1)[first].astype(np.float64)


def search(
    rows: DataFrame,
    queries: DataFrame,
    within: Callable[[pa.Table, pa.Table], pa.Table],
    score: str,
    most: int,
    block: int = 65_536,
    chunk: int = 128,
) -> DataFrame:
    """The ``most`` best rows of each query: ``query_id``, ``rank``, ``vec_id``, ``score``.

    ``within`` gets about ``block`` rows and ``chunk`` queries with vectors of one
    length and returns each query's best of them; the best of all blocks are
    ranked, highest score first, ties by smaller ``vec_id``. Only vectors of the
    same length are compared. Both tables hold ``vec_id`` and ``embedding``.
    """
    blocks = max(1, -(-rows.count() // block))
    chunks = max(1, -(-queries.count() // chunk))
    size = F.size("embedding").alias("size")

    def dealt(column: str, parts: int) -> Column:
        return F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int").alias(column)

    def everywhere(column: str, parts: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias(column)

    left = rows.select("vec_id", "embedding", size, dealt("block", blocks), everywhere("chunk", chunks))
    right = queries.select("vec_id", "embedding", size, dealt("chunk", chunks), everywhere("block", blocks))
    empty = pa.table({"query_id": pa.array([], pa.int64()), "vec_id": pa.array([], pa.int64()), "score": pa.array([], pa.int64() if score == "long" else pa.float64())})

    def both(a: pa.Table, b: pa.Table) -> pa.Table:
        return within(a, b) if a.num_rows and b.num_rows else empty

    found = left.groupBy(*CELL).cogroup(right.groupBy(*CELL)).applyInArrow(both, f"query_id long, vec_id long, score {score}")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= most).select("query_id", "rank", "vec_id", "score")

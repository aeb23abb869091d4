"""Mine hard negatives: rows of other labels whose score lies in a window below that of a positive.

Rows are ordered along a Hilbert curve and stored as blocks in Parquet, each with the
least and greatest value of every dimension (its zone map). From a zone map interval
arithmetic bounds the inner products of a whole block, so an anchor reads only the
blocks that can hold one of its results.

Each anchor first reads the rows of its own tile, a stretch of blocks around it on
the curve. The results found there bar most other blocks where vectors form
clusters; where they don't, all blocks are read and results are exact as well.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripkit.llm.tables import embeddings, keep
from tripkit.llm.vector_grid import usable

#: Rows in a block, and in a tile: as many as one task holds at a time, about.
BLOCK_ROWS, TILE_ROWS = 1024, 1 << 16
ZONES_A_PAGE = 1 << 13
ANY = 1 << 62
BLOCK = "file int, before long, block long, size int, ids array<long>, labels array<long>, vectors binary, low array<long>, high array<long>"
FOUND = "anchor_id long, positive_id long, vec_id long, score long, rank int"


def hilbert_keys(cells: np.ndarray, bits: int) -> list[bytes]:
    """Places on a Hilbert curve of points with ``bits`` bits in each dimension, as bytes that sort along the curve."""
    x = cells.astype(np.uint32).T.copy()
    bit = np.uint32(1 << (bits - 1))
    while bit > 1:  # undo the turns and reflections of each level
        below = bit - np.uint32(1)
        for row in x:
            high = (row & bit) != 0
            swap = np.where(high, np.uint32(0), (x[0] ^ row) & below)
            x[0] ^= np.where(high, below, swap)
            row ^= swap
        bit >>= np.uint32(1)
    for k in range(1, len(x)):
        x[k] ^= x[k - 1]
    flip = np.zeros_like(x[0])
    for level in range(bits - 1, 0, -1):
        flip ^= np.where(x[-1] >> np.uint32(level) & np.uint32(1), np.uint32((1 << level) - 1), np.uint32(0))
    x ^= flip
    levels = np.stack([x >> np.uint32(level) & np.uint32(1) for level in reversed(range(bits))])
    return [key.tobytes() for key in np.packbits(levels.reshape(-1, x.shape[1]).T.astype(np.uint8), axis=1)]


def write_blocks(rows: DataFrame, bits: int = 4) -> DataFrame:
    """Store ``rows`` (``vec_id``, ``label``, ``size`` and ``values``) as blocks along a Hilbert curve.

    Only vectors of the same size share a block. ``tile`` numbers stretches of blocks.
    """
    ends = rows.agg(F.min(F.array_min("values")), F.max(F.array_max("values"))).first()
    least, span = ends[0] or 0, (ends[1] or 0) - (ends[0] or 0) + 1

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch.column("size").to_numpy()
            keys = np.empty(len(sizes), object)
            for size in np.unique(sizes):
                own = np.flatnonzero(sizes == size)
                values = batch.column("values").take(pa.array(own)).flatten().to_numpy().reshape(-1, size)
                keys[own] = hilbert_keys(((values - least) / span * (1 << bits)).astype(np.int64), bits)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(keys, pa.binary())], [*batch.schema.names, "key"])

    def store(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file, before = TaskContext.get().partitionId(), 0
        names = [column.split()[0] for column in BLOCK.split(", ")]
        for batch in batches:
            sizes = batch.column("size").to_numpy()
            cuts = np.unique(np.concatenate([np.arange(0, len(sizes), BLOCK_ROWS), np.flatnonzero(np.diff(sizes)) + 1, [len(sizes)]]))
            for begin, end in zip(cuts.tolist(), cuts[1:].tolist(), strict=False):
                block = batch.slice(begin, end - begin)
                vectors = block.column("values").flatten().to_numpy().reshape(end - begin, -1)
                values = [file, before, file << 40 | before, vectors.shape[1], block.column("vec_id").to_pylist(), block.column("label").to_pylist(), vectors.astype("<i8").tobytes(), vectors.min(axis=0), vectors.max(axis=0)]
                yield pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(values, kinds, strict=True)], names)
                before += end - begin

    longs = pa.list_(pa.int64())
    kinds = [pa.int32(), pa.int64(), pa.int64(), pa.int32(), longs, longs, pa.binary(), longs, longs]
    placed = keep(rows.mapInArrow(place, "vec_id long, label long, size int, values array<long>, key binary"))
    in_order = placed.repartitionByRange("size", "key").sortWithinPartitions("size", "key", "vec_id").drop("key")
    blocks = keep(in_order.mapInArrow(store, BLOCK))
    earlier = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)  # one row for each file
    files = blocks.groupBy("file").agg(F.sum(F.size("ids")).alias("rows")).select("file", F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("start"))
    return blocks.join(F.broadcast(files), "file").withColumn("tile", F.expr(f"(start + before) div {TILE_ROWS}")).drop("file", "before", "start")


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of integer vectors; by way of doubles where these are exact."""
    if not len(a) or float(np.abs(a).max()) * float(np.abs(b).max()) * a.shape[1] >= 1 << 53:
        return a @ b.T
    return (a.astype(np.float64) @ b.T.astype(np.float64)).astype(np.int64)


def vectors_of(searches: pa.Table) -> np.ndarray:
    return searches["values"].combine_chunks().flatten().to_numpy().reshape(searches.num_rows, -1)


def _first(search: np.ndarray, score: np.ndarray, ids: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Which results are among the ``most`` best of their search, in order, and their ranks from 1."""
    order = np.lexsort((ids, -score, search))
    begins = np.searchsorted(search[order], search[order])
    rank = np.arange(1, len(order) + 1) - begins
    return order[rank <= most], rank[rank <= most]


def _read(blocks: DataFrame, searches: DataFrame, most: int, same_label: bool) -> DataFrame:
    """The best rows of each cell (``size``, ``chunk`` of searches, ``tile`` of rows) for each of its searches."""

    def read(found: pa.Table, asked: pa.Table) -> pa.Table:
        names = [column.split()[0] for column in FOUND.split(", ")]
        anchors, labels, least, top = (asked[c].to_numpy().copy() for c in ("anchor_id", "label", "least", "most")) if asked.num_rows else [np.empty(0, np.int64)] * 4
        distinct, of = np.unique(anchors, return_inverse=True)
        vectors = vectors_of(asked)[np.unique(anchors, return_index=True)[1]] if len(distinct) else None
        search, score, ids, rank = (np.empty(0, np.int64) for _ in range(4))
        for row in found.select(["ids", "labels", "vectors"]).to_pylist() if len(distinct) else []:
            own_ids, own_labels = np.array(row["ids"]), np.array(row["labels"])
            scores = products(vectors, np.frombuffer(row["vectors"], "<i8").reshape(len(own_ids), -1))[of]
            fits = (scores >= least[:, None]) & (scores <= top[:, None]) & ((labels[:, None] == own_labels) == same_label) & (anchors[:, None] != own_ids)
            i, j = np.nonzero(fits)
            search, score, ids = np.append(search, i), np.append(score, scores[i, j]), np.append(ids, own_ids[j])
            kept, rank = _first(search, score, ids, most)
            search, score, ids = search[kept], score[kept], ids[kept]
            full = rank == most
            least[search[full]] = score[full]
        positives = asked["positive_id"].to_numpy() if len(distinct) else anchors
        return pa.table([anchors[search], positives[search], ids, score, rank.astype(np.int32)], names)

    cell = ["size", "chunk", "tile"]
    return blocks.groupBy(*cell).cogroup(searches.groupBy(*cell)).applyInArrow(read, FOUND)


def _needed(blocks: DataFrame, searches: DataFrame) -> DataFrame:
    """The blocks (``chunk``, ``block``, ``tile``) that can hold results of a chunk's searches outside its own tile."""

    def bound(zones: pa.Table, asked: pa.Table) -> pa.Table:
        needed = np.zeros(zones.num_rows, bool)
        if zones.num_rows and asked.num_rows:
            low, high = (zones[c].combine_chunks().flatten().to_numpy().reshape(zones.num_rows, -1) for c in ("low", "high"))
            least, most = (asked[c].to_numpy()[:, None] for c in ("least", "most"))
            for at in range(0, asked.num_rows, 1024):
                some = slice(at, at + 1024)
                up, down = np.maximum(vectors_of(asked)[some], 0), np.minimum(vectors_of(asked)[some], 0)
                highest, lowest = products(up, high) + products(down, low), products(up, low) + products(down, high)
                needed |= ((highest >= least[some]) & (lowest <= most[some])).any(axis=0)
            needed &= zones["tile"].to_numpy() != zones["chunk"].to_numpy()
        return zones.select(["chunk", "block", "tile"]).filter(pa.array(needed))

    zones = blocks.select("tile", "block", "size", "low", "high")
    held = zones.agg(F.count("*"), F.max("tile")).first()
    pages = -(-held[0] // ZONES_A_PAGE) or 1
    chunks = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(held[1] or 0).cast("long"))).alias("chunk")
    left = zones.select("*", F.pmod(F.xxhash64("block"), F.lit(pages)).cast("int").alias("page"), chunks)
    right = searches.select("*", F.explode(F.sequence(F.lit(0), F.lit(pages - 1))).alias("page"))
    cell = ["size", "chunk", "page"]
    return left.groupBy(*cell).cogroup(right.groupBy(*cell)).applyInArrow(bound, "chunk long, block long, tile long")


def best_in_windows(blocks: DataFrame, searches: DataFrame, most: int, same_label: bool) -> DataFrame:
    """For each search the ``most`` rows with the highest scores in its window, ties by smaller id.

    A search has an ``anchor_id`` and ``positive_id``, the anchor's ``label``, ``size``,
    ``values`` and ``chunk`` (its own tile), and its window from ``least`` to ``most``.
    """
    near = keep(_read(blocks.withColumn("chunk", F.col("tile")), searches.withColumn("tile", F.col("chunk")), most, same_label))
    full = near.where(F.col("rank") == most).select("anchor_id", "positive_id", F.col("score").alias("floor"))
    open_ = keep(searches.join(full, ["anchor_id", "positive_id"], "left").withColumn("least", F.greatest("least", "floor")).drop("floor"))
    needed = keep(_needed(blocks, open_))
    far = _read(blocks.join(needed.select("chunk", "block"), "block"), open_.join(needed.select("chunk", "tile").distinct(), "chunk"), most, same_label)
    best = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "vec_id")
    return near.union(far).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= most)


def hard_negatives(rows: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 10, least: int = 30, most: int = 90, scale: int = 256) -> DataFrame:
    """For each anchor and each of its positives, the best rows of other labels that score clearly less.

    Components become ``floor(scale * x)``; a score is the integer inner product with the
    anchor. An anchor's positives are the ``positives`` best other rows of its label; its
    negatives for one are the ``negatives`` best rows of other labels that score from
    ``least`` to ``most`` per cent of it. Ties go to the smaller ``vec_id``, ranks start at 1.

    ``rows`` holds ``vec_id``, ``embedding`` and an integer ``label``, ``anchors`` the
    ``vec_id`` of some of them. Rows without id, label or vector, or with NULL or
    non-finite components, take no part. An id that repeats counts once, with its least
    label and vector. Vectors are compared with those of their size only. Other columns
    are ignored.
    """
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("long"))
    good = rows.where(usable(F.col("embedding")) & F.col("label").isNotNull() & F.col("vec_id").isNotNull())
    once = good.select("vec_id", F.struct(F.col("label").cast("long").alias("label"), whole.alias("values")).alias("of")).groupBy("vec_id").agg(F.min("of").alias("of"))
    blocks = keep(write_blocks(once.select("vec_id", "of.label", F.size("of.values").alias("size"), "of.values")))

    asked = anchors.select(F.col("vec_id").alias("anchor_id")).distinct()
    tiles = blocks.select(F.col("tile").alias("chunk"), F.explode("ids").alias("anchor_id")).join(asked, "anchor_id")
    vectors = once.select(F.col("vec_id").alias("anchor_id"), "of.label", F.size("of.values").alias("size"), "of.values")
    searches = keep(tiles.join(vectors, "anchor_id"))

    window = [F.lit(0).cast("long").alias("positive_id"), F.lit(-ANY).alias("least"), F.lit(ANY).alias("most")]
    near = keep(best_in_windows(blocks, searches.select("*", *window), positives, True))
    pairs = near.select("anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"))
    # A remainder of integer division is never below 0 here, so these are exact ends for scores of either sign.
    score = F.col("positive_score")
    ends = [((least * score + F.pmod(-least * score, F.lit(100))) / 100).cast("long").alias("least"), ((most * score - F.pmod(most * score, F.lit(100))) / 100).cast("long").alias("most")]
    windows = pairs.join(searches, "anchor_id").select("*", *ends)
    far = best_in_windows(blocks, windows, negatives, False)
    return far.join(pairs, ["anchor_id", "positive_id"]).select("anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))


def embedding_negatives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hard negatives of every 100th embedding; every seventh label is moved on by one, as a wrongly labelled row is."""
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    rows = embeddings(spark, tables_dir).withColumn("label", moved)
    return hard_negatives(rows, rows.where("vec_id % 100 = 0"))

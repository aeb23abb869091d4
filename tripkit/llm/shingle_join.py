"""Join near-duplicate documents: word n-gram sets whose Jaccard similarity reaches a limit.

Equal sets are one node. Nodes that can be similar meet in size-banded tiles: a
tile covers one band of set sizes and one part of the hashed n-grams, and only
sets that agree in that whole part meet there. A hashed bitmap signature bounds
the overlap of a pair from above by counting bits; pairs that pass are decided by
intersecting the sorted n-gram arrays.

Within a tile everything is first compared with its most central set. Only where
that leaves sets unconnected, all pairs of different components are compared in
blocks. So a large group of copies costs about one comparison for each copy, and
no link between sets that meet is missed. Similar sets can fail to meet: those
right at the limit about once in a million.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripkit.llm.hashing import mix, running_hash, span_hash
from tripkit.llm.tables import documents, keep, slices, small_side
from tripkit.operators.graph import component_labels

#: With so many parts, a pair at the limit disagrees in all of them about once in a million.
PARTS = 26
FULL = float(1 << 64)
_PLACES = mix(np.arange(1, 65, dtype=np.uint64)) | np.uint64(1)


def word_hashes(text: str) -> np.ndarray:
    """Hashes of the words, A-Z in lower case; words end at ASCII white space."""
    data = np.frombuffer(text.encode().lower(), np.uint8)
    inside = np.zeros(len(data) + 2, np.int8)
    inside[1:-1] = (data != 32) & ((data < 9) | (data > 13))
    edges = np.flatnonzero(np.diff(inside))
    return span_hash(running_hash(data), edges[::2], edges[1::2])


def shingles(text: str, n: int) -> np.ndarray:
    """Sorted hashes of the distinct n-grams; a shorter text is one n-gram, no words give none."""
    words = word_hashes(text)
    width = min(n, len(words))
    if not width:
        return np.empty(0, np.uint64)
    total = np.full(len(words) - width + 1, width, np.uint64)
    for place in range(width):
        total += words[place : len(words) - width + place + 1] * _PLACES[place]
    return np.unique(mix(total))


@lru_cache(maxsize=256)
def _band(band: int, percent: int) -> tuple[int, int, np.ndarray]:
    """Rounds, the share of hashes that takes part (as a limit), and the bounds of the parts."""
    largest = 2 << band
    part = 0.8 / (1 - percent / 100)  # n-grams for which agreement has probability 0.45 at the limit
    parts = min(PARTS, math.ceil(largest / part) + 1)
    limit = FULL * min(1.0, parts * part / largest)
    bounds = np.array([min(int(limit * k / parts), (1 << 64) - 1) for k in range(parts + 1)], np.uint64)
    return math.ceil(PARTS / parts), parts, bounds


def tile_keys(grams: np.ndarray, percent: int) -> np.ndarray:
    """Keys of the tiles of a set: one for each band it can find partners in, and each part that isn't empty."""
    n = len(grams)
    if 100 * n < percent * (n + 1):  # only an equal set is similar enough
        return np.empty(0, np.uint64)
    own = n.bit_length() - 1
    keys = []
    for band in [own] + [own + 1] * (100 * n >= percent * (2 << own)):
        rounds, parts, bounds = _band(band, percent)
        for turn in range(rounds):
            hashes = grams if not turn else np.sort(mix(grams + np.uint64(turn)))
            at = np.searchsorted(hashes, bounds)
            sums = np.concatenate([[np.uint64(0)], np.cumsum(mix(hashes[: at[-1]] + np.uint64(1)))])
            names = np.arange(parts, dtype=np.uint64) + np.uint64(parts * turn + 4096 * band)
            keys.append(mix(sums[at[1:]] - sums[at[:-1]] + mix(names))[at[1:] > at[:-1]])
    return np.concatenate(keys)


def signature(grams: np.ndarray) -> bytes:
    """Bitmap with at least eight times as many bits as the set has members."""
    bits = max(64, 8 << (len(grams) - 1).bit_length())
    flags = np.zeros(bits, np.uint8)
    flags[(grams % np.uint64(bits)).astype(np.int64)] = 1
    return np.packbits(flags, bitorder="little").tobytes()


def folded(signatures: list[bytes]) -> np.ndarray:
    """Signatures as rows of 64-bit words, the longer ones folded to the shortest."""
    width = min(map(len, signatures)) // 8
    return np.array([np.bitwise_or.reduce(np.frombuffer(s, np.uint64).reshape(-1, width), axis=0) for s in signatures])


def can_be_similar(a: np.ndarray, b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray, percent: int) -> np.ndarray:
    """Whether bit counts leave room for the similarity; the arrays broadcast against each other.

    A bit that only one signature has stands for a member that the other set lacks.
    """
    most = np.minimum(size_a - np.bitwise_count(a & ~b).sum(axis=-1, dtype=np.int64), size_b - np.bitwise_count(b & ~a).sum(axis=-1, dtype=np.int64))
    return 100 * most >= percent * (size_a + size_b - most)


def _sign(docs: DataFrame, n: int, percent: int) -> DataFrame:
    """Per row: ``doc_id``, ``n_shingles``, ``digest`` of the set and its tile ``keys``."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            sets = [shingles(text or "", n) for text in batch.column("text").to_pylist()]
            digests = [blake2b(s.tobytes(), digest_size=16).digest() for s in sets]
            keys = [tile_keys(s, percent).view(np.int64) for s in sets]
            columns = [batch.column("doc_id"), pa.array(map(len, sets), pa.int64()), pa.array(digests), pa.array(keys, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_shingles", "digest", "keys"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(sign, f"doc_id {kind}, n_shingles long, digest binary, keys array<long>")


def _members(docs: DataFrame, sets: DataFrame, wanted: DataFrame, n: int) -> DataFrame:
    """``node``, ``size``, ``signature`` and sorted ``grams`` of the wanted nodes, from their texts."""

    def spell_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            found = [shingles(text or "", n) for text in batch.column("text").to_pylist()]
            columns = [batch.column("node"), pa.array(map(len, found), pa.int64()), pa.array(map(signature, found), pa.binary()), pa.array([s.view(np.int64) for s in found], pa.list_(pa.int64())), pa.array([blake2b(s.tobytes(), digest_size=16).digest() for s in found], pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["node", "size", "signature", "grams", "digest"])

    first = keep(sets.join(wanted, "node", "left_semi").select("node", F.col("first_doc").alias("doc_id")))
    texts = docs.select("doc_id", "text").join(small_side(first, 1_000_000), "doc_id").select("node", "text")
    spelt = texts.mapInArrow(spell_out, "node long, size long, signature binary, grams array<long>, digest binary")
    # An id that repeats with another text brings a set that is not the node's.
    return keep(spelt).join(sets.select("node", "digest"), ["node", "digest"], "left_semi").drop("digest")


def _similar(pairs: DataFrame, members: DataFrame, percent: int) -> DataFrame:
    """The pairs of nodes (``a``, ``b``) that are similar enough."""

    def bound(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b, size_a, size_b = (batch.column(c).to_numpy() for c in ("a", "b", "size_a", "size_b"))
            rows = zip(batch.column("signature_a").to_pylist(), batch.column("signature_b").to_pylist(), size_a, size_b, strict=True)
            passed = np.array([bool(can_be_similar(*folded([x, y]), m, k, percent)) for x, y, m, k in rows], bool)
            yield pa.RecordBatch.from_arrays([pa.array(a[passed]), pa.array(b[passed])], ["a", "b"])

    def intersect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked = []
            for x, y in zip(batch.column("grams_a"), batch.column("grams_b"), strict=True):
                x, y = x.values.to_numpy(), y.values.to_numpy()
                both = len(np.intersect1d(x, y, assume_unique=True))
                linked.append(100 * both >= percent * (len(x) + len(y) - both))
            yield batch.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))

    def with_sides(pairs: DataFrame, *columns: str) -> DataFrame:
        for side in ("a", "b"):
            pairs = pairs.join(members.select(F.col("node").alias(side), *(F.col(c).alias(f"{c}_{side}") for c in columns)), side)
        return pairs

    possible = keep(with_sides(pairs, "size", "signature").mapInArrow(bound, "a long, b long"))
    return keep(with_sides(possible, "grams").mapInArrow(intersect, "a long, b long"))


def _open_pairs(shared: DataFrame, labels: DataFrame, members: DataFrame, percent: int, block: int = 256) -> DataFrame:
    """Pairs of different components that meet in a tile and whose signatures leave room for a link."""
    tile = pa.list_(pa.struct([("node", pa.int64()), ("label", pa.int64()), ("size", pa.int64()), ("signature", pa.binary())]))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for left, right in zip(batch.column("left").cast(tile), batch.column("right").cast(tile), strict=True):
                x, y = left.values.flatten(), right.values.flatten()
                bitmaps = folded(x[3].to_pylist() + y[3].to_pylist())
                (a, label_a, size_a), (b, label_b, size_b) = ([column.to_numpy() for column in side[:3]] for side in (x, y))
                i, j = np.nonzero((label_a[:, None] != label_b) & (100 * np.minimum.outer(size_a, size_b) >= percent * np.maximum.outer(size_a, size_b)))
                for some in np.array_split(np.arange(len(i)), len(i) * bitmaps.shape[1] // 1_000_000 + 1):
                    p, q = i[some], j[some]
                    fits = can_be_similar(bitmaps[p], bitmaps[len(a) + q], size_a[p], size_b[q], percent)
                    p, q = a[p[fits]], b[q[fits]]
                    yield pa.RecordBatch.from_arrays([pa.array(np.minimum(p, q)), pa.array(np.maximum(p, q))], ["a", "b"])

    labelled = keep(shared.where("sets > 2").join(labels, "node", "left").withColumn("label", F.coalesce("label", "node")))
    mixed = keep(labelled.groupBy("key").agg(F.min("label").alias("low"), F.max("label").alias("high")).where("low != high").select("key"))
    blocks = (
        labelled.join(mixed, "key")
        .join(members.select("node", "size", "signature"), "node")
        .withColumn("block", F.pmod(F.xxhash64("node"), F.ceil(F.col("sets") / block)))
        .groupBy("key", "block")
        .agg(F.collect_list(F.struct("node", "label", "size", "signature")).alias("members"))
    )
    blocks = keep(blocks)
    others = blocks.select("key", F.col("block").alias("other"), F.col("members").alias("right"))
    tiles = blocks.withColumnRenamed("members", "left").join(others, "key").where("block <= other")
    return tiles.select("left", "right").mapInArrow(compare, "a long, b long").distinct()


def near_duplicates(docs: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``n_shingles`` and ``component_id``.

    Documents link when the Jaccard similarity of their sets of ``n``-word shingles
    is at least ``percent`` per cent. ``component_id`` is the smallest ``doc_id`` reachable by
    links. A text with fewer words is one shingle; a text without words, or NULL,
    has an empty set and links with nothing. Repeated rows give a row each. Rows
    with a NULL id link through equal sets only. Other columns are ignored.
    """
    signed = keep(_sign(docs, n, percent))
    sets = keep(
        signed.where("n_shingles > 0")
        .groupBy("digest")
        .agg(F.min("doc_id").alias("first_doc"), F.first("keys").alias("keys"))
        .withColumn("node", F.monotonically_increasing_id())
    )
    tiles = sets.where(F.col("first_doc").isNotNull()).select("node", F.explode("keys").alias("key"))
    crowded = keep(tiles.groupBy("key").agg(F.count("*").alias("sets")).where("sets > 1"))
    shared = keep(tiles.join(crowded, "key"))

    members = keep(_members(docs, sets, shared.select("node").distinct(), n))
    central = keep(shared.groupBy("node").agg(F.sum("sets").alias("weight")))
    centres = keep(shared.join(central, "node").groupBy("key").agg(F.max(F.struct("weight", "node")).alias("centre")).select("key", F.col("centre.node").alias("centre")))
    to_centre = shared.join(centres, "key").where("node != centre").select(F.least("node", "centre").alias("a"), F.greatest("node", "centre").alias("b")).distinct()
    links = _similar(to_centre, members, percent)
    labels = component_labels(links)
    more = _similar(_open_pairs(shared, labels, members, percent), members, percent)
    if not more.isEmpty():
        labels = component_labels(links.union(more))

    labelled = keep(sets.select("digest", "node", "first_doc").join(labels, "node", "left").withColumn("label", F.coalesce("label", "node")))
    smallest = keep(labelled.groupBy("label").agg(F.min("first_doc").alias("component_id")))
    components = keep(labelled.join(smallest, "label").select("digest", "component_id"))
    return signed.join(components, "digest", "left").select(
        "doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id")
    )


def document_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of near-duplicate documents by their sets of four-word shingles, at a similarity of 0.85."""
    return near_duplicates(documents(spark, tables_dir), n=4, percent=85)

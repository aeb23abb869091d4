"""Remove long byte strings that occur more than once in a corpus.

Every window of ``length`` bytes that also starts somewhere else is removed.
Equal windows share the same smallest q-gram, their anchor, at the same place, so
windows are sorted into the bucket of their anchor. Buckets are refined by
what follows at later offsets, and only what still shares a bucket goes on:

1. The windows of an anchor are divided by their distance to it. The text that
   all windows of a part have in common must occur again, else none of them does.
2. If the text that they cover together occurs again, all of them do.
3. Parts still in question are divided again, in the end into single windows.

Bucket identifiers are 64-bit hashes of the bytes, which tasks compute for any
offset from running sums, so no text is moved to refine a bucket.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripkit.llm.hashing import mix, running_hash, span_hash
from tripkit.llm.tables import documents, keep, slices, small_side

GRAM = 32
_PLACE = np.uint64((1 << 24) - 1)
_CHUNK = 1 << 22


def anchors(sums: np.ndarray, length: int) -> np.ndarray:
    """For each window of ``length`` bytes the place of its smallest q-gram, the first among equals."""
    windows, width = len(sums) - length, length - GRAM + 1
    found = []
    for begin in range(0, windows, _CHUNK):
        end = min(windows, begin + _CHUNK)
        places = np.arange(begin, end + width - 1)
        least = span_hash(sums, places, places + GRAM) & ~_PLACE | (places - begin).astype(np.uint64)
        reach = 1
        while 2 * reach <= width:
            least = np.minimum(least[:-reach], least[reach:])
            reach *= 2
        if reach < width:
            least = np.minimum(least[: reach - width], least[width - reach :])
        found.append((least & _PLACE).astype(np.int64) + begin)
    return np.concatenate(found)


def widths(length: int) -> tuple[int, int, int]:
    """Windows in a part, level by level; each level divides the parts of the one before evenly."""
    half = (length - GRAM + 2) // 2
    fine = math.isqrt(half)
    return fine * math.ceil(half / fine), fine, 1


def parts(sums: np.ndarray, starts: np.ndarray, anchor: np.ndarray, width: int, length: int) -> list[pa.Array]:
    """Divide windows, given by start and anchor, into runs at most ``width`` apart from their anchor.

    Gives each run's first and last window and anchor, the bucket of the text
    common to its part, and the bucket of the text the part covers (NULL where
    that exceeds the text).
    """
    part = (anchor - starts) // width
    new = np.flatnonzero(np.concatenate([[True], (np.diff(starts) != 1) | (np.diff(anchor) != 0) | (np.diff(part) != 0)]))
    first, last = starts[new], starts[np.append(new[1:], len(starts)) - 1]
    anchor = anchor[new]
    late = anchor - part[new] * width  # the part's last possible window, and its first:
    early = late - width + 1
    name = mix(part[new].astype(np.uint64))  # the same bytes seen from two anchors are no repeat
    common = span_hash(sums, late, early + length) ^ name
    inside = (early >= 0) & (late + length < len(sums))
    covered = span_hash(sums, np.where(inside, early, 0), np.where(inside, late + length, 0)) ^ name
    return [pa.array(first), pa.array(last), pa.array(anchor), pa.array(common.view(np.int64)), pa.array(covered.view(np.int64), mask=~inside)]


def _with_text_id(docs: DataFrame) -> DataFrame:
    return docs.select("doc_id", "text").withColumn("text_id", F.unhex(F.md5(F.col("text").cast("binary"))))


def repeated_windows(docs: DataFrame, length: int) -> tuple[DataFrame, DataFrame]:
    """Texts that occur in several rows (``text_id``), and the spans of repeated windows.

    The second table has one row per text with ``text_id`` and ``spans``, an array
    of (start, end).
    """
    texts = _with_text_id(docs).where(F.octet_length("text") >= length)
    copied = keep(texts.groupBy("text_id").agg(F.min("doc_id").alias("first_doc"), F.count("*").alias("rows")).where("rows > 1").select("text_id", "first_doc"))

    def divide(width: int):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in slices(batches, "text"):
                for row in range(batch.num_rows):
                    sums = running_hash(np.frombuffer(batch.column("text")[row].as_buffer(), np.uint8))
                    if "asked" in batch.schema.names:
                        first, last, anchor = (column.to_numpy() for column in batch.column("asked")[row].values.flatten())
                        size = last - first + 1
                        starts = np.repeat(first - np.cumsum(size) + size, size) + np.arange(size.sum())
                        anchor = np.repeat(anchor, size)
                    else:
                        anchor = anchors(sums, length)
                        starts = np.arange(len(anchor))
                    found = parts(sums, starts, anchor, width, length)
                    ids = pa.array([batch.column("text_id")[row].as_py()] * len(found[0]), pa.binary())
                    yield pa.RecordBatch.from_arrays([ids, *found], ["text_id", "first", "last", "anchor", "common", "covered"])

        return run

    def repeated(runs: DataFrame, bucket: str) -> DataFrame:
        twice = runs.where(F.col(bucket).isNotNull()).groupBy(bucket).agg(F.count("*").alias("runs")).where("runs > 1")
        return small_side(keep(twice.select(bucket, F.lit(True).alias("whole"))), 2_000_000)

    # Of equal texts one is enough to find what others share with them.
    first_copy = small_side(copied.withColumnRenamed("text_id", "copied_id"), 1_000_000)
    texts = texts.join(first_copy, F.col("text_id") == F.col("copied_id"), "left").where(F.col("copied_id").isNull() | F.col("doc_id").eqNullSafe(F.col("first_doc")))
    texts = texts.select("text_id", "text")
    asked, found = texts, []
    for width in widths(length):
        runs = keep(asked.mapInArrow(divide(width), "text_id binary, first long, last long, anchor long, common long, covered long"))
        shared = keep(runs.join(repeated(runs, "common").drop("whole"), "common"))
        decided = keep(shared.join(repeated(shared, "covered"), "covered", "left").withColumn("whole", F.coalesce("whole", F.lit(False))))
        found.append(decided.where("whole").select("text_id", "first", "last"))
        # Windows in question can repeat one that is settled, in the same bucket; of equal parts one will do.
        unsure = decided.where("not whole")
        settled = decided.where("whole").groupBy("common", "covered").agg(F.min(F.struct("text_id", "first", "last", "anchor")).alias("run"))
        settled = settled.join(unsure.select("common").distinct(), "common", "left_semi").select("run.*")
        left = unsure.select("text_id", "first", "last", "anchor").union(settled)
        ranges = keep(left.groupBy("text_id").agg(F.collect_list(F.struct("first", "last", "anchor")).alias("asked")))
        asked = texts.join(small_side(ranges, 2_000_000, "asked"), "text_id")
    return copied.select("text_id"), keep(merged(reduce(DataFrame.union, found), length))


def merged(windows: DataFrame, length: int) -> DataFrame:
    """Per text the maximal ``spans`` (start, end) that its windows (ranges from first to last) cover."""
    in_order = Window.partitionBy("text_id").orderBy("first", "last")
    reached = F.max(F.col("last") + length).over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    apart = windows.withColumn("apart", F.coalesce(F.col("first") > reached, F.lit(True)).cast("int"))
    spans = apart.withColumn("span", F.sum("apart").over(in_order)).groupBy("text_id", "span")
    joined = spans.agg(F.min("first").alias("start"), (F.max("last") + length).alias("end"))
    return joined.groupBy("text_id").agg(F.array_sort(F.collect_list(F.struct("start", "end"))).alias("spans"))


def remove_repeats(docs: DataFrame, length: int = 200) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``n_bytes``, ``removed`` and ``kept``.

    ``removed`` holds the maximal spans (start, end) of bytes covered by a string of
    ``length`` bytes that starts anywhere else, too; ``kept`` holds the other bytes. A
    NULL text counts as empty. Texts shorter than ``length`` stay whole. Rows that
    repeat an id or a whole row count as texts of their own. Other columns are ignored.
    """
    if length < 2 * GRAM:
        raise ValueError(f"repeated strings must have {2 * GRAM} bytes at least, not {length}")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        span = pa.struct([("start", pa.int64()), ("end", pa.int64())])
        for batch in slices(batches, "text"):
            sizes, removed, kept = [], [], []
            for text, copied, found in zip(*(batch.column(c).to_pylist() for c in ("text", "copied", "spans")), strict=True):
                data = (text or "").encode()
                spans = [(0, len(data))] if copied else [(s["start"], s["end"]) for s in found or []]
                ends = [0, *(x for s in spans for x in s), len(data)]
                sizes.append(len(data))
                removed.append([{"start": a, "end": b} for a, b in spans])
                kept.append(b"".join(data[a:b] for a, b in zip(ends[::2], ends[1::2], strict=True)))
            columns = [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(removed, pa.list_(span)), pa.array(kept, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_bytes", "removed", "kept"])

    copied, windows = repeated_windows(docs, length)
    found = keep(windows.withColumn("copied", F.lit(False)).unionByName(copied.withColumn("copied", F.lit(True)), allowMissingColumns=True).groupBy("text_id").agg(F.max("copied").alias("copied"), F.first("spans", ignorenulls=True).alias("spans")))
    rows = _with_text_id(docs).join(small_side(found, 2_000_000, "spans"), "text_id", "left").select("doc_id", "text", F.coalesce("copied", F.lit(False)).alias("copied"), "spans")
    kind = docs.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(cut, f"doc_id {kind}, n_bytes long, removed array<struct<start: long, end: long>>, kept binary")


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each document loses when strings of 200 bytes that repeat are removed, and a digest of the rest."""
    cleaned = remove_repeats(documents(spark, tables_dir))
    return cleaned.select(
        "doc_id",
        "n_bytes",
        F.aggregate("removed", F.lit(0).cast("long"), lambda total, s: total + s["end"] - s["start"]).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )

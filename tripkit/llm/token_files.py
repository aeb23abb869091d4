"""Write the token ids of a corpus to files, in the order of document ids, and read them back.

The files are Parquet tables below one folder. A row is a chunk: the ids of
consecutive documents, Simple-8b coded (see ``tripkit.llm.simple8b``). Each file
covers a range of document ids, so texts are encoded where they are read and only
their ids, in two bytes each if the vocabulary allows it, are sorted.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tripkit.llm import simple8b
from tripkit.llm.tables import documents, slices
from tripkit.llm.units import byte_level_encoder, cut, distinct, gather
from tripkit.session import run_folder

CHUNK = "part int, start long, doc_ids array<long>, lengths array<long>, words binary, word_offsets array<int>, escapes binary, escape_offsets array<int>"


class UnitEncoder:
    """Token ids of texts for byte-level tokenizers, remembering up to ``most`` distinct units."""

    def __init__(self, path: str, most: int = 600_000):
        self.tokenizer = Tokenizer.from_file(path)
        self.special = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.kind = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self.encode_units = byte_level_encoder(self.tokenizer, self.kind)
        self.most = most
        self.known: dict[bytes, bytes] = {}

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and where each text's ids start (and the last ends)."""
        coded, bounds = cut(texts, self.special)
        units = distinct(coded)
        new = [unit for unit in units if unit not in self.known]
        if len(self.known) + len(new) > self.most:
            self.known.clear()
            new = units
        self.known.update(zip(new, self.encode_units(new), strict=True))
        found = [*map(self.known.__getitem__, units)]
        for unit in new:
            if len(unit) > 200:
                del self.known[unit]
        lengths = np.fromiter(map(len, found), np.int64, len(found)) // self.kind.itemsize
        ids, ends = gather(np.frombuffer(b"".join(found), self.kind), lengths, coded.indices.to_numpy())
        return ids, ends[bounds]


@lru_cache(maxsize=2)
def unit_encoder(path: str) -> UnitEncoder:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return UnitEncoder(path)


def write_tokens(docs: DataFrame, folder: str, tokenizer: str, end_id: int = 0, files: int | None = None, chunk: int = 1 << 18) -> None:
    """Encode the text of every row of ``docs`` and write all ids to ``folder``.

    Documents follow each other by ``doc_id`` (an integer; NULL comes first),
    repeated ids in the order in which they are read. ``end_id`` ends each; a NULL
    or empty text has it alone. Strings of special tokens inside a text count as
    the tokenizer's default has them. The ids are dealt to about ``files`` files, by
    default as many as the session has shuffle partitions. A chunk holds whole
    documents, about ``chunk`` ids or one longer document. Other columns are ignored.
    """
    files = files or int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shares = F.array(*[F.lit(k / files) for k in range(1, files)]) if files > 1 else F.array(F.lit(0.5))
    limits = docs.agg(F.percentile_approx("doc_id", shares, F.lit(max(10_000, 10 * files)))).first()[0]
    limits = np.unique(np.array(limits or [], np.int64))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = unit_encoder(tokenizer)
        for batch in slices(batches, "text"):
            ids, bounds = encoder.encode(batch.column("text"))
            data, at = ids.tobytes(), (bounds * ids.itemsize).tolist()
            doc_ids = batch.column("doc_id")
            part = np.searchsorted(limits, doc_ids.fill_null(np.iinfo(np.int64).min).to_numpy())
            yield pa.RecordBatch.from_arrays(
                [pa.array(part, pa.int32()), doc_ids, batch.column("row"), pa.array([data[i:j] for i, j in zip(at, at[1:], strict=False)], pa.binary())],
                ["part", "doc_id", "row", "ids"],
            )

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = unit_encoder(tokenizer).kind
        part, start, doc_ids, held, waiting = -1, 0, [], [], 0

        def row() -> pa.RecordBatch:
            lengths = [len(ids) for ids in held]
            coded = simple8b.encode(np.concatenate(held))
            values = [part, start, doc_ids, lengths, coded.words.tobytes(), coded.word_offsets, coded.escapes.tobytes(), coded.escape_offsets]
            types = [pa.int32(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary(), pa.list_(pa.int32()), pa.binary(), pa.list_(pa.int32())]
            return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(values, types, strict=True)], [c.split()[0] for c in CHUNK.split(", ")])

        for batch in batches:
            for of, doc_id, ids in zip(*(batch.column(c).to_pylist() for c in ("part", "doc_id")), batch.column("ids"), strict=True):
                if held and (of != part or waiting >= chunk):
                    yield row()
                    start, doc_ids, held, waiting = start + waiting if of == part else 0, [], [], 0
                part = of
                doc_ids.append(doc_id)
                held.append(np.append(np.frombuffer(ids.as_buffer(), kind), np.uint32(end_id)))
                waiting += len(held[-1])
        if held:
            yield row()

    encoded = docs.select(F.col("doc_id").cast("long"), F.monotonically_increasing_id().alias("row"), "text").mapInArrow(encode, "part int, doc_id long, row long, ids binary")
    dealt = encoded.repartitionById(files, F.col("part")).sortWithinPartitions("part", "doc_id", "row")
    dealt.select("part", "doc_id", "ids").mapInArrow(code, CHUNK).write.option("compression", "none").parquet(folder)


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """The documents in ``folder``: ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and ``ids``.

    ``ids`` are little-endian unsigned 32-bit integers; the end id is among them.
    """

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                lengths = np.array(row["lengths"], np.int64)
                arrays = [np.frombuffer(row["words"], "<u8"), np.array(row["word_offsets"]), np.frombuffer(row["escapes"], "<u4"), np.array(row["escape_offsets"])]
                data = simple8b.decode(simple8b.Coded(int(lengths.sum()), *arrays)).tobytes()
                ends = np.cumsum(lengths)
                texts = [data[4 * i : 4 * j] for i, j in zip((ends - lengths).tolist(), ends.tolist(), strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row["part"]] * len(ends), pa.int32()), pa.array(row["doc_ids"], pa.int64()), pa.array(row["start"] + ends - lengths), pa.array(lengths), pa.array(texts, pa.binary())],
                    ["part", "doc_id", "start", "n_tokens", "ids"],
                )

    chunks = spark.read.schema(CHUNK).parquet(folder)
    held = chunks.groupBy("part").agg(F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda a, b: a + b)).alias("held"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row for each file
    offsets = held.select("part", F.coalesce(F.sum("held").over(before), F.lit(0)).alias("before"))
    found = chunks.mapInArrow(decode, "part int, doc_id long, start long, n_tokens long, ids binary")
    return found.join(F.broadcast(offsets), "part").select("doc_id", (F.col("start") + F.col("before")).alias("start"), "n_tokens", "ids")


def token_file_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as token files and list what the files hold: each one's place, length and checksum."""
    folder = run_folder(spark, "token-files")
    write_tokens(documents(spark, tables_dir), folder, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return read_tokens(spark, folder).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))

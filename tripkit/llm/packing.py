"""Pack tokenized documents into sequences of power-of-two lengths.

A document's token count is written as a sum of powers of two (repeating the
longest sequence length), and the document is cut into pieces of those lengths.
Each piece is a sequence of its own, and sequences of equal length share a bucket
that is dealt into batches: nothing is padded and no sequence crosses documents.
"""

from __future__ import annotations

import os
import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tripkit.llm.tables import documents, keep, slices
from tripkit.llm.token_counts import LETTERS, RUN_ENDS

#: More sequences than a bucket holds.
BUCKET = 1 << 40
#: Parts of a word that the tokenizer encodes independently of each other.
PART = re.compile(rf"[{LETTERS}]+{RUN_ENDS}|.+", re.DOTALL)
LETTER_RUN = re.compile(rf"[{LETTERS}]+")


class WordEncoder:
    """Token ids of words, for tokenizers that drop white space and letter case and mark where words end.

    Remembers up to ``most`` parts of words.
    """

    def __init__(self, path: str, most: int = 500_000):
        self.tokenizer = Tokenizer.from_file(path)
        vocabulary = self.tokenizer.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_word[[i for token, i in vocabulary.items() if token.endswith(self.tokenizer.model.end_of_word_suffix)]] = True
        self.most = most
        self.known: dict[str, bytes] = {}

    def _encode(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(x.ids, "<u4") for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, parts: set[str]) -> None:
        """Remember the ids of ``parts``; runs of letters are encoded many at a time."""
        runs = [part for part in parts if LETTER_RUN.fullmatch(part)]
        if runs:
            ids = np.concatenate(self._encode([" ".join(runs[at : at + 64]) for at in range(0, len(runs), 64)]))
            ends = (4 * np.flatnonzero(self.ends_word[ids]) + 4).tolist()
            data = ids.tobytes()
            self.known.update(zip(runs, (data[i:j] for i, j in zip([0, *ends], ends, strict=False)), strict=True))
        others = list(parts.difference(runs))
        self.known.update(zip(others, (ids.tobytes() for ids in self._encode(others)), strict=True))

    def ids(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words in a row, and how many each word has."""
        # Special tokens, which hold a bar, keep their case; so do letters whose lower case depends on others.
        parts = [PART.findall(word.lower() if word.isascii() and "|" not in word else word) for word in words]
        needed = set().union(*parts)
        new = needed.difference(self.known)
        if len(self.known) + len(new) > self.most:
            self.known.clear()
            new = needed
        self._learn(new)
        found = [b"".join([self.known[part] for part in word]) for word in parts]
        for part in new:
            if len(part) > 200:
                del self.known[part]
        return np.frombuffer(b"".join(found), "<u4"), np.fromiter(map(len, found), np.int64, len(found)) // 4


@lru_cache(maxsize=2)
def word_encoder(path: str) -> WordEncoder:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return WordEncoder(path)


def encode(encoder: WordEncoder, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of all texts in a row, and where each text's ids start (and the last ends)."""
    split = pc.ascii_split_whitespace(pc.fill_null(texts, "").cast(pa.string()))
    words = split.flatten().dictionary_encode()
    ids, lengths = encoder.ids(words.dictionary.to_pylist())
    code = words.indices.to_numpy()
    length = lengths[code]
    ends = np.cumsum(length)
    first = (np.cumsum(lengths) - lengths)[code] - (ends - length)
    tokens = ids[np.repeat(first, length) + np.arange(length.sum())]
    offsets = split.offsets.to_numpy()
    return tokens, np.concatenate([[0], ends])[offsets - offsets[0]]


def binary_pieces(tokens: int, longest: int) -> list[int]:
    """``tokens`` as a sum of powers of two, none above ``longest``, largest first."""
    whole, rest = divmod(tokens, longest)
    return [longest] * whole + [1 << bit for bit in reversed(range(rest.bit_length())) if rest >> bit & 1]


def add_batches(pieces: DataFrame, batch_tokens: int) -> DataFrame:
    """Number the sequences of each length without gaps and deal them into batches.

    ``task`` and ``place`` say which task cut a piece, and how many of its length that
    task cut before. Only the counts of tasks are summed up, so no sequence is moved.
    Sequences that follow each other go to different batches, so each batch draws on the
    whole corpus and copies of a document, which are stored together, are parted.
    """
    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    batches = F.ceil(F.sum("rows").over(Window.partitionBy("length")) * F.col("length") / batch_tokens).alias("batches")
    counts = pieces.groupBy("length", "task").agg(F.count("*").alias("rows"))
    offsets = counts.select("length", "task", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("offset"), batches)
    placed = pieces.join(F.broadcast(offsets), ["length", "task"]).withColumn("place", F.col("offset") + F.col("place"))
    return placed.withColumn("batch", F.col("place") % F.col("batches")).withColumn("sequence_id", F.col("length") * BUCKET + F.col("place"))


def pack(docs: DataFrame, tokenizer: str, longest: int = 2048, end_id: int = 1, batch_tokens: int = 1 << 16) -> DataFrame:
    """One row per sequence: its document, the place in it, and its token ids.

    Columns: ``doc_id``, ``start`` (the document's ids before it), ``length`` (a
    power of two up to ``longest``, itself one), ``doc_tokens`` (with ``end_id``,
    which ends every document), ``ids`` (little-endian unsigned 32-bit ids),
    ``batch`` and ``sequence_id``. Sequences with the same ``length`` and ``batch`` make up
    a batch of up to ``batch_tokens`` ids; those of one length differ by one sequence at most.
    ``sequence_id`` counts up without gaps within a length. A NULL or blank text has
    the end id alone. Each repeated row is packed for itself; other columns are ignored.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer)
        task, cut_before = TaskContext.get().partitionId(), Counter()
        for batch in slices(batches, "text"):
            tokens, bounds = encode(encoder, batch.column("text"))
            rows, starts, lengths, totals, places, ids = [], [], [], [], [], []
            for row, (begin, end) in enumerate(zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True)):
                own = np.append(tokens[begin:end], np.uint32(end_id)).astype("<u4").tobytes()
                start, total = 0, end - begin + 1
                for length in binary_pieces(total, longest):
                    rows.append(row)
                    starts.append(start)
                    lengths.append(length)
                    totals.append(total)
                    places.append(cut_before[length])
                    cut_before[length] += 1
                    ids.append(own[4 * start : 4 * (start + length)])
                    start += length
            columns = [batch.column("doc_id").take(pa.array(rows, pa.int64())), *(pa.array(x, pa.int64()) for x in (starts, lengths, totals, [task] * len(rows), places)), pa.array(ids, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "length", "doc_tokens", "task", "place", "ids"])

    if longest & (longest - 1):
        raise ValueError(f"the longest sequence must be a power of two, not {longest}")
    if batch_tokens % longest:
        raise ValueError(f"a batch must hold whole sequences of {longest} ids, not {batch_tokens} ids")
    kind = docs.schema["doc_id"].dataType.simpleString()
    pieces = docs.select("doc_id", "text").mapInArrow(cut, f"doc_id {kind}, start long, length long, doc_tokens long, task long, place long, ids binary")
    return add_batches(keep(pieces), batch_tokens).select("doc_id", "start", "length", "doc_tokens", "ids", "batch", "sequence_id")


def word_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of every document lies among the training sequences, with a checksum of its ids."""
    return pack(documents(spark, tables_dir), word_tokenizer()).select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        F.lit(0).cast("long").alias("offset"),
    )

"""Count the tokens that a byte-level BPE tokenizer gives whole texts.

Texts are cut where the tokenizer's split pattern must start a new piece
whatever stands before: after a run of letters that an ASCII non-letter ends,
and before a single space that a visible character follows. Pieces repeat a
lot, so each distinct piece is encoded once per worker.

A huge text is encoded in overlapping chunks. Two neighbours are spliced at a
piece start that both have inside their overlap; the left chunk proves that a
piece starts there, the right one that its own pieces from there on do not
depend on where it began. If the overlap holds no such place, it is widened,
in the end to the whole text.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tripkit.llm.tables import documents, slices

LETTERS = "A-Za-zÀ-ÖØ-öø-ÿ"
#: What follows a run of letters is an ASCII non-letter or the end.
RUN_ENDS = r"(?![^\x00-@\[-`{-\x7f])"
PIECE = re.compile(rf" ?[{LETTERS}]+{RUN_ENDS}|.(?:(?! \S).)*", re.DOTALL)
#: A piece start is certain once this many characters after it are known.
LOOKAHEAD = 2


class PieceCounter:
    """Token counts of pieces, remembered up to ``most`` distinct pieces."""

    def __init__(self, path: str, most: int = 250_000):
        self.tokenizer = Tokenizer.from_file(path)
        self.most = most
        self.known: dict[str, int] = {}

    def counts(self, texts: list[str]) -> list[tuple[list[str], list[int]]]:
        """For each text its pieces and their token counts."""
        cut = [PIECE.findall(text) for text in texts]
        new = list(set().union(*cut).difference(self.known))
        if len(self.known) + len(new) > self.most:
            self.known.clear()
            new = list(set().union(*cut))
        encoded = self.tokenizer.encode_batch_fast(new, add_special_tokens=False)
        self.known.update(zip(new, map(len, encoded), strict=True))
        found = [(pieces, [*map(self.known.__getitem__, pieces)]) for pieces in cut]
        for piece in new:
            if len(piece) > 200:
                del self.known[piece]
        return found


@lru_cache(maxsize=2)
def piece_counter(path: str) -> PieceCounter:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return PieceCounter(path)


def _starts(pieces: list[str], at: int) -> list[int]:
    starts = []
    for piece in pieces:
        starts.append(at)
        at += len(piece)
    return starts


def count_long(counter: PieceCounter, text: str, chunk: int, overlap: int) -> int:
    """Tokens of one long text, from overlapping chunks spliced at common piece starts."""
    total = begin = 0  # tokens before ``begin``, a proven piece start
    end = min(chunk, len(text))
    [(pieces, counts)] = counter.counts([text[:end]])
    starts = _starts(pieces, 0)
    while end < len(text):
        width = overlap
        while True:
            right_begin = max(begin, end - width)
            right_end = min(len(text), right_begin + max(chunk, 2 * width))
            [(right, right_counts)] = counter.counts([text[right_begin:right_end]])
            right_starts = _starts(right, right_begin)
            places = set(right_starts[right_begin > begin :])
            common = next((k for k, s in enumerate(starts) if s in places and s <= end - LOOKAHEAD), None)
            if common is not None or right_begin == begin:
                break
            width *= 2
        splice = begin if common is None else starts[common]
        total += sum(counts[: common or 0])
        skip = right_starts.index(splice)
        begin, end = splice, right_end
        starts, counts = right_starts[skip:], right_counts[skip:]
    return total + sum(counts)


def count_tokens(docs: DataFrame, tokenizer: str, chunk: int = 1 << 16, overlap: int = 1 << 9) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``n_bytes`` and ``n_tokens`` of its whole text.

    A NULL text counts as empty (0 bytes, 0 tokens). Strings of special tokens
    inside a text count as the tokenizer's default has them. Repeated rows and
    NULL ids give a row each; other columns are ignored.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = piece_counter(tokenizer)
        for batch in slices(batches, "text"):
            texts = [text or "" for text in batch.column("text").to_pylist()]
            short = counter.counts([text if len(text) <= chunk else "" for text in texts])
            tokens = [
                sum(counts) if len(text) <= chunk else count_long(counter, text, chunk, overlap)
                for text, (_, counts) in zip(texts, short, strict=True)
            ]
            n_bytes = pc.fill_null(pc.binary_length(batch.column("text")), 0).cast(pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), n_bytes, pa.array(tokens, pa.int64())], ["doc_id", "n_bytes", "n_tokens"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(count, f"doc_id {kind}, n_bytes long, n_tokens long")


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a 512-token context."""
    counted = count_tokens(documents(spark, tables_dir), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return counted.withColumn("over_limit", F.col("n_tokens") > 512)

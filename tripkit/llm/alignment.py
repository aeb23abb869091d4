"""Align the tokens of two tokenizers and measure how well their vocabularies match.

Both tokenizers see the same bytes. Where a token of each ends, a group ends, and
tokens of one group are linked. How many documents link two ids is counted over the
whole corpus, and each document is measured by the counts of its own links.

Documents are shuffled by their full text, so each distinct text is aligned once and
counts for all its copies. Texts are cut into units that end a group in any case
(see ``tripkit.llm.units``), and a slice of texts aligns each of its distinct units
once. The slices ask for the counts of the pairs they hold, each pair once.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from functools import lru_cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tripkit.llm.tables import documents, keep, slices
from tripkit.llm.units import byte_level_encoder, byte_symbols, cut, distinct, encode_units, gather

#: Copies of a text are dealt to so many groups, so that no task gets all of them.
SPREAD = 64
COUNTED = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]
SLICE = {
    "digests": "array<binary>",
    "spreads": "array<long>",
    "measures": "binary",
    "checksums": "array<string>",
    "units": "binary",
    "bounds": "binary",
    "links": "binary",
    "unit_links": "binary",
    "pairs": "array<long>",
    "weights": "array<long>",
}


class Side:
    """One tokenizer: the ids of units, and the bytes and the decimal number of each id."""

    def __init__(self, encode: Callable[[list[bytes]], list[bytes]], spelled: list[bytes]):
        self.encode = encode
        self.lengths = np.fromiter(map(len, spelled), np.int64, len(spelled))
        self.bytes = np.frombuffer(b"".join(spelled), np.uint8)

    def tokens(self, units: list[bytes], data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The ids of all units in a row, how many each unit has, and which units their bytes spell."""
        found = self.encode(units)
        counts = np.fromiter(map(len, found), np.int64, len(found)) // 4
        ids = np.frombuffer(b"".join(found), "<u4").astype(np.int64)
        spelled, token_ends = gather(self.bytes, self.lengths, ids)
        unit_ends = token_ends[np.cumsum(counts)]
        right = np.diff(unit_ends, prepend=0) == np.diff(ends)
        if right.all():
            differs = np.flatnonzero(spelled != data)
            right[np.searchsorted(ends, differs, side="right") - 1] = False
        else:
            starts = np.concatenate([[0], unit_ends])
            for unit in np.flatnonzero(right):
                right[unit] = np.array_equal(spelled[starts[unit] : starts[unit + 1]], data[ends[unit] : ends[unit + 1]])
        return ids, counts, right


@lru_cache(maxsize=2)
def sides(byte_level: str, pieces: str) -> tuple[Side, Side]:
    """A byte-level tokenizer that sees a space before the text, and a piece tokenizer that adds that space."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_file(byte_level)
    tokenizer.encode_special_tokens = True
    symbols = {symbol: byte for byte, symbol in enumerate(byte_symbols())}
    names = [tokenizer.id_to_token(i) or "" for i in range(tokenizer.get_vocab_size())]
    spelled = [bytes(symbols[c] for c in name) if all(c in symbols for c in name) else name.encode() for name in names]

    model = SentencePieceProcessor(model_file=pieces)

    def encode_pieces(texts: list[str]) -> list[list[int]]:
        # The line end keeps the added space apart from the text, and is dropped with it.
        return [found[2:] for found in model.encode(["\n" + text for text in texts], num_threads=1)]

    ids = range(model.get_piece_size())
    words = [bytes([int(piece[1:-1], 16)]) if model.is_byte(i) else piece.replace("▁", " ").encode() for i, piece in zip(ids, map(model.id_to_piece, ids), strict=True)]
    line_end = model.encode("\n")[1]
    return Side(byte_level_encoder(tokenizer), spelled), Side(lambda units: encode_units([unit.decode() for unit in units], encode_pieces, line_end), words)


def _rows_of(counts: np.ndarray) -> np.ndarray:
    return np.repeat(np.arange(len(counts)), counts)


class AlignedUnits:
    """The groups and links of distinct units."""

    def __init__(self, units: list[bytes], a: Side, b: Side):
        data = np.frombuffer(b"".join(units), np.uint8)
        ends = np.concatenate([[0], np.cumsum(np.fromiter(map(len, units), np.int64, len(units)))])
        found = [side.tokens(units, data, ends) for side in (a, b)]
        self.right = found[0][2] & found[1][2]
        if not self.right.all():  # the bytes of the others don't line up
            kept = np.flatnonzero(self.right)
            lengths = np.diff(ends)[kept]
            ends = np.concatenate([[0], np.cumsum(lengths)])
            found = [(ids[self.right[_rows_of(counts)]], counts[kept], None) for ids, counts, _ in found]
        (ids_a, self.n_a, _), (ids_b, self.n_b, _) = found
        end_a, end_b = np.cumsum(a.lengths[ids_a]), np.cumsum(b.lengths[ids_b])
        both = np.zeros(ends[-1] + 1, np.int8)
        both[end_a] = 1
        both[end_b] += 2
        group_ends = np.flatnonzero(both == 3)
        group_a, group_b = np.searchsorted(group_ends, end_a), np.searchsorted(group_ends, end_b)
        in_a, in_b = (np.bincount(group, minlength=len(group_ends)) for group in (group_a, group_b))
        of = np.searchsorted(ends, group_ends) - 1  # the unit of each group
        self.n_groups = np.bincount(of, minlength=len(ends) - 1)
        partners, _ = gather(ids_b, in_b, group_a)
        self.links = np.repeat(ids_a, in_b[group_a]) << 32 | partners
        self.n_links = np.bincount(of, in_a * in_b, minlength=len(ends) - 1).astype(np.int64)
        self.spelled = self._spell(ids_a, ids_b, group_a, group_b, in_a, in_b, of)

    def _spell(self, ids_a, ids_b, group_a, group_b, in_a, in_b, of) -> pa.Array:
        """Per unit its groups as text, ``a,a|b;`` for each."""
        order = np.argsort(np.concatenate([2 * group_a, 2 * group_b + 1]), kind="stable")
        after_a, after_b = np.full(len(ids_a), ",", object), np.full(len(ids_b), ",", object)
        after_a[np.cumsum(in_a) - 1], after_b[np.cumsum(in_b) - 1] = "|", ";"
        ids = np.concatenate([ids_a, ids_b])[order].tolist()
        after = np.concatenate([after_a, after_b])[order].tolist()
        tokens = [f"{i}{mark}" for i, mark in zip(ids, after, strict=True)]
        ends = np.cumsum(np.bincount(of, in_a + in_b, minlength=len(self.n_a)).astype(np.int64)).tolist()
        return pa.array(["".join(tokens[i:j]) for i, j in zip([0, *ends], ends, strict=False)], pa.large_binary())

    def whole(self, values: np.ndarray) -> np.ndarray:
        """Values of the right units, with zeros for the others."""
        out = np.zeros(len(self.right), np.int64)
        out[self.right] = values
        return out


def _sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    return np.diff(np.concatenate([[0], np.cumsum(values)])[bounds])


def _align(texts: DataFrame, byte_level: str, pieces: str) -> DataFrame:
    """One row for each slice of distinct texts: what it needs to measure them once the counts are known."""

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        a, b = sides(byte_level, pieces)
        for batch in slices(batches, "text"):
            coded, bounds = cut(pc.binary_join_element_wise(" ", batch.column("text"), ""))
            units, codes = AlignedUnits(distinct(coded), a, b), coded.indices.to_numpy()
            wrong = _sums(~units.right[codes], bounds) > 0
            if wrong.any():  # these texts have no tokens
                codes = codes[~np.repeat(wrong, np.diff(bounds))]
                bounds = np.concatenate([[0], np.cumsum(np.where(wrong, 0, np.diff(bounds)))])
            place = (np.cumsum(units.right) - 1)[codes]
            measures = np.stack([_sums(values[place], bounds) for values in (units.n_a, units.n_b, units.n_groups, units.n_links)], axis=1)
            spelled = units.spelled.take(pa.array(place))
            at = np.frombuffer(spelled.buffers()[1], np.int64)[bounds].tolist() if len(place) else [0] * len(bounds)
            data = memoryview(spelled.buffers()[2] or b"")
            checksums = [sha256(data[i : j - 1]).hexdigest() if j > i else "" for i, j in zip(at, at[1:], strict=False)]
            # A pair counts once for each text, so each unit of a text is looked at once.
            pairs, link = np.unique(units.links, return_inverse=True)
            once = np.unique(np.repeat(np.arange(len(wrong)), np.diff(bounds)) * len(units.n_a) + place)
            of_text, of_unit = np.divmod(once, max(len(units.n_a), 1))
            held, _ = gather(link, units.n_links, of_unit)
            held = np.unique(np.repeat(of_text, units.n_links[of_unit]) * len(pairs) + held)
            copies = batch.column("copies").to_numpy()
            weights = np.bincount(held % max(len(pairs), 1), copies[held // max(len(pairs), 1)], minlength=len(pairs)).astype(np.int64)
            yield pa.RecordBatch.from_arrays(
                [
                    *(pa.array([batch.column(c).to_pylist()], pa.list_(kind)) for c, kind in (("digest", pa.binary()), ("spread", pa.int64()))),
                    pa.array([measures.astype("<i8").tobytes()]),
                    pa.array([checksums], pa.list_(pa.string())),
                    *(pa.array([values.astype("<i4").tobytes()]) for values in (place, bounds, link, units.n_links)),
                    pa.array([pairs], pa.list_(pa.int64())),
                    pa.array([weights], pa.list_(pa.int64())),
                ],
                list(SLICE),
            )

    return texts.mapInArrow(align, ", ".join(f"{name} {kind}" for name, kind in SLICE.items())).withColumn("slice", F.monotonically_increasing_id())


def _measure(slices_with_counts: DataFrame) -> DataFrame:
    """One row for each distinct text: its measures."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                units, bounds, links, unit_links = (np.frombuffer(row[c], "<i4") for c in ("units", "bounds", "links", "unit_links"))
                counts = row["counts"] or []
                places = np.array([c["place"] for c in counts], np.int64)
                of_unit = np.concatenate([[0], np.cumsum(unit_links)])
                sums = []
                for name in ("best", "count"):
                    values = np.zeros(len(places), np.int64)
                    values[places] = [c[name] for c in counts]
                    sums.append(_sums(_sums(values[links], of_unit)[units], bounds))
                measures = np.frombuffer(row["measures"], "<i8").reshape(-1, 4)
                columns = [pa.array(row["digests"], pa.binary()), pa.array(row["spreads"], pa.int64()), *(pa.array(m) for m in measures.T), *map(pa.array, sums), pa.array(row["checksums"], pa.string())]
                yield pa.RecordBatch.from_arrays(columns, ["digest", "spread", *COUNTED, "groups_sha256"])

    return slices_with_counts.mapInArrow(measure, f"digest binary, spread long, {' long, '.join(COUNTED)} long, groups_sha256 string")


def align_tokenizers(docs: DataFrame, byte_level: str, pieces: str) -> DataFrame:
    """Per row of ``docs``: ``doc_id`` and how the tokens of its text align.

    ``byte_level`` and ``pieces`` are the paths of a byte-level BPE tokenizer and of a
    SentencePiece BPE model that adds a space in front. Strings of special tokens are
    plain text. ``n_a`` and ``n_b`` are the tokens of each, ``n_groups`` the spans between
    common ends, ``n_links`` the pairs of tokens that share a group. ``count_sum`` adds
    up, over the links, how many documents link the same two ids; ``n_best`` are the
    links whose count is the highest that their first id has. ``groups_sha256`` is a
    checksum of the groups written as ``a1,a2|b1;a3|b2``.

    A text that is NULL or empty, or that a tokenizer doesn't reproduce byte for byte, has
    zeros and an empty checksum. Copies of a text count as documents of their own, so
    do repeated rows; rows with a NULL id have a row, too. Other columns are ignored.
    """
    has_text = F.length("text") > 0
    turn = F.pmod(F.xxhash64("doc_id"), F.lit(SPREAD)).cast("int").alias("turn")
    # A bitmap of the turns that occur tells where the measures of a text are needed.
    texts = docs.where(has_text).select("text", turn).groupBy("text").agg(F.count("*").alias("copies"), F.bit_or(F.expr("shiftleft(1L, turn)")).alias("spread"))
    held = keep(_align(texts.withColumn("digest", F.unhex(F.md5("text"))), byte_level, pieces))

    asked = held.select("slice", F.posexplode(F.arrays_zip("pairs", "weights")).alias("place", "of")).select("slice", "place", F.col("of.pairs").alias("pair"), F.col("of.weights").alias("weight"))
    counts = keep(asked.groupBy("pair").agg(F.sum("weight").alias("count")).withColumn("a", F.expr("shiftright(pair, 32)")))
    highest = counts.groupBy("a").agg(F.max("count").alias("highest"))  # at most one row for each id of the vocabulary
    judged = counts.join(F.broadcast(highest), "a").select("pair", "count", (F.col("count") == F.col("highest")).cast("int").alias("best"))
    answers = asked.join(judged, "pair").groupBy("slice").agg(F.collect_list(F.struct("place", "count", "best")).alias("counts"))
    measured = _measure(held.drop("pairs", "weights").join(answers, "slice", "left"))

    turns = F.explode(F.expr(f"filter(sequence(0, {SPREAD - 1}), turn -> (shiftright(spread, turn) & 1) = 1)")).alias("turn")
    rows = docs.select("doc_id", F.when(has_text, F.unhex(F.md5("text"))).alias("digest"), turn)
    found = rows.join(measured.select("*", turns), ["digest", "turn"], "left")
    return found.select("doc_id", *(F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in COUNTED), F.coalesce("groups_sha256", F.lit("")).alias("groups_sha256"))


def documents_aligned(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of a byte-level and of a piece tokenizer align in every document."""
    folder = os.environ["TOKENIZER_DIR"]
    return align_tokenizers(documents(spark, tables_dir), os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"))

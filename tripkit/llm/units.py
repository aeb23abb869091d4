"""Cut texts into units that tokenizers encode independently of each other, and gather what belongs to units.

Units repeat a lot, so work is done once for each distinct one and then gathered
for whole texts without a step in Python for each word.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

#: What a byte can be; a byte is visible if it surely starts a visible character. That leaves out the lead bytes
#: that Unicode white space begins with (C2, E1, E2, E3).
LETTER, OTHER_ASCII, VISIBLE, FOLLOWS = 1, 2, 4, 8
_LETTERS = {*range(0x41, 0x5B), *range(0x61, 0x7B)}
_VISIBLE = {*range(0x21, 0x7F), *range(0xC3, 0xF5)} - {0xE1, 0xE2, 0xE3}
WORD = re.compile(rb" ?(?:[A-Za-z]+|\xc3[\x80-\x96\x98-\xb6\xb8-\xbf])+")
#: Units that keep their tokens when they stand between line ends.
JOINABLE = re.compile(r" ?\S(?:.*\S)?")


@lru_cache
def _kinds(special: bytes) -> bytes:
    """The kinds of all 256 bytes; a byte that starts a special token doesn't count as following a space."""
    return bytes((b in _LETTERS) * LETTER | (b < 0x80 and b not in _LETTERS) * OTHER_ASCII | (b in _VISIBLE) * (VISIBLE | (b not in special) * FOLLOWS) for b in range(256))


def cut(texts: pa.Array, special: Iterable[str] = ()) -> tuple[pa.DictionaryArray, np.ndarray]:
    """The units of all texts in a row (UTF-8 bytes), and where each text's units start (and the last ends).

    A unit starts with each text, where a Latin letter is followed by an ASCII
    character that is none, at a space before a visible character unless another
    space precedes it, and around a single line end. ``special`` lists strings that a
    tokenizer looks for before it splits a text: none is cut, nor parted from spaces in
    front of it.
    """
    held = pc.fill_null(texts, "").cast(pa.large_binary())
    offsets = np.frombuffer(held.buffers()[1], np.int64)[held.offset :][: len(held) + 1]
    whole = np.frombuffer(held.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]
    special = [token.encode() for token in special]
    data = whole.tobytes()
    kinds = np.frombuffer(data.translate(_kinds(bytes(token[0] for token in special))), np.uint8)
    visible, other = kinds & VISIBLE != 0, kinds & OTHER_ASCII != 0
    letter, sign, space, line_end = kinds & LETTER != 0, visible & other, whole == 32, whole == 10
    # À to ÿ without the two signs among them
    letter[1:] |= (whole[:-1] == 0xC3) & (whole[1:] != 0x97) & (whole[1:] != 0xB7)
    starts = np.zeros(len(whole) + 1, bool)
    starts[1:-2] = space[1:-1] & ~space[:-2] & (kinds[2:] & FOLLOWS != 0)
    starts[offsets[1:] - 1] = False  # what follows a text's last byte is another text
    starts[1:-1] |= (letter[:-1] & other[1:]) | (sign[:-1] & line_end[1:])
    starts[2:-1] |= (letter[:-2] | sign[:-2]) & line_end[1:-1] & visible[2:]
    for token in special:
        for found in re.finditer(re.escape(token), data):
            starts[found.start() + 1 : found.end()] = False
    starts[offsets] = True
    starts = np.flatnonzero(starts[:-1])
    bounds = np.append(starts, len(whole)).astype(np.int32)
    units = pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(bounds), pa.py_buffer(np.ascontiguousarray(whole))])
    return units.dictionary_encode(), np.searchsorted(starts, offsets)


def distinct(units: pa.DictionaryArray) -> list[bytes]:
    """The distinct units, by code."""
    bounds = np.frombuffer(units.dictionary.buffers()[1] or bytes(4), np.int32)[: len(units.dictionary) + 1].tolist()
    data = units.dictionary.buffers()[2].to_pybytes() if units.dictionary.buffers()[2] else b""
    return [data[i:j] for i, j in zip(bounds, bounds[1:], strict=False)]


def gather(values: np.ndarray, lengths: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``values`` holds runs of the given lengths; those that ``codes`` name, one after the other, and each one's end.

    The ends start with a 0.
    """
    length = lengths[codes]
    ends = np.concatenate([[0], np.cumsum(length)])
    first = (np.cumsum(lengths) - lengths)[codes] - ends[:-1]
    index = np.repeat(first.astype(np.int32), length) if ends[-1] < 1 << 31 else np.repeat(first, length)
    index += np.arange(ends[-1], dtype=index.dtype)
    return values[index], ends


def encode_units(units: list[str], encode: Callable[[list[str]], Iterable[list[int]]], line_end: int, kind: str = "<u4", most: int = 256) -> list[bytes]:
    """The token ids of each unit as integers of ``kind``, many short units at a time.

    ``encode`` gives the ids of texts; ``line_end`` is the id that a single line end
    always gets. Units that hold line ends or outer white space, and those longer than
    ``most`` characters, are encoded alone.
    """
    fits = [len(unit) <= most and JOINABLE.fullmatch(unit) is not None for unit in units]
    joined = [unit for unit, fit in zip(units, fits, strict=True) if fit]
    lines = ["\n" + "\n".join(joined[at : at + 64]) for at in range(0, len(joined), 64)]
    together: list[bytes] = []
    if lines:
        ids = np.fromiter(chain.from_iterable(encode(lines)), np.dtype(kind))
        breaks = np.flatnonzero(ids == line_end) * ids.itemsize
        data = ids.tobytes()
        together = [data[i:j] for i, j in zip((breaks + ids.itemsize).tolist(), [*breaks[1:].tolist(), len(data)], strict=True)]
    alone = (np.array(ids, kind).tobytes() for ids in encode([unit for unit, fit in zip(units, fits, strict=True) if not fit]))
    of_joined = iter(together)
    return [next(of_joined) if fit else next(alone) for fit in fits]


def byte_symbols() -> list[str]:
    """The characters by which byte-level tokenizers write bytes: themselves if printable, else those from U+0100 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(byte if byte in printable else next(others)) for byte in range(256)]


def byte_level_encoder(tokenizer: Tokenizer, kind: str = "<u4") -> Callable[[list[bytes]], list[bytes]]:
    """A function that gives units their token ids as integers of ``kind``.

    A word goes straight to the tokenizer's model, as no split pattern divides it. Words are
    parted there by a zero byte, provided that no token of the vocabulary joins it to anything.
    """
    symbols = byte_symbols()
    zero = tokenizer.token_to_id(symbols[0])
    alone = zero is not None and not any(symbols[0] in token for token in tokenizer.get_vocab() if token != symbols[0])
    model, written = tokenizer.model, dict(enumerate(symbols))

    def encode(texts: list[str]) -> list[list[int]]:
        return [found.ids for found in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    line_end = encode(["\n"])[0][0]

    def encode_all(units: list[bytes]) -> list[bytes]:
        is_word = [alone and WORD.fullmatch(unit) is not None for unit in units]
        words = [unit for unit, word in zip(units, is_word, strict=True) if word]
        ids = (token.id for at in range(0, len(words), 64) for token in model.tokenize((b"\0".join(words[at : at + 64]) + b"\0").decode("latin-1").translate(written)))
        ids = np.fromiter(ids, np.dtype(kind))
        ends = np.flatnonzero(ids == zero) * ids.itemsize
        data = ids.tobytes()
        of_words = iter([data[i:j] for i, j in zip([0, *(ends + ids.itemsize).tolist()], ends.tolist(), strict=False)])
        others = iter(encode_units([unit.decode() for unit, word in zip(units, is_word, strict=True) if not word], encode, line_end, kind))
        return [next(of_words) if word else next(others) for word in is_word]

    return encode_all

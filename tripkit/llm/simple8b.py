"""Simple-8b coding of token ids, with escapes for the few wide ones.

A 64-bit word has a selector in its top four bits, which says how many ids its
other 60 bits hold and how wide each is. An id that doesn't fit is written as
all ones, and itself follows in a list of escapes. Every ``BLOCK`` ids start a new
word; where the words and escapes of each block begin is stored, so that blocks
can be read alone and all of them at once.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

BLOCK = 1024
#: Ids in a word, by selector.
COUNTS = np.array([60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
WIDTHS = 60 // COUNTS


class Coded(NamedTuple):
    """Ids of one or more blocks; only the last block can hold fewer than ``BLOCK``."""

    n_ids: int
    words: np.ndarray
    word_offsets: np.ndarray
    escapes: np.ndarray
    escape_offsets: np.ndarray


#: Relative price of a word for each id it takes, by selector and place in a block.
_PRICES = (1 << 16) // np.minimum(COUNTS[:, None], BLOCK - np.arange(BLOCK)).astype(np.int32)


def _choices(ids: np.ndarray) -> np.ndarray:
    """For each place in each block, the selector that takes the fewest bytes an id from there on.

    Widths that less than a quarter of the ids fit are left out.
    """
    best = np.full((len(ids), BLOCK), np.iinfo(np.int32).max, np.int32)
    wide = np.zeros((len(ids), ids.shape[1] + 1), np.int16)
    for selector, (count, width) in enumerate(zip(COUNTS, WIDTHS, strict=True)):
        over = ids >= (1 << int(width)) - 1
        if np.count_nonzero(over) > 0.75 * ids.size and width < 30:
            continue
        np.cumsum(over, axis=1, out=wide[:, 1:])
        price = (wide[:, count : count + BLOCK] - wide[:, :BLOCK]).astype(np.int32)
        price += 2  # a word is as long as two escapes
        price *= _PRICES[selector]
        price <<= 4
        price |= selector
        np.minimum(best, price, out=best)
    return best & 15


def encode(ids: np.ndarray) -> Coded:
    """Code unsigned ids of up to 32 bits."""
    blocks = -(-len(ids) // BLOCK)
    n_ids = np.minimum(BLOCK, len(ids) - BLOCK * np.arange(blocks))
    held = np.zeros((blocks, BLOCK + COUNTS[0]), np.uint64)  # a block's last word may reach beyond it
    held[:, :BLOCK].flat[: len(ids)] = ids
    choice = _choices(held.astype(np.uint32))
    taken = np.zeros((blocks, BLOCK), np.uint8)  # the selector plus one, where a word starts
    at, rows = np.zeros(blocks, np.int64), np.arange(blocks)
    while len(rows):
        own = at[rows]
        picked = choice[rows, own]
        taken[rows, own] = picked + 1
        at[rows] = own + COUNTS[picked]
        rows = rows[at[rows] < n_ids[rows]]
    row, place = np.nonzero(taken)
    selectors = taken[row, place] - 1
    words = selectors.astype(np.uint64) << np.uint64(60)
    escaped = np.zeros(held.shape, bool)
    flat, first = held.ravel(), row * held.shape[1] + place
    for selector in np.unique(selectors):
        count, width = COUNTS[selector], WIDTHS[selector]
        own = np.flatnonzero(selectors == selector)
        places = first[own][:, None] + np.arange(count)
        most = np.uint64((1 << int(width)) - 1)
        values = flat.take(places)
        escaped.flat[places[values >= most]] = True
        words[own] |= np.bitwise_or.reduce(np.minimum(values, most) << (np.arange(count) * width).astype(np.uint64), axis=1)
    return Coded(
        len(ids),
        words.astype("<u8"),
        np.searchsorted(row, np.arange(blocks)).astype("<i4"),
        held[escaped].astype("<u4"),
        (np.cumsum(escaped.sum(axis=1)) - escaped.sum(axis=1)).astype("<i4"),
    )


def decode(coded: Coded) -> np.ndarray:
    """The ids of all blocks."""
    blocks = len(coded.word_offsets)
    selectors = (coded.words >> np.uint64(60)).astype(np.int64)
    counts = COUNTS[selectors]
    before = np.cumsum(counts) - counts
    row = np.repeat(np.arange(blocks), np.diff(np.append(coded.word_offsets, len(coded.words))))
    place = before - before[coded.word_offsets][row]
    ids = np.zeros((blocks, BLOCK + COUNTS[0]), "<u4")
    escaped = np.zeros(ids.shape, bool)
    for selector in np.unique(selectors):
        count, width = COUNTS[selector], WIDTHS[selector]
        own = np.flatnonzero(selectors == selector)
        most = np.uint64((1 << int(width)) - 1)
        values = coded.words[own][:, None] >> (np.arange(count) * width).astype(np.uint64) & most
        across = place[own][:, None] + np.arange(count)
        ids[row[own][:, None], across] = values
        escaped[row[own][:, None], across] = values == most
    ids[escaped] = coded.escapes
    return ids[:, :BLOCK].ravel()[: coded.n_ids]


def decode_block(coded: Coded, block: int) -> np.ndarray:
    """The ids of one block, from its own words and escapes only."""
    words, escapes = ([*offsets, len(held)] for offsets, held in ((coded.word_offsets, coded.words), (coded.escape_offsets, coded.escapes)))
    n_ids = min(BLOCK, coded.n_ids - BLOCK * block)
    none = np.zeros(1, "<i4")
    return decode(Coded(n_ids, coded.words[words[block] : words[block + 1]], none, coded.escapes[escapes[block] : escapes[block + 1]], none))

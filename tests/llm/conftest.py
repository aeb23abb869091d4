"""Small document tables for the corpus operators."""

from __future__ import annotations

import random

import pytest

WORDS = "the bike dock river morning Station wheel été straße 自転車 it's 42 lane, ride. open/close x_y".split()


def prose(seed: int, n: int) -> str:
    draw = random.Random(seed)
    return "".join(draw.choice(WORDS) + draw.choice([" ", " ", " ", "  ", "\n", "\t "]) for _ in range(n))


@pytest.fixture(scope="session")
def make_documents(spark):
    """Build documents from (doc_id, text) pairs, with extra columns whose names operators may use themselves."""

    def make(rows, sources=("web", "books", None, "news")):
        clashing = "key long, node long, label string, size long, score double, spans string, taken long, shard int"
        full = [(i, text, sources[k % len(sources)], len(text or ""), 1, None, "x", 7, 0.5, "s", 9, 3) for k, (i, text) in enumerate(rows)]
        return spark.createDataFrame(full, f"doc_id long, text string, source string, n_chars int, {clashing}")

    return make


@pytest.fixture(scope="session")
def odd_rows():
    """NULL, empty, blank, repeated, very long and non-ASCII texts; repeated and NULL ids."""
    long = prose(1, 30_000)
    rows = [(0, None), (1, ""), (2, " \n\t "), (3, "word"), (4, "word"), (4, "word"), (None, "no id here"), (5, long), (6, long), (7, long[:-40] + "another end")]
    return rows + [(10 + k, prose(k, 20 + 40 * (k % 9))) for k in range(30)] + [(60, "x" * 5000), (61, "a" * 300 + " " + "é" * 300)]

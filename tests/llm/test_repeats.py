from collections import Counter

import pytest

from tripkit.llm.repeats import remove_repeats
from tests.llm.conftest import prose


def brute_force(rows, length):
    texts = [(t or "").encode() for _, t in rows]
    seen = Counter(t[k : k + length] for t in texts for k in range(len(t) - length + 1))
    out = []
    for (i, _), t in zip(rows, texts, strict=True):
        gone = bytearray(len(t))
        for k in range(len(t) - length + 1):
            if seen[t[k : k + length]] > 1:
                gone[k : k + length] = b"\1" * length
        runs = sum(gone[k] and not (k and gone[k - 1]) for k in range(len(t)))
        out.append((i, len(t), sum(gone), runs, bytes(b for b, g in zip(t, gone, strict=True) if not g)))
    return sorted(out, key=repr)


def found(docs, length):
    return sorted(((r.doc_id, r.n_bytes, sum(s.end - s.start for s in r.removed), len(r.removed), bytes(r.kept)) for r in remove_repeats(docs, length).collect()), key=repr)


@pytest.mark.parametrize("length", [64, 200])
def test_removed_bytes_equal_those_of_all_windows(make_documents, length):
    passages = [prose(500 + k, 12 + 6 * k) for k in range(12)]
    rows = [(0, None), (1, ""), (None, passages[3]), (2, "x" * 900), (3, "ab" * 400), (4, "x" * 199), (5, "x" * 201)]
    for k in range(60):
        parts = [prose(700 + k, k % 20), passages[k % 12][k % 7 :], prose(800 + k, 9), passages[(k * 5) % 12], prose(900 + k, 5)]
        rows.append((10 + k, "".join(parts)))
    rows += [(80, rows[20][1]), (80, rows[20][1]), (81, "é" * 150), (82, "y" + rows[30][1])]
    assert found(make_documents(rows), length) == brute_force(rows, length)


def test_overlapping_copies_at_the_limit(make_documents):
    base = prose(77, 100)
    rows = [(k, prose(k, 3) + base[k * 3 : k * 3 + 195 + k] + prose(90 + k, 3)) for k in range(12)]
    assert found(make_documents(rows), 200) == brute_force(rows, 200)


def test_no_rows(make_documents):
    assert remove_repeats(make_documents([])).count() == 0

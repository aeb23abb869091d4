import random
import re

import pytest

from tripkit.llm.shingle_join import near_duplicates
from tests.llm.conftest import prose


def brute_force(rows, n, percent):
    sets = []
    for _, text in rows:
        words = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in re.findall(r"[^\x20\x09-\x0D]+", text or "")]
        width = min(n, len(words))
        sets.append({tuple(words[k : k + width]) for k in range(len(words) - width + 1)} if words else set())
    group = list(range(len(rows)))

    def find(x):
        while group[x] != x:
            x = group[x]
        return x

    for a in range(len(rows)):
        for b in range(a):
            both = len(sets[a] & sets[b])
            if both and 100 * both >= percent * len(sets[a] | sets[b]):
                group[find(a)] = find(b)
    smallest = {}
    for k, (i, _) in enumerate(rows):
        smallest[find(k)] = min(smallest.get(find(k), i), i)
    return sorted((i, len(s), smallest[find(k)]) for k, ((i, _), s) in enumerate(zip(rows, sets, strict=True)))


def edited(text, seed, edits):
    draw, words = random.Random(seed), text.split()
    for _ in range(edits):
        words[draw.randrange(len(words))] = f"w{draw.random()}"
    return " ".join(words)


@pytest.mark.parametrize(("n", "percent"), [(4, 85), (5, 80)])
def test_groups_equal_those_of_all_pairs(make_documents, odd_rows, n, percent):
    rows = [r for r in odd_rows if r[0] is not None]
    for k in range(60):  # chains of copies around the limit, and short texts
        base = prose(1000 + k, 10 + 30 * (k % 12))
        rows += [(1000 + 10 * k + j, edited(base, j, j * len(base.split()) // 100 + j % 2)) for j in range(6)]
    rows += [(2000 + k, f"{'same start of a short text ' * 2}{'tail ' * (k % 4)}") for k in range(20)]
    got = sorted(map(tuple, near_duplicates(make_documents(rows), n, percent).collect()))
    assert got == brute_force(rows, n, percent)


def test_large_group_of_near_copies(make_documents):
    base = prose(5, 300)
    rows = [(k, edited(base, k, k % 12)) for k in range(600)]
    got = sorted(map(tuple, near_duplicates(make_documents(rows), 4, 85).collect()))
    assert got == brute_force(rows, 4, 85)


def test_null_ids_and_no_rows(make_documents, odd_rows):
    assert near_duplicates(make_documents(odd_rows)).count() == len(odd_rows)
    assert near_duplicates(make_documents([])).count() == 0

import re
from collections import defaultdict

import pytest

from tripkit.llm.mixing import mix, repeat_documents
from tests.llm.conftest import prose


def water_fill(sizes, weights, epochs):
    clamped = {}
    while True:
        open_ = {s: w for s, w in weights.items() if s not in clamped}
        rest = sum(sizes.values()) - sum(clamped.values())
        targets = clamped | {s: rest * w / sum(open_.values()) for s, w in open_.items()}
        over = [s for s in open_ if targets[s] > epochs * sizes[s]]
        if not over:
            return targets
        clamped |= {s: epochs * sizes[s] for s in over}


def check(rows, epochs=3):
    sizes, taken, targets = defaultdict(int), defaultdict(int), {}
    for r in rows:
        assert 0 <= r["taken"] <= epochs * r["size"]
        sizes[r["source"]] += r["size"]
        taken[r["source"]] += r["taken"]
        targets[r["source"]] = r["target"]
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    want = water_fill(sizes, {s: 1 + k % 3 for k, s in enumerate(order)}, epochs)
    for s in sizes:
        assert targets[s] == pytest.approx(want[s])
        assert abs(taken[s] - targets[s]) <= 1
    return sizes


def test_sources_reach_their_targets(make_documents, odd_rows):
    docs = make_documents(odd_rows)
    rows = mix(docs).collect()
    assert len(rows) == len(odd_rows)
    assert sum(check(rows).values()) == sum(len(re.findall(r"[^\x20\x09-\x0D]+", t or "")) for _, t in odd_rows)
    assert sorted(rows, key=repr) == sorted(mix(docs).collect(), key=repr)


def test_a_small_source_is_clamped_and_its_excess_shared(make_documents):
    rows = [(k, prose(k, 200 if k % 4 else 2)) for k in range(400)]
    assert min(check(mix(make_documents(rows, ("tiny", "b", "c", "d"))).collect()).values()) == 200
    assert min(check(mix(make_documents(rows, ("z-tiny", "b", "c", None))).collect()).values()) == 200


def test_documents_repeat_as_often_as_the_mix_takes_them(make_documents):
    docs = make_documents([(k, prose(k, 50)) for k in range(200)])
    repeated = repeat_documents(docs)
    assert repeated.columns == docs.columns
    assert repeated.count() == pytest.approx(200, abs=4)


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_nothing_to_mix(make_documents, rows):
    assert [r.taken for r in mix(make_documents(rows)).collect()] == [0] * len(rows)
    assert repeat_documents(make_documents(rows)).count() == 0

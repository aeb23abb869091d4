import math

import numpy as np
import pytest

from tripkit.llm.neighbours import nearest
from tripkit.llm.vector_topk import top_by_inner_product

KIND = "vec_id long, embedding array<float>, score string, rank string, block int"


@pytest.fixture(scope="module")
def vectors():
    draw = np.random.default_rng(1)
    v = draw.standard_normal((3000, 24)) * 0.3 + draw.standard_normal((30, 24))[np.arange(3000) % 30] * 0.4
    v = v.astype(np.float32)
    v[100:160] = v[100]  # ties
    return v


@pytest.fixture(scope="module")
def table(spark, vectors):
    odd = [None, [], [0.0] * 24, [None] + [1.0] * 23, [math.nan] * 24, [math.inf] * 24, [1.0, 2.0]]
    rows = [(i, v.tolist(), "s", "r", 1) for i, v in enumerate(vectors)] + [(5000 + 100 * i, v, "s", "r", 1) for i, v in enumerate(odd)] + [(None, [1.0] * 24, "s", "r", 1)]
    return spark.createDataFrame(rows, KIND)


def best(scores, own, most):
    ids = np.lexsort((np.arange(len(scores)), -scores))
    return ids[ids != own][:most]


def test_top_k_equals_brute_force(table, vectors):
    whole = np.floor(256 * vectors.astype(np.float64)).astype(np.int64)
    got = {}
    for r in top_by_inner_product(table, table.where("vec_id % 50 = 0"), 5).collect():
        got[r.query_id, r["rank"]] = (r.vec_id, r.score)
    zero = 5200  # the zero vector takes part in this search
    for query in range(0, 3000, 50):
        scores = whole @ whole[query]
        ids = best(scores, query, 5)
        assert [got[query, k + 1] for k in range(5)] == [(i, scores[i]) for i in ids]
    assert {q for q, _ in got} == {*range(0, 3000, 50), zero}
    assert [got[zero, k][0] for k in range(1, 6)] == [0, 1, 2, 3, 4]


def test_neighbours_reach_the_recall(table, vectors):
    v = vectors.astype(np.float64)
    found = nearest(table, table.where("vec_id % 20 = 0"), 20).collect()
    assert len(found) == 20 * 150
    hits = 0
    for query in range(0, 3000, 20):
        own = sorted((r for r in found if r.query_id == query), key=lambda r: r["rank"])
        assert [r["rank"] for r in own] == list(range(1, 21))
        assert [(-r.score, r.vec_id) for r in own] == sorted((-r.score, r.vec_id) for r in own)
        assert all(r.score == pytest.approx(float(v[r.vec_id] @ v[query]), rel=1e-12) for r in own)
        hits += len({r.vec_id for r in own} & set(best(v @ v[query], query, 20).tolist()))
    assert hits / len(found) >= 0.9


def test_few_and_no_rows(table):
    few = table.where("vec_id < 3")
    assert top_by_inner_product(few, few, 5).count() == 6
    assert nearest(few, few, 20).count() == 6
    none = table.where("vec_id < 0")
    assert top_by_inner_product(none, none, 5).count() == nearest(none, none, 5).count() == 0
    assert nearest(few, none, 5).count() == 0

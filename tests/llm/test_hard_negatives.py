import itertools
import math

import numpy as np
import pytest

from tripkit.llm import hard_negatives as mining

KIND = "vec_id long, embedding array<float>, label int, score string, tile string, size int"


def brute_force(ids, vectors, labels, anchors):
    whole = np.floor(256 * vectors.astype(np.float64)).astype(np.int64)
    for anchor in anchors:
        at = np.flatnonzero(ids == anchor)[0]
        scores = whole @ whole[at]
        order = [i for i in np.lexsort((ids, -scores)) if i != at]
        for p in [i for i in order if labels[i] == labels[at]][:5]:
            fits = [i for i in order if labels[i] != labels[at] and 30 * scores[p] <= 100 * scores[i] <= 90 * scores[p]]
            yield from ((anchor, ids[p], rank, ids[n], scores[p], scores[n]) for rank, n in enumerate(fits[:10], 1))


@pytest.fixture(scope="module")
def clusters():
    """Vectors around 40 centres, some equal; labels 0 to 2."""
    draw = np.random.default_rng(2)
    vectors = (draw.standard_normal((40, 16))[np.arange(2400) % 40] + 0.05 * draw.standard_normal((2400, 16))).astype(np.float32)
    vectors[500:540] = vectors[500]
    return np.arange(2400), vectors, draw.integers(0, 3, 2400)


def table(spark, ids, vectors, labels):
    odd = [(None, 1), ([], 1), ([None] + [1.0] * 15, 1), ([math.nan] * 16, 1), ([math.inf] * 16, 1), ([1.0] * 16, None), ([1.0, 2.0], 1), ([0.0] * 16, 0)]
    rows = [(int(i), v.tolist(), int(label), "s", "t", 1) for i, v, label in zip(ids, vectors, labels, strict=True)]
    rows += [(None, [1.0] * 16, 1, "s", "t", 1), rows[7]]
    return spark.createDataFrame(rows + [(10_000 + 100 * k, v, label, "s", "t", 1) for k, (v, label) in enumerate(odd)], KIND)


@pytest.mark.parametrize("rows_a_tile", [256, 1 << 16])
def test_negatives_equal_brute_force(spark, clusters, monkeypatch, rows_a_tile):
    monkeypatch.setattr(mining, "TILE_ROWS", rows_a_tile)
    rows = table(spark, *clusters)
    found = mining.hard_negatives(rows, rows.where("vec_id % 100 = 0"))
    assert found.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    ids, vectors, labels = clusters
    ids, vectors, labels = np.append(ids, 10_700), np.vstack([vectors, np.zeros(16)]), np.append(labels, 0)
    assert sorted(map(tuple, found.collect())) == sorted(brute_force(ids, vectors, labels, [*range(0, 2400, 100), 10_700]))


def test_zone_maps_bar_most_blocks(spark, clusters, monkeypatch):
    monkeypatch.setattr(mining, "TILE_ROWS", 256)
    read = []
    needed = mining._needed

    def counted(blocks, searches):
        found = needed(blocks, searches)
        read.append(found.count() / (blocks.count() * blocks.select("tile").distinct().count()))
        return found

    monkeypatch.setattr(mining, "_needed", counted)
    monkeypatch.setattr(mining, "BLOCK_ROWS", 32)
    rows = table(spark, *clusters)
    mining.hard_negatives(rows, rows.where("vec_id % 100 = 0")).count()
    assert max(read) < 0.5


def test_keys_follow_a_hilbert_curve():
    cells = np.array(list(itertools.product(range(8), repeat=3)))
    keys = mining.hilbert_keys(cells, 3)
    along = cells[sorted(range(len(cells)), key=keys.__getitem__)]
    assert len(set(keys)) == 512
    assert (np.abs(np.diff(along, axis=0)).sum(axis=1) == 1).all()


def test_no_rows(spark, clusters):
    rows = table(spark, *clusters)
    assert mining.hard_negatives(rows.where("vec_id < 0"), rows).count() == 0
    assert mining.hard_negatives(rows.where("vec_id < 50"), rows.where("vec_id < 0")).count() == 0

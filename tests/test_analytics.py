"""Sketches, station graph, zones and models against exact or brute-force answers."""

from __future__ import annotations

import math
from collections import defaultdict

import numpy as np
import pytest

from tests.oracle import duckdb_rows
from tripkit.operators import graph
from tripkit.plans.shared_sql import LOADED_TRIPS_SQL


def _fact_values(tables: str, select: str) -> list[tuple]:
    return duckdb_rows(tables, LOADED_TRIPS_SQL + select)[1]


def _rank_ok(values: list[float], q: float, answer: float, err: float = 0.01) -> bool:
    n = len(values)
    at_most = sum(v <= answer for v in values) / n
    below = sum(v < answer for v in values) / n
    return at_most >= q - err and below <= q + err


def test_heavy_route_is_found_in_skewed_input(spark):
    # Made-up routes: one hot route holds a third of the rows.
    rows = [("Hot", "Spot")] * 3000 + [(f"S{i % 97}", f"E{i % 89}") for i in range(6000)]
    fact = spark.createDataFrame(rows, "start_station_name string, end_station_name string").repartition(6)
    from tripkit.operators.approx import heavy_routes

    got = {(r[0], r[1]): r[2] for r in heavy_routes(fact, report_share=0.0075, tracked=500).collect()}
    assert ("Hot", "Spot") in got
    assert abs(got[("Hot", "Spot")] - 3000) <= 3.5 * len(rows) / (0.75 * 512)  # the error bound of Spark's sketch


def _union_find(pairs, nodes):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = defaultdict(list)
    for n in nodes:
        groups[find(n)].append(n)
    return {n: (min(g), len(g)) for g in groups.values() for n in g}


def test_components_on_a_long_path(spark):
    # Made-up chain of 40 stations plus one isolated dock.
    names = [f"N{i:02d}" for i in range(40)]
    rows = [(names[i + 1], names[i]) for i in range(39)] + [("Lone", "Lone")]
    fact = spark.createDataFrame(rows, "start_station_name string, end_station_name string")
    got = {r["station"]: (r["component"], r["size"]) for r in graph.connected_components(fact).collect()}
    assert got["N39"] == ("N00", 40) and got["Lone"] == ("Lone", 1)


def _pagerank_brute(rows, d=0.85, iters=20):
    nodes = sorted({x for r in rows for x in r[:2] if x is not None})
    idx = {n: i for i, n in enumerate(nodes)}
    n = len(nodes)
    w = np.zeros((n, n))
    for s, t, c in rows:
        if s is not None and t is not None:
            w[idx[s], idx[t]] += c
    out = w.sum(axis=1)
    r = np.full(n, 1.0 / n)
    for _ in range(iters):
        dangling = r[out == 0].sum()
        flow = (r[out > 0, None] * w[out > 0] / out[out > 0, None]).sum(axis=0)
        r = (1 - d) / n + d * (flow + dangling / n)
    return dict(zip(nodes, r))

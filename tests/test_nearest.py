"""The nearest station of a position, against a comparison with all stations."""

from __future__ import annotations

import math
import random

from tests.oracle import assert_same_rows
from tripkit.operators.nearest import nearest_places
from tripkit.operators.stations import undocked_ends
from tripkit.plans import stations as st


def metres(a, b):
    (p, q), (r, s) = (tuple(map(math.radians, x)) for x in (a, b))
    h = math.sin((r - p) / 2) ** 2 + math.cos(p) * math.cos(r) * math.sin((s - q) / 2) ** 2
    return 2 * 6_371_000 * math.asin(math.sqrt(min(1.0, h)))


def test_jobs_match_sql(spark, sf_odd):
    assert_same_rows(st.locate_undocked_ends(spark, sf_odd), sf_odd, st.LOCATE_UNDOCKED_ENDS_SQL, digits=5)


def test_nearest_of_all_places_at_every_distance(spark):
    # Made-up places: a dense town, some far away, and pairs at one position.
    rnd = random.Random(5)
    places = [(f"t{i}", 40.7 + rnd.gauss(0, 0.02), -74 + rnd.gauss(0, 0.02)) for i in range(150)]
    places += [("north", 89.99, 10.0), ("east", 0.0, 179.999), ("b", -33.9, 18.4), ("a", -33.9, 18.4)]
    positions = [(40.7 + rnd.gauss(0, 0.03), -74 + rnd.gauss(0, 0.03)) for _ in range(60)]
    positions += [(89.99, -170.0), (0.0, -179.999), (-33.9, 18.4), (-40.7, 106.0), (10.0, 0.0), (0.0, 0.0), (places[0][1], places[0][2])]
    odd = [(None, 1.0), (1.0, None), (float("nan"), 1.0), (float("inf"), 1.0)]
    kind = "place string, place_lat double, place_lng double"
    given = spark.createDataFrame(positions + positions[:3] + odd, "lat double, lng double")
    found = {(r.lat, r.lng): (r.place, r.metres) for r in nearest_places(given, spark.createDataFrame([*places, ("lost", None, 1.0)], kind)).collect()}
    assert set(found) == set(positions)
    for position, (place, distance) in found.items():
        best, name = min((round(metres(position, (lat, lng)), 4), name) for name, lat, lng in places)
        assert place == name and abs(distance - best) < 0.01
    assert nearest_places(given, spark.createDataFrame([], kind)).isEmpty()


def test_no_station_at_all(spark):
    columns = "start_station_name string, start_lat double, start_lng double, end_station_name string, end_lat double, end_lng double, started_at timestamp, ended_at timestamp"
    fact = spark.createDataFrame([(None, 40.7, -74.0, None, 40.8, -74.1, None, None)] * 2 + [(None, 40.7, -74.0, "Elm", 40.8, -74.1, None, None)], columns)
    assert [tuple(r) for r in undocked_ends(fact).collect()] == [(None, None, 40.8, -74.1, None, None)] * 2

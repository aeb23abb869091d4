"""Column helpers on small made-up rows: names, cities, area box, row key."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tripkit.functions.area import in_service_area
from tripkit.functions.keys import row_key_text
from tripkit.functions.names import city_of
from tripkit.operators.stations import name_variants, normalized_name


def test_name_variants_ignore_case_and_surrounding_blanks(spark):
    # Made-up station names: spaces, a tab, a no-break space and upper case around one dock.
    names = [("Alder St",), (" Alder St",), ("ALDER ST\t",), ("Alder St\u00a0",), ("Birch Ave",), (None,)]
    df = spark.createDataFrame(names, "station string")
    trips = spark.createDataFrame([(a, None) for (a,) in names] + [("Alder St", "ALDER ST\t"), ("Birch Ave", " Alder St")], "start_station_name string, end_station_name string")
    out = {r["norm"]: (r["variants"], r["trips"]) for r in name_variants(trips).collect()}
    assert out == {"alder st": (sorted([" Alder St", "ALDER ST\t", "Alder St", "Alder St\u00a0"]), 6)}
    norm = df.select(normalized_name(F.col("station")).alias("n")).collect()
    assert [r["n"] for r in norm][:4] == ["alder st"] * 4


def test_city_from_base_name(spark):
    paths = [("landing/2019/JC-201901-tripdata.csv",), ("landing/JC/201901-tripdata.csv",), ("JC.csv",), ("x/y.csv",)]
    got = [r[0] for r in spark.createDataFrame(paths, "p string").select(city_of(F.col("p"))).collect()]
    assert got == ["JC", "NYC", "JC", "NYC"]


def test_area_edges_are_inside_and_nan_is_out(spark):
    rows = [(40.5, -74.3, 40.92, -73.68), (40.4999, -74.0, 40.7, -74.0), (float("nan"), -74.0, 40.7, -74.0), (None, -74.0, 40.7, -74.0)]
    df = spark.createDataFrame(rows, "start_lat double, start_lng double, end_lat double, end_lng double")
    assert [r[0] for r in df.select(F.coalesce(in_service_area(), F.lit(False))).collect()] == [True, False, False, False]


def test_key_text_has_microseconds_and_no_separator(spark):
    t = dt.datetime(2019, 1, 5, 8, 0, 0, 123000)
    rows = [(t, None, 40.75), (None, t, 40.75)]
    df = spark.createDataFrame(rows, "started_at timestamp, ended_at timestamp, start_lat double")
    texts = [r[0] for r in df.select(row_key_text()).collect()]
    assert texts == ["2019-01-05 08:00:00.12300040.75", "2019-01-05 08:00:00.12300040.75"]

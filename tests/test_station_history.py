"""Station analyses over time: openings, ages, ids, relocations, forecasts, heat shifts."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_same_rows
from tripkit.operators import heat, stations
from tripkit.plans import heatmaps as hm
from tripkit.plans import quality as ql
from tripkit.plans import stations as st


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (st.station_expansion, st.STATION_EXPANSION_SQL),
        (st.rider_age_by_station, st.RIDER_AGE_BY_STATION_SQL),
        (st.station_id_crosswalk, st.STATION_ID_CROSSWALK_SQL),
        (st.bike_relocations, st.BIKE_RELOCATIONS_SQL),
        (hm.heat_month_comparison, hm.HEAT_MONTH_COMPARISON_SQL),
        (st.station_bikes_needed, st.STATION_BIKES_NEEDED_SQL),
        (st.build_trip_mart, st.BUILD_TRIP_MART_SQL),
        (ql.unusual_days, ql.UNUSUAL_DAYS_SQL),
    ],
)
def test_jobs_match_sql(spark, sf_odd, job, sql):
    assert_same_rows(job(spark, sf_odd), sf_odd, sql)


def at(day, hour=8):
    return dt.datetime(2019, 1, day, hour)


def test_moves_between_trips_across_days_and_months(spark):
    # Made-up trips: (bike, start, stop, start station, end station).
    rows = [
        (1, at(1), at(1, 9), 10, 20),
        (1, at(1, 10), at(1, 11), 30, 40),  # moved from 20 to 30 within the day
        (1, at(5), at(5, 9), 40, 50),  # stayed at 40
        (1, dt.datetime(2019, 2, 1), None, 60, None),  # moved from 50 to 60, counts in February
        (1, dt.datetime(2019, 2, 2), None, 70, 70),  # where the last trip ended isn't known
        (2, at(1), at(1, 9), 10, 20),  # another bike with a single trip
        (None, at(2), at(2), 1, 2),
        (1, None, at(2), 1, 2),
    ]
    kind = "bikeid long, starttime timestamp, stoptime timestamp, start_station_id int, end_station_id int"
    trips = spark.createDataFrame(rows, kind)
    want = [(2019, 1, 20, 0, 1, -1), (2019, 1, 30, 1, 0, 1), (2019, 2, 50, 0, 1, -1), (2019, 2, 60, 1, 0, 1)]
    assert sorted(map(tuple, stations.bike_relocations(trips).collect())) == want
    assert sorted(map(tuple, stations.bike_relocations(trips.union(trips)).collect())) == want


def test_every_id_belongs_to_one_name(spark):
    # Made-up ids and names; id 2 is used equally often with two names.
    columns = "start_station_id {0}, start_station_name string, end_station_id {0}, end_station_name string"
    legacy = spark.createDataFrame([(1, "Elm ", 1, "elm"), (1, "Oak", 2, "Oak"), (2, "Elm", None, "Elm"), (3, None, 10, "ELM")], columns.format("int"))
    modern = spark.createDataFrame([("5.1", "ELM", "7.2", "Fir")], columns.format("string"))
    found = {r.station: (r.legacy_ids, r.modern_ids) for r in stations.id_crosswalk(legacy, modern).collect()}
    assert found == {"elm": ([1, 2, 10], ["5.1"]), "fir": ([], ["7.2"])}


def test_median_of_an_even_number_of_riders(spark):
    rows = [(2019, "Elm", born) for born in (1980, 1980, 1989, 1990)] + [(2019, "Oak", 1969), (2019, None, 1970), (None, "Elm", 1970), (2019, "Elm", None)]
    fact = spark.createDataFrame(rows, "year long, start_station_name string, birth_year long")
    found = {r.start_station_name: (r.median_age, r.trips) for r in stations.rider_age_by_station(fact).collect()}
    assert found == {"Elm": (34.5, 4), "Oak": (50.0, 1)}


def test_no_trip_before_its_station_opened(spark, sf_odd):
    for r in st.station_expansion(spark, sf_odd).collect():
        assert (r.open_year, r.open_month) <= (r.year, r.month) and r.stations <= r.trips


def test_swapped_months_flip_the_change(spark):
    rows = [(2019, 1, 40.7101, -74.0)] * 4 + [(2019, 1, 40.75, -74.0)] + [(2020, 2, 40.7109, -74.0)] * 2 + [(2020, 3, 40.7, -74.0)]
    fact = spark.createDataFrame(rows, "year long, month long, start_lat double, start_lng double")

    def compared(before, after):
        return {r.lat_cell: tuple(r)[2:] for r in heat.compare_months(fact, before, after).collect()}

    found = compared((2019, 1), (2020, 2))
    assert found == {40710: (4, 2, 1.0, 1.0, 0.0), 40750: (1, 0, 0.25, 0.0, -0.25)}
    assert compared((2020, 2), (2019, 1)) == {cell: (b, a, wb, wa, -change) for cell, (a, b, wa, wb, change) in found.items()}
    assert compared((2019, 1), (2021, 1))[40710] == (4, 0, 1.0, 0.0, -1.0)


def test_forecast_uses_earlier_days_only_and_beats_the_previous_day(spark, sf_odd):
    trips = st.loaded_trips(spark, sf_odd)
    whole = stations.flow_forecast(trips, "2020-01-01", "2020-12-31")
    until = stations.flow_forecast(trips.filter("coalesce(greatest(started_at, ended_at) < '2020-06-01', true)"), "2020-01-01", "2020-06-01")
    columns = ["day", "station", "departures_forecast", "arrivals_forecast"]
    past = F.col("day") == "2020-05-31"
    known = whole.filter(past).select(*columns).exceptAll(until.filter(past).select(*columns))
    assert known.isEmpty()
    rows = {(r.station, r.day): r for r in whole.collect()}
    for side in ("departures", "arrivals"):
        error = naive = expected = actual = 0
        for (station, day), r in rows.items():
            last = rows.get((station, day - dt.timedelta(1)))
            error += (r[side] - r[f"{side}_forecast"]) ** 2
            naive += (r[side] - (last[side] if last else 0)) ** 2
            expected, actual = expected + r[f"{side}_forecast"], actual + r[side]
        assert error <= 0.75 * naive and abs(expected - actual) <= 0.2 * actual


def test_bikes_and_docks_for_one_day(spark):
    # Made-up trips of one morning: two bikes leave Elm at once before one comes back; Oak fills up.
    rows = [("Elm", at(1, 7), "Oak", at(1, 8)), ("ELM ", at(1, 7), "Oak", at(1, 9)), ("Oak", at(1, 10), "Elm", at(1, 11)), ("Oak", at(1, 10), "Elm", at(1, 11)), (None, at(1), "Elm", None)]
    fact = spark.createDataFrame(rows, "start_station_name string, started_at timestamp, end_station_name string, ended_at timestamp")
    found = {r.station: tuple(r)[2:] for r in stations.bikes_needed(fact).collect()}
    assert found == {"elm": (2, 1, 2, 0), "oak": (1, 2, 0, 2)}


def test_every_station_of_the_mart_is_in_its_table(spark, sf_odd, scratch_dir):
    trips = st.build_trip_mart(spark, sf_odd, scratch_dir)
    known = [r.station for r in spark.read.parquet(f"{scratch_dir}/stations").collect()]
    named = {r[0] for r in trips.select("start_station").union(trips.select("end_station")).distinct().collect()} - {None}
    assert named == set(known) and len({name.strip().lower() for name in known}) == len(known)

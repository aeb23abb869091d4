"""Heat maps, feed-quality and station jobs agree with their reference SQL."""

from __future__ import annotations

import pytest

from tests.oracle import assert_same_rows
from tripkit.plans import heatmaps as h
from tripkit.plans import quality as q
from tripkit.plans import stations as s

CASES = [
    (h.heat_weight_by_month, h.HEAT_WEIGHT_BY_MONTH_SQL),
    (h.monthly_heatmap_layers, h.MONTHLY_HEATMAP_LAYERS_SQL),
    (h.heat_end_cells, h.HEAT_END_CELLS_SQL),
    (h.heat_grid_cells, h.HEAT_GRID_CELLS_SQL),
    (h.heat_cells_by_year, h.HEAT_CELLS_BY_YEAR_SQL),
    (q.dropped_trip_reasons, q.DROPPED_TRIP_REASONS_SQL),
    (q.quarantine_invalid_trips, q.QUARANTINE_INVALID_TRIPS_SQL),
    (q.cross_year_trips, q.CROSS_YEAR_TRIPS_SQL),
    (q.duplicate_trip_report, q.DUPLICATE_TRIP_REPORT_SQL),
    (q.key_collision_report, q.KEY_COLLISION_REPORT_SQL),
    (q.redelivered_trips, q.REDELIVERED_TRIPS_SQL),
    (q.column_null_profile, q.COLUMN_NULL_PROFILE_SQL),
    (q.city_monthly_volume, q.CITY_MONTHLY_VOLUME_SQL),
    (s.station_name_variants, s.STATION_NAME_VARIANTS_SQL),
    (s.station_coordinate_variants, s.STATION_COORDINATE_VARIANTS_SQL),
    (s.station_directory, s.STATION_DIRECTORY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_job_matches_sql(spark, sf_small, sf_odd, job, sql, which):
    tables = sf_small if which == "small" else sf_odd
    assert_same_rows(job(spark, tables), tables, sql)


def test_month_weights_peak_at_one(spark, sf_odd):
    df = h.heat_weight_by_month(spark, sf_odd)
    peaks = df.groupBy("batch_year", "month").max("weight").collect()
    assert peaks and all(abs(r[2] - 1.0) < 1e-12 for r in peaks)
    assert df.filter("weight <= 0 OR weight > 1").count() == 0


@pytest.mark.parametrize(
    "job,sql",
    [(q.weekday_hour_profile, q.WEEKDAY_HOUR_PROFILE_SQL), (q.fast_trip_report, q.FAST_TRIP_REPORT_SQL)],
    ids=["weekday_hour_profile", "fast_trip_report"],
)
def test_added_reports_match_sql(spark, sf_odd, job, sql):
    assert_same_rows(job(spark, sf_odd), sf_odd, sql)

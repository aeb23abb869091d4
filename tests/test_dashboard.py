"""Dashboard reports agree with their reference SQL on small and odd tables."""

from __future__ import annotations

import pytest

from tests.oracle import assert_same_rows
from tripkit.plans import dashboard as d

CASES = [
    (d.total_trips, d.TOTAL_TRIPS_SQL),
    (d.avg_trip_minutes, d.AVG_TRIP_MINUTES_SQL),
    (d.monthly_trip_volume, d.MONTHLY_TRIP_VOLUME_SQL),
    (d.peak_months, d.PEAK_MONTHS_SQL),
    (d.monthly_change, d.MONTHLY_CHANGE_SQL),
    (d.monthly_yoy_change, d.MONTHLY_YOY_CHANGE_SQL),
    (d.top_start_stations, d.TOP_START_STATIONS_SQL),
    (d.top_end_stations, d.TOP_END_STATIONS_SQL),
    (d.top_routes, d.TOP_ROUTES_SQL),
    (d.top_stations_per_month, d.TOP_STATIONS_PER_MONTH_SQL),
    (d.usertype_share, d.USERTYPE_SHARE_SQL),
    (d.member_casual_share, d.MEMBER_CASUAL_SHARE_SQL),
    (d.gender_share, d.GENDER_SHARE_SQL),
    (d.age_distribution, d.AGE_DISTRIBUTION_SQL),
    (d.age_gender_distribution, d.AGE_GENDER_DISTRIBUTION_SQL),
    (d.station_flow_balance, d.STATION_FLOW_BALANCE_SQL),
    (d.round_trip_share, d.ROUND_TRIP_SHARE_SQL),
    (d.daily_trip_volume, d.DAILY_TRIP_VOLUME_SQL),
    (d.member_share_by_month, d.MEMBER_SHARE_BY_MONTH_SQL),
    (d.rideable_type_share, d.RIDEABLE_TYPE_SHARE_SQL),
    (d.duration_by_usertype, d.DURATION_BY_USERTYPE_SQL),
    (d.monthly_active_stations, d.MONTHLY_ACTIVE_STATIONS_SQL),
    (d.duration_histogram, d.DURATION_HISTOGRAM_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_report_matches_sql(spark, sf_small, sf_odd, job, sql, which):
    tables = sf_small if which == "small" else sf_odd
    assert_same_rows(job(spark, tables), tables, sql)


def test_shares_sum_to_one(spark, sf_odd):
    rows = d.member_casual_share(spark, sf_odd).groupBy("year").sum("share").collect()
    assert rows and all(abs(r[1] - 1.0) < 1e-9 for r in rows)

"""Property checks of the area filter and its audit on generated trips."""

from __future__ import annotations

import math
import os

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tripkit.schemas import LEGACY_TABLE, MODERN_TABLE
from tripkit.session import read_trip_tables
from tripkit.sources import lake

# Latitudes and longitudes around the service-area edges, plus NULL, NaN and zero.
LATS = st.sampled_from([None, math.nan, 0.0, 40.4999, 40.5, 40.7, 40.92, 40.9201])
LNGS = st.sampled_from([None, math.nan, 0.0, -74.3001, -74.3, -73.9, -73.68, -73.6799])


def _inside(lat, lng):
    return lat is not None and lng is not None and 40.5 <= lat <= 40.92 and -74.3 <= lng <= -73.68


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    legacy=st.lists(st.tuples(LATS, LNGS, LATS, LNGS, st.sampled_from([2019, 2020])), max_size=25),
    modern=st.lists(st.tuples(LATS, LNGS, LATS, LNGS), max_size=25),
)
def test_audit_counts_match_a_plain_filter(spark, tmp_path_factory, legacy, modern):
    folder = str(tmp_path_factory.mktemp("tables"))
    legacy_rows = [
        (None, None, None, None, "A", a, b, None, "B", c, d, None, None, None, None, year, f"x/{year}.csv")
        for a, b, c, d, year in legacy
    ]
    modern_rows = [
        (f"{i:016x}", None, None, None, "A", None, "B", None, a, b, c, d, None, 2020, "x/m.csv")
        for i, (a, b, c, d) in enumerate(modern)
    ]
    spark.createDataFrame(legacy_rows, LEGACY_TABLE).write.parquet(os.path.join(folder, "legacy_trips.parquet"))
    spark.createDataFrame(modern_rows, MODERN_TABLE).write.parquet(os.path.join(folder, "modern_trips.parquet"))
    feeds = read_trip_tables(spark, folder)
    years = lake.batch_years(*feeds)
    if not years:
        return
    audit = lake.ingest(*feeds, os.path.join(folder, "lake"), years)
    expected: dict[int, list[int]] = {}
    for a, b, c, d, year in legacy:
        expected.setdefault(year, [0, 0])
        expected[year][0] += 1
        expected[year][1] += _inside(a, b) and _inside(c, d)
    for a, b, c, d in modern:
        expected.setdefault(2020, [0, 0])
        expected[2020][0] += 1
        expected[2020][1] += _inside(a, b) and _inside(c, d)
    for year, (read, kept) in expected.items():
        assert audit[year] == {"rows_read": read, "rows_kept": kept, "rows_dropped": read - kept}
    assert lake.read_lake(spark, os.path.join(folder, "lake")).count() == sum(k for _, k in expected.values())

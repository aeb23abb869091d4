"""Physical plans: filters reach the scans, merges prune partitions, no Python in reports."""

from __future__ import annotations

import contextlib
import io
import os

import pytest

from tripkit.operators.fact import merge_new
from tripkit.plans import dashboard, heatmaps, quality, stations
from tripkit.session import read_trip_tables
from tripkit.sources import lake, warehouse


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize(
    "job",
    [
        dashboard.monthly_trip_volume,
        dashboard.top_routes,
        dashboard.station_flow_balance,
        heatmaps.heat_weight_by_month,
        quality.redelivered_trips,
        stations.station_directory,
    ],
    ids=lambda j: j.__name__,
)
def test_reports_push_the_area_filter_and_stay_in_the_jvm(spark, sf_small, job):
    plan = _plan(job(spark, sf_small))
    assert "GreaterThanOrEqual(start_station_latitude,40.5)" in plan
    assert "LessThanOrEqual(end_lng,-73.68)" in plan
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas"):
        assert python_node not in plan


def test_scans_read_only_needed_columns(spark, sf_small):
    plan = _plan(dashboard.total_trips(spark, sf_small))
    assert "usertype" not in plan.split("ReadSchema:")[1].split("\n")[0]


def test_merge_scans_only_candidate_partitions_and_the_key(spark, sf_small, scratch_dir):
    legacy, modern = read_trip_tables(spark, sf_small)
    root = os.path.join(scratch_dir, "lake")
    lake.ingest(legacy, modern, root, [2019, 2020])
    warehouse.ensure_fact_table(spark, "plan_check", location=os.path.join(scratch_dir, "fact"))
    warehouse.load_batch(spark, root, "plan_check", 2019)
    staged = warehouse.stage_batch(spark, root, 2020)
    plan = _plan(merge_new(staged, warehouse.keys_that_can_match(spark, "plan_check", staged)))
    fact_scan = plan[plan.index("Scan parquet spark_catalog.default.plan_check"):]
    assert "PartitionFilters: [(start_date" in fact_scan and "isnull(start_date" in fact_scan
    assert "ReadSchema: struct<unique_row_id:binary>" in fact_scan
    assert "LeftAnti" in plan

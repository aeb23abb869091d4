"""Loads into a lake and table that outlast a run: any order, stops, archive folders, dashboards."""

from __future__ import annotations

import os
from collections import Counter

import pytest

from tests.oracle import assert_same_rows
from tripkit.plans import dashboard
from tripkit.sources import lake, warehouse


def rows_of(df):
    return Counter(map(tuple, df.collect()))


@pytest.fixture
def fact(spark, scratch_dir):
    table = "lasting_" + os.path.basename(scratch_dir).replace("-", "_")
    warehouse.ensure_fact_table(spark, table, location=os.path.join(scratch_dir, "fact"))
    return table


def lay_out(spark, sf_dir, folder, subfolder):
    """Write each archive of the table as a file in a subfolder of its own."""
    for k, row in enumerate(spark.read.parquet(f"{sf_dir}/tripdata_archives.parquet").orderBy("path").collect()):
        own = f"{folder}/{subfolder}{k}"
        os.makedirs(own)
        with open(f"{own}/{os.path.basename(row.path)}", "wb") as out:
            out.write(row.content)


def test_reports_read_the_stored_table_only(spark, sf_odd, fact):
    assert_same_rows(dashboard.refresh_dashboard(spark, sf_odd), sf_odd, dashboard.REFRESH_DASHBOARD_SQL)
    dashboard.loaded_trips(spark, sf_odd).limit(50).write.insertInto(fact)
    given = dashboard.refresh_dashboard(spark, "no such folder", fact)
    assert given.where("figure = 'total_trips'").first().value == 50
    spark.conf.set(dashboard.FACT_TABLE, fact)
    try:
        assert dashboard.total_trips(spark, "no such folder").first().trips == 50
    finally:
        spark.conf.unset(dashboard.FACT_TABLE)

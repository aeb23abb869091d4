"""Lake and fact-table jobs: results, reruns, restarts and file layout."""

from __future__ import annotations

import datetime as dt
import glob
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F
from tripkit.operators.fact import stage
from tripkit.plans import lake as lk
from tripkit.schemas import FACT_COLUMNS
from tripkit.session import read_trip_tables
from tripkit.sources import lake, warehouse


def _data_files(folder: str) -> list[str]:
    return [p for p in glob.glob(os.path.join(folder, "*")) if os.path.basename(p).startswith("part-")]


def test_ingest_audit_adds_up_and_rerun_replaces(spark, sf_odd, scratch_dir):
    legacy, modern = read_trip_tables(spark, sf_odd)
    root = os.path.join(scratch_dir, "lake")
    years = lake.batch_years(legacy, modern)
    first = lake.ingest(legacy, modern, root, years)
    n1 = lake.read_lake(spark, root).count()
    again = lake.ingest(legacy, modern, root, [years[0]])
    assert lake.read_lake(spark, root).count() == n1
    assert again[years[0]] == first[years[0]]
    for year, counts in first.items():
        assert counts["rows_read"] == counts["rows_kept"] + counts["rows_dropped"]
        got = legacy.filter(f"batch_year = {year}").count() + modern.filter(f"batch_year = {year}").count()
        assert counts["rows_read"] == got
    assert sum(c["rows_kept"] for c in first.values()) == n1


def test_compaction_leaves_one_file_per_batch(spark, sf_small, scratch_dir):
    legacy, modern = read_trip_tables(spark, sf_small)
    root = os.path.join(scratch_dir, "lake")
    audit = lake.ingest(legacy, modern, root, lake.batch_years(legacy, modern), files=3)
    before = Counter(map(tuple, lake.read_lake(spark, root).collect()))
    years = sorted(audit)
    untouched = _data_files(lake.batch_path(root, years[-1]))
    lk.compact_lake(spark, root, years[:1], os.path.join(scratch_dir, "staging"))
    assert len(_data_files(lake.batch_path(root, years[0]))) == 1
    assert _data_files(lake.batch_path(root, years[-1])) == untouched
    assert Counter(map(tuple, lake.read_lake(spark, root).collect())) == before


def test_compacted_batch_is_written_without_a_shuffle(spark, scratch_dir):
    rows = [(k % 5, f"Dock {k % 7}", k) for k in range(1000)]
    batch = spark.createDataFrame(rows, "gender int, start_station_name string, tripduration long").repartition(4)
    root = os.path.join(scratch_dir, "lake")
    batch.write.parquet(lake.batch_path(root, 2019))
    spark.sparkContext.setJobGroup(root, "compaction")
    try:
        lk.compact_lake(spark, root, [2019], os.path.join(scratch_dir, "staging"))
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    tracker = spark.sparkContext.statusTracker()
    stages = [s for job in tracker.getJobIdsForGroup(root) for s in tracker.getJobInfo(job).stageIds]
    assert len(stages) == 2  # the copy, and the one file
    got = lake.read_batch(spark, root, 2019).select("gender", "start_station_name", "tripduration")
    assert Counter(map(tuple, got.collect())) == Counter(rows)
    assert len(_data_files(lake.batch_path(root, 2019))) == 1


def test_fact_compaction_rewrites_only_scattered_dates(spark, scratch_dir):
    where, table = os.path.join(scratch_dir, "fact"), "scattered_check"
    warehouse.ensure_fact_table(spark, table, location=where)
    times = [dt.datetime(2019, 5, 1 + k % 3, 8, k) for k in range(30)] + [None] * 4
    trips = spark.createDataFrame([(t, 40.7) for t in times], "started_at timestamp, start_lat double").withColumn("ended_at", F.col("started_at"))
    rows = stage(trips).select(*FACT_COLUMNS)
    rows.coalesce(1).write.insertInto(table)
    again = rows.where("start_date = DATE'2019-05-02' OR start_date IS NULL")
    again.coalesce(1).write.insertInto(table)
    files = {os.path.basename(p): _data_files(p) for p in glob.glob(os.path.join(where, "start_date=*"))}
    assert sorted(map(len, files.values())) == [1, 1, 2, 2]
    warehouse.compact_partitions(spark, table, os.path.join(scratch_dir, "staging"))
    for day, before in files.items():
        after = _data_files(os.path.join(where, day))
        assert len(after) == 1 and (after == before) == (len(before) == 1)
    assert Counter(map(tuple, spark.table(table).select(*FACT_COLUMNS).collect())) == Counter(map(tuple, rows.unionAll(again).collect()))


def test_load_skips_keys_stored_under_another_date(spark, scratch_dir):
    table, noon = "other_date_check", dt.datetime(2019, 5, 1, 12)
    warehouse.ensure_fact_table(spark, table, location=os.path.join(scratch_dir, "fact"))
    # Start and end are joined without a separator, so a lone end has the key of a lone start.
    first = [(None, noon, 40.7), (None, None, 40.7)]
    second = [(noon, None, 40.7), (None, None, 40.7), (noon, noon, 40.7), (noon + dt.timedelta(1), None, 40.7)]
    schema = "started_at timestamp, ended_at timestamp, start_lat double"
    assert warehouse.append_new(spark, table, stage(spark.createDataFrame(first, schema))) == 2
    assert warehouse.append_new(spark, table, stage(spark.createDataFrame(second, schema))) == 2


def test_stopped_load_is_completed_from_its_journal(spark, sf_odd, scratch_dir):
    legacy, modern = read_trip_tables(spark, sf_odd)
    root = os.path.join(scratch_dir, "lake")
    lake.ingest(legacy, modern, root, [2019])
    staged = warehouse.stage_batch(spark, root, 2019).select(*FACT_COLUMNS)
    expected = Counter(map(tuple, staged.collect()))
    table, journal = "journal_check", os.path.join(scratch_dir, "journal")
    warehouse.ensure_fact_table(spark, table, location=os.path.join(scratch_dir, "fact"))
    # As a stop leaves it: all new rows journalled, one copy of each repeated row appended.
    staged.write.parquet(journal)
    staged.distinct().limit(500).write.insertInto(table)
    assert warehouse.load_batch(spark, root, table, 2019, journal=journal) == sum(expected.values())
    assert Counter(map(tuple, spark.table(table).select(*FACT_COLUMNS).collect())) == expected


def test_compaction_restores_a_batch_from_its_copy(spark, sf_small, scratch_dir):
    legacy, modern = read_trip_tables(spark, sf_small)
    root, staging = os.path.join(scratch_dir, "lake"), os.path.join(scratch_dir, "staging")
    lake.ingest(legacy, modern, root, [2019])
    rows = lake.read_batch(spark, root, 2019).drop("batch_year")
    expected = Counter(map(tuple, rows.collect()))
    rows.write.parquet(f"{staging}/batch_year=2019")
    # As a stop during the rewrite leaves it: the batch folder holds no rows.
    spark.createDataFrame([], lake.LAKE_FILE).write.mode("overwrite").parquet(lake.batch_path(root, 2019))
    lk.compact_lake(spark, root, [2019], staging)
    assert Counter(map(tuple, lake.read_batch(spark, root, 2019).drop("batch_year").collect())) == expected

"""Streaming jobs: final results equal the batch rules, restarts lose nothing."""

from __future__ import annotations

import os
from collections import Counter

import pytest

from tests.oracle import assert_same_rows
from tripkit.plans.dashboard import loaded_trips
from tripkit.schemas import LEGACY_TABLE, MODERN_TABLE
from tripkit.sources import warehouse
from tripkit.streaming import jobs
from tripkit.streaming import trips as st


@pytest.mark.parametrize(
    "job,sql",
    [
        (jobs.streaming_ingest, jobs.STREAMING_INGEST_SQL),
        (jobs.streaming_monthly_volume, jobs.STREAMING_MONTHLY_VOLUME_SQL),
        (jobs.streaming_hourly_starts, jobs.STREAMING_HOURLY_STARTS_SQL),
        (jobs.streaming_station_departures, jobs.STREAMING_STATION_DEPARTURES_SQL),
        (jobs.streaming_filter_audit, jobs.STREAMING_FILTER_AUDIT_SQL),
    ],
    ids=lambda x: getattr(x, "__name__", "sql"),
)
def test_stream_matches_sql(spark, sf_odd, job, sql):
    assert_same_rows(job(spark, sf_odd), sf_odd, sql)


def test_upsert_holds_each_loaded_key_once(spark, sf_odd):
    fact = jobs.streaming_fact_upsert(spark, sf_odd)
    keys = loaded_trips(spark, sf_odd).select("unique_row_id").distinct()
    assert fact.count() == keys.count()
    assert fact.select("unique_row_id").distinct().count() == fact.count()
    assert fact.join(keys, "unique_row_id", "left_anti").count() == 0


def _split_feed(spark, sf_dir, landing, parts):
    """Copy each trip table into ``parts`` files, as if it had arrived in pieces."""
    for name, schema in (("legacy_trips", LEGACY_TABLE), ("modern_trips", MODERN_TABLE)):
        df = spark.read.schema(schema).parquet(os.path.join(sf_dir, f"{name}.parquet"))
        out = os.path.join(landing, f"{name}_parts")
        df.repartition(parts).write.mode("overwrite").parquet(out)
        for i, path in enumerate(sorted(p for p in os.listdir(out) if p.endswith(".parquet"))):
            os.link(os.path.join(out, path), os.path.join(landing, f"{name}-{i:03d}.parquet"))


def test_restart_resumes_running_counts_and_upsert(spark, sf_odd, scratch_dir):
    landing = os.path.join(scratch_dir, "landing")
    pieces = os.path.join(scratch_dir, "pieces")
    os.makedirs(landing)
    _split_feed(spark, sf_odd, pieces, 4)
    files = sorted(f for f in os.listdir(pieces) if f.endswith(".parquet"))
    first, rest = files[::2], files[1::2]
    for f in first:
        os.link(os.path.join(pieces, f), os.path.join(landing, f))

    out, ckpt = os.path.join(scratch_dir, "monthly"), os.path.join(scratch_dir, "ckpt")
    table = "stream_restart_check"
    warehouse.ensure_fact_table(spark, table, location=os.path.join(scratch_dir, "fact"))
    fact_ckpt = os.path.join(scratch_dir, "fact-ckpt")

    def run():
        legacy, modern = st.feed_streams(spark, landing, max_files=1)
        counts = st.running_table(spark, st.monthly_counts(st.kept_stream(legacy, modern)), out, ckpt)
        legacy, modern = st.feed_streams(spark, landing, max_files=1)
        cleaned = st.to_lake_columns(st.drop_identifiers(st.kept_stream(legacy, modern)))
        st.upsert_stream(spark, cleaned, table, fact_ckpt)
        return counts

    run()
    for f in rest:  # the remaining files land after a stop
        os.link(os.path.join(pieces, f), os.path.join(landing, f))
    counts = run()
    assert_same_rows(counts, sf_odd, jobs.STREAMING_MONTHLY_VOLUME_SQL)
    fact_rows = Counter(map(tuple, spark.table(table).collect()))
    run()  # nothing new: a rerun changes nothing
    assert Counter(map(tuple, spark.table(table).collect())) == fact_rows
    assert spark.table(table).count() == loaded_trips(spark, sf_odd).select("unique_row_id").distinct().count()


def test_stream_audit_adds_up(spark, sf_odd, scratch_dir):
    legacy, modern = st.feed_streams(spark, sf_odd)
    root = os.path.join(scratch_dir, "lake")
    audit = st.ingest_stream(legacy, modern, root, os.path.join(scratch_dir, "ckpt"))
    read = sum(a["rows_read"] for a in audit)
    kept = sum(a["rows_kept"] for a in audit)
    tables = [spark.read.parquet(os.path.join(sf_odd, f"{t}.parquet")).count() for t in ("legacy_trips", "modern_trips")]
    assert read == sum(tables)
    assert kept == spark.read.parquet(root).count()
    assert all(a["rows_dropped"] == a["rows_read"] - a["rows_kept"] for a in audit)


def test_a_later_run_adds_only_new_files(spark, sf_odd, scratch_dir):
    landing, waiting = os.path.join(scratch_dir, "landing"), os.path.join(scratch_dir, "waiting")
    os.makedirs(landing)
    os.makedirs(waiting)
    _split_feed(spark, sf_odd, waiting, 2)
    runs = []
    for part in ("000", "001", "002"):  # nothing new arrives before the third run
        for name in ("legacy_trips", "modern_trips"):
            source = os.path.join(waiting, f"{name}-{part}.parquet")
            if os.path.exists(source):
                os.link(source, os.path.join(landing, f"{name}-{part}.parquet"))
        lake = jobs.streaming_ingest(spark, landing, f"{scratch_dir}/ingest")
        months = jobs.streaming_monthly_volume(spark, landing, f"{scratch_dir}/months")
        runs.append((lake.count(), months.agg({"trips": "sum"}).first()[0]))
    assert runs[0] < runs[1] == runs[2]
    assert_same_rows(lake, sf_odd, jobs.STREAMING_INGEST_SQL)
    assert_same_rows(months, sf_odd, jobs.STREAMING_MONTHLY_VOLUME_SQL)

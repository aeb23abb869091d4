"""Streaming jobs over the trip tables of a folder, run until caught up.

Each job reads the folder's trip tables as streams (``availableNow``
trigger: process everything present, then stop; a scheduled rerun picks up
new files from the checkpoint) and returns the resulting table. Table and checkpoint
lie in ``folder``: give the same one again to go on where the last run ended. Without
it, a run starts afresh.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripkit.operators.clean import drop_identifiers, to_lake_columns
from tripkit.plans.lake import INGEST_YEAR_SQL
from tripkit.plans.shared_sql import KEPT_SQL, TRIPS_SQL
from tripkit.session import run_folder
from tripkit.sources import lake
from tripkit.sources.warehouse import ensure_fact_table, read_fact
from tripkit.streaming import trips as st


def streaming_ingest(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Continuously clean arriving trip rows into the lake; return the lake's rows.

    The per-micro-batch area audit is kept next to the lake as a table.
    """
    legacy, modern = st.feed_streams(spark, tables_dir)
    folder = folder or run_folder(spark, "stream-ingest")
    root = f"{folder}/lake"
    audit = st.ingest_stream(legacy, modern, root, f"{folder}/checkpoint")
    if audit:
        spark.createDataFrame(audit).write.mode("append").parquet(f"{root}_audit")
    return lake.read_lake(spark, root)


STREAMING_INGEST_SQL = INGEST_YEAR_SQL


def streaming_fact_upsert(spark: SparkSession, tables_dir: str, folder: str | None = None, table: str | None = None) -> DataFrame:
    """Merge the stream of cleaned trips into the fact table ``table``, by default a fresh one; return it."""
    legacy, modern = st.feed_streams(spark, tables_dir)
    folder = folder or run_folder(spark, "stream-fact")
    table = table or "tripkit_stream_fact_" + folder.rsplit("-", 1)[-1]
    ensure_fact_table(spark, table, location=f"{folder}/table")
    cleaned = to_lake_columns(drop_identifiers(st.kept_stream(legacy, modern)))
    st.upsert_stream(spark, cleaned, table, f"{folder}/checkpoint")
    return read_fact(spark, table)


def streaming_monthly_volume(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Running trips per calendar month."""
    legacy, modern = st.feed_streams(spark, tables_dir)
    folder = folder or run_folder(spark, "stream-monthly")
    return st.running_table(spark, st.monthly_counts(st.kept_stream(legacy, modern)), f"{folder}/table", f"{folder}/checkpoint")


STREAMING_MONTHLY_VOLUME_SQL = KEPT_SQL + """
SELECT year, month, CAST(count(*) AS BIGINT) AS trips FROM kept WHERE started_at IS NOT NULL GROUP BY year, month"""


def streaming_hourly_starts(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Running trip starts per event-time hour."""
    legacy, modern = st.feed_streams(spark, tables_dir)
    folder = folder or run_folder(spark, "stream-hourly")
    return st.running_table(spark, st.hourly_starts(st.kept_stream(legacy, modern)), f"{folder}/table", f"{folder}/checkpoint")


STREAMING_HOURLY_STARTS_SQL = KEPT_SQL + """
SELECT date_trunc('hour', started_at) AS window_start, CAST(count(*) AS BIGINT) AS trips
FROM kept WHERE started_at IS NOT NULL GROUP BY 1"""


def streaming_station_departures(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Running departures per start station."""
    legacy, modern = st.feed_streams(spark, tables_dir)
    folder = folder or run_folder(spark, "stream-departures")
    return st.running_table(
        spark, st.station_departures(st.kept_stream(legacy, modern)), f"{folder}/table", f"{folder}/checkpoint"
    )


STREAMING_STATION_DEPARTURES_SQL = KEPT_SQL + """
SELECT start_station_name, CAST(count(*) AS BIGINT) AS departures
FROM kept WHERE start_station_name IS NOT NULL GROUP BY start_station_name"""


def streaming_filter_audit(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Running rows read, kept and dropped by the area filter per batch."""
    legacy, modern = st.feed_streams(spark, tables_dir)
    folder = folder or run_folder(spark, "stream-audit")
    return st.running_table(spark, st.filter_audit(legacy, modern), f"{folder}/table", f"{folder}/checkpoint")


STREAMING_FILTER_AUDIT_SQL = TRIPS_SQL + """
SELECT batch_year, CAST(count(*) AS BIGINT) AS rows_read,
       CAST(count(*) FILTER (WHERE start_lat BETWEEN 40.5 AND 40.92 AND start_lng BETWEEN -74.3 AND -73.68
                                AND end_lat BETWEEN 40.5 AND 40.92 AND end_lng BETWEEN -74.3 AND -73.68) AS BIGINT) AS rows_kept,
       CAST(count(*) - count(*) FILTER (WHERE start_lat BETWEEN 40.5 AND 40.92 AND start_lng BETWEEN -74.3 AND -73.68
                                AND end_lat BETWEEN 40.5 AND 40.92 AND end_lng BETWEEN -74.3 AND -73.68) AS BIGINT) AS rows_dropped
FROM trips GROUP BY batch_year"""

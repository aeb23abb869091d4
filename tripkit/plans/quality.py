"""Feed-quality jobs over the raw trip tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripkit.functions.area import in_service_area
from tripkit.operators import quality, reports
from tripkit.operators.clean import trips, union_feeds, with_calendar, with_city
from tripkit.plans.heatmaps import lake_rows
from tripkit.plans.shared_sql import KEPT_SQL, TRIPS_SQL
from tripkit.session import read_trip_tables, run_folder
from tripkit.sources import lake


def kept_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Area-filtered trips of both feeds, renamed, with source file and calendar."""
    legacy, modern = read_trip_tables(spark, tables_dir)
    return with_calendar(trips(legacy, modern)).filter(in_service_area())


def dropped_trip_reasons(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips the area filter removes, per batch, city and reason."""
    legacy, modern = read_trip_tables(spark, tables_dir)
    return quality.dropped_trip_reasons(with_city(trips(legacy, modern)))


DROPPED_TRIP_REASONS_SQL = TRIPS_SQL + """
SELECT batch_year, CASE WHEN regexp_extract(source_file, '([^/]*)$', 1) LIKE 'JC%' THEN 'JC' ELSE 'NYC' END AS city,
       CASE WHEN start_lat IS NULL OR start_lng IS NULL OR end_lat IS NULL OR end_lng IS NULL
                 OR isnan(start_lat) OR isnan(start_lng) OR isnan(end_lat) OR isnan(end_lng) THEN 'missing_coordinate'
            WHEN (start_lat = 0 AND start_lng = 0) OR (end_lat = 0 AND end_lng = 0) THEN 'zero_coordinate'
            ELSE 'outside_area' END AS reason,
       CAST(count(*) AS BIGINT) AS trips
FROM trips
WHERE NOT coalesce(start_lat BETWEEN 40.5 AND 40.92 AND start_lng BETWEEN -74.3 AND -73.68
                   AND end_lat BETWEEN 40.5 AND 40.92 AND end_lng BETWEEN -74.3 AND -73.68, false)
GROUP BY ALL"""


def quarantined_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of both tables whose times or duration cannot be trusted, with the reason."""
    legacy, modern = read_trip_tables(spark, tables_dir)
    _, bad = quality.split_invalid_times(quality.tagged_trips(legacy, modern))
    return bad.select(
        F.col("source_table").alias("table"), "batch_year", "source_file", "started_at", "ended_at", "tripduration", "reason"
    )


def quarantine_invalid_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Set aside untrustworthy rows in a quarantine table; ingest the rest.

    The quarantined rows, with their reason, are written to their own table;
    the valid rows continue into a lake built with the usual cleaning rules.
    Both are written below the checkpoint root; the quarantine is returned.
    """
    legacy, modern = read_trip_tables(spark, tables_dir)
    valid, bad = quality.split_invalid_times(quality.tagged_trips(legacy, modern))
    folder = run_folder(spark, "quarantine")
    bad.select(
        F.col("source_table").alias("table"), "batch_year", "source_file", "started_at", "ended_at", "tripduration", "reason"
    ).write.mode("overwrite").parquet(f"{folder}/quarantine")
    years = lake.batch_years(legacy, modern)
    audit = lake.ingest_rows(valid.drop("source_table"), f"{folder}/lake", years)
    lake.write_audit(spark, audit, f"{folder}/lake_audit")
    return spark.read.parquet(f"{folder}/quarantine")


QUARANTINE_INVALID_TRIPS_SQL = TRIPS_SQL + """
SELECT * FROM (
  SELECT source_table AS "table", batch_year, source_file, started_at, ended_at, tripduration,
         CASE WHEN started_at IS NULL OR ended_at IS NULL THEN 'missing_time'
              WHEN ended_at < started_at THEN 'end_before_start'
              WHEN tripduration IS NOT NULL
                   AND abs(tripduration - (epoch_us(ended_at) - epoch_us(started_at)) / 1000000.0) > 60
                THEN 'duration_mismatch' END AS reason
  FROM trips)
WHERE reason IS NOT NULL"""


def cross_year_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kept trips delivered in a batch of another calendar year."""
    return quality.cross_year_trips(kept_trips(spark, tables_dir)).select(
        "batch_year", F.col("year").cast("int").alias("year"), "trips"
    )


CROSS_YEAR_TRIPS_SQL = KEPT_SQL + """
SELECT batch_year, year, CAST(count(*) AS BIGINT) AS trips
FROM kept WHERE year IS NOT NULL AND year <> batch_year GROUP BY batch_year, year"""


def duplicate_trip_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact repeated rows per source table and batch."""
    legacy, modern = read_trip_tables(spark, tables_dir)
    return union_feeds(quality.duplicate_rows(legacy, "legacy_trips"), quality.duplicate_rows(modern, "modern_trips"))


def _duplicate_sql(table: str) -> str:
    return f"""
SELECT '{table}' AS "table", r.batch_year, CAST(r.n AS BIGINT) AS rows, CAST(d.n AS BIGINT) AS distinct_rows,
       CAST(r.n - d.n AS BIGINT) AS repeated
FROM (SELECT batch_year, count(*) AS n FROM {table} GROUP BY batch_year) r
JOIN (SELECT batch_year, count(*) AS n FROM (SELECT DISTINCT * FROM {table}) GROUP BY batch_year) d
  ON r.batch_year = d.batch_year"""


DUPLICATE_TRIP_REPORT_SQL = _duplicate_sql("legacy_trips") + "\nUNION ALL\n" + _duplicate_sql("modern_trips")


def key_collision_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row keys shared by different lake rows of one batch."""
    return quality.key_collisions(lake_rows(spark, tables_dir)).select(
        "batch_year", "started_at", "ended_at", "start_lat", "rows", "distinct_rows"
    )


KEY_COLLISION_REPORT_SQL = KEPT_SQL + """
SELECT batch_year, started_at, ended_at, start_lat, CAST(sum(n) AS BIGINT) AS rows,
       CAST(count(*) AS BIGINT) AS distinct_rows
FROM (
  SELECT batch_year, tripduration, started_at, ended_at, start_station_name, start_lat, start_lng,
         end_station_name, end_lat, end_lng, usertype, birth_year, gender, year, month,
         rideable_type, member_casual, count(*) AS n
  FROM kept GROUP BY ALL)
GROUP BY batch_year, started_at, ended_at, start_lat
HAVING count(*) > 1"""


def redelivered_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files whose trips an earlier batch already delivered."""
    return quality.redelivered(kept_trips(spark, tables_dir))


REDELIVERED_TRIPS_SQL = KEPT_SQL + """,
firsts AS (SELECT started_at, ended_at, start_lat, min(batch_year) AS first_batch
           FROM kept GROUP BY started_at, ended_at, start_lat)
SELECT k.batch_year, k.source_file, CAST(count(*) AS BIGINT) AS trips
FROM kept k JOIN firsts f
  ON k.started_at IS NOT DISTINCT FROM f.started_at AND k.ended_at IS NOT DISTINCT FROM f.ended_at
 AND k.start_lat IS NOT DISTINCT FROM f.start_lat
WHERE k.batch_year > f.first_batch
GROUP BY k.batch_year, k.source_file"""


def column_null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NULL counts per trip table, batch and column."""
    legacy, modern = read_trip_tables(spark, tables_dir)
    return union_feeds(quality.null_profile(legacy, "legacy_trips"), quality.null_profile(modern, "modern_trips"))


def _null_profile_sql(table: str, columns: tuple[str, ...]) -> str:
    parts = [
        f"SELECT '{table}' AS \"table\", batch_year, '{c}' AS \"column\", CAST(count(*) AS BIGINT) AS rows, "
        f"CAST(count(*) FILTER (WHERE \"{c}\" IS NULL) AS BIGINT) AS nulls FROM {table} GROUP BY batch_year"
        for c in columns
    ]
    return "\nUNION ALL\n".join(parts)


_LEGACY_COLUMNS = (
    "tripduration", "starttime", "stoptime", "start_station_id", "start_station_name", "start_station_latitude",
    "start_station_longitude", "end_station_id", "end_station_name", "end_station_latitude", "end_station_longitude",
    "bikeid", "usertype", "birth_year", "gender", "source_file",
)
_MODERN_COLUMNS = (
    "ride_id", "rideable_type", "started_at", "ended_at", "start_station_name", "start_station_id", "end_station_name",
    "end_station_id", "start_lat", "start_lng", "end_lat", "end_lng", "member_casual", "source_file",
)
COLUMN_NULL_PROFILE_SQL = (
    _null_profile_sql("legacy_trips", _LEGACY_COLUMNS) + "\nUNION ALL\n" + _null_profile_sql("modern_trips", _MODERN_COLUMNS)
)


def city_monthly_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kept trips per city, calendar year and month."""
    kept = with_city(kept_trips(spark, tables_dir)).filter(F.col("started_at").isNotNull())
    return kept.groupBy("city", "year", "month").agg(F.count(F.lit(1)).alias("trips"))


CITY_MONTHLY_VOLUME_SQL = KEPT_SQL + """
SELECT CASE WHEN regexp_extract(source_file, '([^/]*)$', 1) LIKE 'JC%' THEN 'JC' ELSE 'NYC' END AS city,
       year, month, CAST(count(*) AS BIGINT) AS trips
FROM kept WHERE started_at IS NOT NULL GROUP BY ALL"""


def weekday_hour_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kept trips per city, weekday and start hour: the weekly demand shape."""
    return reports.weekday_hour_profile(with_city(kept_trips(spark, tables_dir))).select(
        "city", F.col("weekday").cast("int").alias("weekday"), F.col("hour").cast("int").alias("hour"), "trips"
    )


WEEKDAY_HOUR_PROFILE_SQL = KEPT_SQL + """
SELECT CASE WHEN regexp_extract(source_file, '([^/]*)$', 1) LIKE 'JC%' THEN 'JC' ELSE 'NYC' END AS city,
       CAST(dayofweek(started_at) + 1 AS INTEGER) AS weekday, CAST(hour(started_at) AS INTEGER) AS hour,
       CAST(count(*) AS BIGINT) AS trips
FROM kept WHERE started_at IS NOT NULL GROUP BY 1, 2, 3"""


def fast_trip_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kept trips per batch and city whose dock-to-dock speed exceeds 40 km/h."""
    return quality.fast_trip_report(with_city(kept_trips(spark, tables_dir)), max_kmh=40.0)


FAST_TRIP_REPORT_SQL = KEPT_SQL + """,
timed AS (
  SELECT batch_year,
         CASE WHEN regexp_extract(source_file, '([^/]*)$', 1) LIKE 'JC%' THEN 'JC' ELSE 'NYC' END AS city,
         2 * 6371.0 * asin(sqrt(least(1.0, pow(sin((radians(end_lat) - radians(start_lat)) / 2), 2)
           + cos(radians(start_lat)) * cos(radians(end_lat)) * pow(sin((radians(end_lng) - radians(start_lng)) / 2), 2))))
           / ((epoch_us(ended_at) - epoch_us(started_at)) / 1000000.0 / 3600.0) AS kmh
  FROM kept WHERE (epoch_us(ended_at) - epoch_us(started_at)) > 0)
SELECT batch_year, city, CAST(count(*) AS BIGINT) AS timed_trips,
       CAST(count(*) FILTER (WHERE kmh > 40) AS BIGINT) AS too_fast,
       count(*) FILTER (WHERE kmh > 40) / count(*) AS share
FROM timed GROUP BY batch_year, city"""


def unusual_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each city's trips per day against the same weekday in the weeks around it."""
    return quality.unusual_days(with_city(kept_trips(spark, tables_dir)))


UNUSUAL_DAYS_SQL = KEPT_SQL + """,
once AS (
  SELECT DISTINCT CASE WHEN regexp_extract(source_file, '([^/]*)$', 1) LIKE 'JC%' THEN 'JC' ELSE 'NYC' END AS city,
         * EXCLUDE (source_table, batch_year, source_file) FROM kept WHERE started_at IS NOT NULL),
daily AS (SELECT city, CAST(started_at AS DATE) AS day, count(*) AS n FROM once GROUP BY ALL),
span AS (SELECT city, unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS t FROM daily GROUP BY city),
whole AS (SELECT s.city, CAST(s.t AS DATE) AS day, coalesce(n, 0) AS n FROM span s LEFT JOIN daily d ON d.city = s.city AND d.day = CAST(s.t AS DATE)),
judged AS (
  SELECT w.city, w.day, w.n, median(o.n) AS expected FROM whole w
  LEFT JOIN whole o ON o.city = w.city AND o.day != w.day AND abs(o.day - w.day) <= 28 AND (o.day - w.day) % 7 = 0
  GROUP BY w.city, w.day, w.n)
SELECT city, day, CAST(n AS BIGINT) AS trips, expected, (n - expected) / nullif(expected, 0) AS change FROM judged"""

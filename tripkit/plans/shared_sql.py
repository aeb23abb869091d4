"""Reference SQL (DuckDB dialect) shared by the query tests.

These common table expressions restate, in plain SQL over the two parsed trip
tables, what the Spark jobs compute: ``trips`` (both layouts under the common
names), ``kept`` (the area-filtered lake rows) and ``fact`` (the rows a
one-time ascending load of every batch leaves in the fact table). The tests
run them in DuckDB and compare with the Spark results.
"""

# Both trip tables under the common names, every row, with the table name.
TRIPS_CTE = """
trips AS (
  SELECT 'legacy_trips' AS source_table, batch_year, source_file, tripduration,
         timezone('UTC', starttime) AS started_at, timezone('UTC', stoptime) AS ended_at,
         start_station_name, start_station_latitude AS start_lat, start_station_longitude AS start_lng,
         end_station_name, end_station_latitude AS end_lat, end_station_longitude AS end_lng,
         usertype, birth_year, gender,
         CAST(NULL AS VARCHAR) AS rideable_type, CAST(NULL AS VARCHAR) AS member_casual
  FROM legacy_trips
  UNION ALL
  SELECT 'modern_trips', batch_year, source_file, CAST(NULL AS BIGINT),
         timezone('UTC', started_at), timezone('UTC', ended_at),
         start_station_name, start_lat, start_lng, end_station_name, end_lat, end_lng,
         CAST(NULL AS VARCHAR), CAST(NULL AS INTEGER), CAST(NULL AS INTEGER),
         rideable_type, member_casual
  FROM modern_trips
)"""

# Area-filtered lake rows with calendar year and month of the start.
KEPT_CTE = """
kept AS (
  SELECT *, CAST(year(started_at) AS INTEGER) AS year, CAST(month(started_at) AS INTEGER) AS month
  FROM trips
  WHERE start_lat BETWEEN 40.5 AND 40.92 AND start_lng BETWEEN -74.3 AND -73.68
    AND end_lat BETWEEN 40.5 AND 40.92 AND end_lng BETWEEN -74.3 AND -73.68
)"""

# Fact rows: the rows of the first batch that delivered each row key.
FACT_CTE = """
keyed AS (
  SELECT *,
         coalesce(strftime(started_at, '%Y-%m-%d %H:%M:%S.%f'), '')
           || coalesce(strftime(ended_at, '%Y-%m-%d %H:%M:%S.%f'), '')
           || coalesce(CAST(start_lat AS VARCHAR), '') AS row_key
  FROM kept
),
fact AS (
  SELECT CAST(tripduration AS DECIMAL(38, 9)) AS tripduration, started_at, ended_at,
         start_station_name, start_lat, start_lng, end_station_name, end_lat, end_lng, usertype,
         CAST(birth_year AS BIGINT) AS birth_year, CAST(gender AS BIGINT) AS gender,
         CAST(year AS BIGINT) AS year, CAST(month AS BIGINT) AS month,
         rideable_type, member_casual, CAST(started_at AS DATE) AS start_date, row_key
  FROM keyed
  QUALIFY batch_year = min(batch_year) OVER (PARTITION BY row_key)
)"""

TRIPS_SQL = "WITH " + TRIPS_CTE + "\n"
KEPT_SQL = "WITH " + TRIPS_CTE + "," + KEPT_CTE + "\n"
LOADED_TRIPS_SQL = "WITH " + TRIPS_CTE + "," + KEPT_CTE + "," + FACT_CTE + "\n"

# Monthly trips over the fact table, appended to LOADED_TRIPS_SQL.
MONTHLY_VOLUME_CTE = """,
vol AS (SELECT year, month, count(*) AS trips FROM fact WHERE year IS NOT NULL GROUP BY year, month)
"""

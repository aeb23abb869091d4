"""Station jobs: name and position variants, and the station directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripkit.operators import mart, stations
from tripkit.operators.clean import trips
from tripkit.plans.dashboard import loaded_trips
from tripkit.plans.shared_sql import LOADED_TRIPS_SQL, TRIPS_SQL
from tripkit.session import read_trip_tables, run_folder, stored


def station_name_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Station names that differ only in case or surrounding blanks."""
    legacy, modern = read_trip_tables(spark, tables_dir)
    return stations.name_variants(trips(legacy, modern))


STATION_NAME_VARIANTS_SQL = TRIPS_SQL + """,
numbered AS (SELECT row_number() OVER () AS trip, start_station_name, end_station_name FROM trips),
names AS (SELECT trip, start_station_name AS name FROM numbered UNION ALL SELECT trip, end_station_name FROM numbered)
SELECT lower(trim(name)) AS norm, list(DISTINCT name ORDER BY name) AS variants, CAST(count(DISTINCT trip) AS BIGINT) AS trips
FROM names WHERE name IS NOT NULL GROUP BY lower(trim(name)) HAVING count(DISTINCT name) >= 2"""


def station_coordinate_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Start station names recorded with more than one position."""
    legacy, modern = read_trip_tables(spark, tables_dir)
    return stations.coordinate_variants(trips(legacy, modern))


STATION_COORDINATE_VARIANTS_SQL = TRIPS_SQL + """
SELECT start_station_name, CAST(count(DISTINCT (start_lat, start_lng)) AS BIGINT) AS positions,
       CAST(count(*) AS BIGINT) AS trips
FROM trips WHERE start_station_name IS NOT NULL AND start_lat IS NOT NULL AND start_lng IS NOT NULL
GROUP BY start_station_name HAVING count(DISTINCT (start_lat, start_lng)) >= 2"""


def station_directory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per station name with counts, usual position and first and last use."""
    return stations.station_directory(loaded_trips(spark, tables_dir))


STATION_DIRECTORY_SQL = LOADED_TRIPS_SQL + """,
ends AS (SELECT start_station_name AS station, true AS is_start, started_at FROM fact
         UNION ALL SELECT end_station_name, false, started_at FROM fact),
usage AS (SELECT station, CAST(count(*) FILTER (WHERE is_start) AS BIGINT) AS trips_started,
                 CAST(count(*) FILTER (WHERE NOT is_start) AS BIGINT) AS trips_ended,
                 min(started_at) AS first_seen, max(started_at) AS last_seen
          FROM ends WHERE station IS NOT NULL GROUP BY station),
pos AS (SELECT start_station_name AS station, start_lat AS lat, start_lng AS lng FROM (
          SELECT start_station_name, start_lat, start_lng,
                 row_number() OVER (PARTITION BY start_station_name ORDER BY count(*) DESC, start_lat, start_lng) AS r
          FROM fact WHERE start_station_name IS NOT NULL
          GROUP BY start_station_name, start_lat, start_lng) WHERE r = 1)
SELECT u.station, trips_started, trips_ended, lat, lng, first_seen, last_seen
FROM usage u LEFT JOIN pos p ON u.station = p.station"""


def station_expansion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each month's trips by the month in which their start station opened."""
    return stations.station_expansion(loaded_trips(spark, tables_dir))


STATION_EXPANSION_SQL = LOADED_TRIPS_SQL + """,
monthly AS (SELECT lower(trim(start_station_name)) AS station, year, month, count(*) AS n FROM fact
            WHERE year IS NOT NULL AND month IS NOT NULL AND start_station_name IS NOT NULL GROUP BY ALL),
opened AS (SELECT station, min(year * 12 + month - 1) AS m FROM monthly GROUP BY station)
SELECT CAST(m // 12 AS BIGINT) AS open_year, CAST(m % 12 + 1 AS BIGINT) AS open_month, year, month,
       CAST(count(*) AS BIGINT) AS stations, CAST(sum(n) AS BIGINT) AS trips
FROM monthly JOIN opened USING (station) GROUP BY ALL"""


def rider_age_by_station(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median stated rider age per start station and year."""
    return stations.rider_age_by_station(loaded_trips(spark, tables_dir))


RIDER_AGE_BY_STATION_SQL = LOADED_TRIPS_SQL + """
SELECT year, start_station_name, median(year - birth_year) AS median_age, CAST(count(*) AS BIGINT) AS trips
FROM fact WHERE year IS NOT NULL AND birth_year IS NOT NULL AND start_station_name IS NOT NULL GROUP BY year, start_station_name"""


def station_id_crosswalk(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The legacy and modern ids that belong to each station name."""
    return stations.id_crosswalk(*read_trip_tables(spark, tables_dir))


STATION_ID_CROSSWALK_SQL = """
WITH used AS (
  SELECT start_station_id AS old, NULL AS new, start_station_name AS name FROM legacy_trips
  UNION ALL SELECT end_station_id, NULL, end_station_name FROM legacy_trips
  UNION ALL SELECT NULL, start_station_id, start_station_name FROM modern_trips
  UNION ALL SELECT NULL, end_station_id, end_station_name FROM modern_trips),
usual AS (
  SELECT old, new, lower(trim(name)) AS station FROM used WHERE name IS NOT NULL AND coalesce(CAST(old AS VARCHAR), new) IS NOT NULL
  GROUP BY old, new, lower(trim(name))
  QUALIFY row_number() OVER (PARTITION BY old, new ORDER BY count(*) DESC, lower(trim(name))) = 1)
SELECT station, coalesce(list(old ORDER BY old) FILTER (WHERE old IS NOT NULL), []) AS legacy_ids,
       coalesce(list(new ORDER BY new) FILTER (WHERE new IS NOT NULL), []) AS modern_ids
FROM usual GROUP BY station"""


def bike_relocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bikes brought to and taken from each station between trips, per month."""
    return stations.bike_relocations(read_trip_tables(spark, tables_dir)[0])


BIKE_RELOCATIONS_SQL = """
WITH once AS (SELECT DISTINCT bikeid, timezone('UTC', starttime) AS starttime, stoptime, start_station_id, end_station_id
              FROM legacy_trips WHERE bikeid IS NOT NULL AND starttime IS NOT NULL),
steps AS (
  SELECT end_station_id AS source, lead(start_station_id) OVER w AS target, lead(starttime) OVER w AS moved_at FROM once
  WINDOW w AS (PARTITION BY bikeid ORDER BY starttime NULLS FIRST, stoptime NULLS FIRST, start_station_id NULLS FIRST, end_station_id NULLS FIRST)),
sides AS (SELECT moved_at, source AS station_id, 0 AS i FROM steps WHERE source != target UNION ALL SELECT moved_at, target, 1 FROM steps WHERE source != target)
SELECT CAST(year(moved_at) AS INTEGER) AS year, CAST(month(moved_at) AS INTEGER) AS month, station_id, CAST(sum(i) AS BIGINT) AS moved_in,
       CAST(sum(1 - i) AS BIGINT) AS moved_out, CAST(sum(2 * i - 1) AS BIGINT) AS net
FROM sides GROUP BY ALL"""


def station_daily_flow_forecast(spark: SparkSession, tables_dir: str, first_day: str = "2020-01-01", last_day: str = "2020-12-31") -> DataFrame:
    """Next-day departures and arrivals per station, forecast from the days before."""
    return stations.flow_forecast(loaded_trips(spark, tables_dir), first_day, last_day)


def station_bikes_needed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bikes and free docks that each station needs at midnight for the trips of the day."""
    return stations.bikes_needed(loaded_trips(spark, tables_dir))


STATION_BIKES_NEEDED_SQL = LOADED_TRIPS_SQL + """,
once AS (SELECT DISTINCT * FROM fact),
moments AS (
  SELECT lower(trim(name)) AS station, CAST(moment AS DATE) AS day, moment, sum(d) AS d, sum(1 - d) AS a
  FROM (SELECT start_station_name AS name, started_at AS moment, 1 AS d FROM once
        UNION ALL SELECT end_station_name, ended_at, 0 FROM once)
  WHERE name IS NOT NULL AND moment IS NOT NULL GROUP BY ALL),
balances AS (SELECT *, sum(a - d) OVER (PARTITION BY station, day ORDER BY moment) AS b FROM moments)
SELECT station, day, CAST(sum(d) AS BIGINT) AS departures, CAST(sum(a) AS BIGINT) AS arrivals,
       CAST(greatest(0, -min(b)) AS BIGINT) AS bikes_needed, CAST(greatest(0, max(b)) AS BIGINT) AS docks_needed
FROM balances GROUP BY station, day"""


def locate_undocked_ends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The nearest station for every trip that ended away from a dock."""
    columns = ("started_at", "ended_at", "start_station_name", "start_lat", "start_lng", "end_station_name", "end_lat", "end_lng")
    return stations.undocked_ends(stored(loaded_trips(spark, tables_dir).select(*columns), "trip-ends"))


LOCATE_UNDOCKED_ENDS_SQL = LOADED_TRIPS_SQL + """,
positions AS (
  SELECT lower(trim(start_station_name)) AS station, start_lat, start_lng FROM fact WHERE start_station_name IS NOT NULL
  GROUP BY lower(trim(start_station_name)), start_lat, start_lng
  QUALIFY row_number() OVER (PARTITION BY lower(trim(start_station_name)) ORDER BY count(*) DESC, start_lat, start_lng) = 1),
ends AS (SELECT DISTINCT end_lat, end_lng FROM fact WHERE end_station_name IS NULL),
distances AS (
  SELECT end_lat, end_lng, station,
         2 * 6371000 * asin(sqrt(least(1, pow(sin(radians(start_lat - end_lat) / 2), 2)
           + cos(radians(end_lat)) * cos(radians(start_lat)) * pow(sin(radians(start_lng - end_lng) / 2), 2)))) AS metres
  FROM ends, positions),
nearest AS (SELECT end_lat, end_lng, min((metres, station)) AS best FROM distances GROUP BY end_lat, end_lng)
SELECT started_at, ended_at, end_lat, end_lng, best[2] AS station, best[1] AS metres
FROM fact LEFT JOIN nearest USING (end_lat, end_lng) WHERE end_station_name IS NULL"""


def build_trip_mart(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Write the reporting tables ``{folder}/trips`` (by start date) and ``{folder}/stations``; return the trips.

    Every station named in the trips stands in the station table, with its trip ends.
    """
    folder = folder or run_folder(spark, "trip-mart")
    trips = stored(mart.believable_trips(loaded_trips(spark, tables_dir)), "believable-trips")
    names = stored(mart.station_names(trips), "station-names")
    names.groupBy("station").agg(F.sum("n").alias("trip_ends")).write.mode("overwrite").parquet(f"{folder}/stations")
    rows = mart.mart_trips(trips, names)
    rows.hint("rebalance", "start_date").write.mode("overwrite").partitionBy("start_date").parquet(f"{folder}/trips")
    return spark.read.schema(rows.schema).parquet(f"{folder}/trips").select(rows.columns)


BUILD_TRIP_MART_SQL = LOADED_TRIPS_SQL + """,
once AS (SELECT DISTINCT * FROM fact WHERE ended_at >= started_at),
counts AS (SELECT name, count(*) AS n FROM (SELECT start_station_name AS name FROM once UNION ALL SELECT end_station_name FROM once)
           WHERE name IS NOT NULL GROUP BY name),
names AS (SELECT name, first_value(name) OVER (PARTITION BY lower(trim(name)) ORDER BY n DESC, name) AS station FROM counts)
SELECT start_date, started_at, ended_at,
       coalesce(CAST(tripduration AS DOUBLE) / 60, (epoch_us(ended_at) - epoch_us(started_at)) / 60e6) AS minutes,
       s.station AS start_station, start_lat, start_lng, e.station AS end_station, end_lat, end_lng,
       coalesce(member_casual, CASE usertype WHEN 'Subscriber' THEN 'member' WHEN 'Customer' THEN 'casual' END) AS rider,
       year - birth_year AS age, gender, rideable_type
FROM once LEFT JOIN names s ON start_station_name = s.name LEFT JOIN names e ON end_station_name = e.name"""

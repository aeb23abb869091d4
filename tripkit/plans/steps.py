"""Single pipeline steps as jobs, to inspect what each stage of the flow produces.

Each job runs the flow up to one step over the trip tables of a folder and
returns that step's output: renamed feeds, their union, calendar columns, the
area filter and its audit, dropped identifiers, the declared schema, row
keys, staged rows, inserted rows, and the heat-map building blocks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripkit.operators import heat
from tripkit.operators.clean import (
    area_audit,
    drop_identifiers,
    standardize_names,
    trips,
    with_calendar,
    within_bounds,
)
from tripkit.operators.fact import conform, first_deliveries, stage
from tripkit.plans.heatmaps import batch_weighted_cells, lake_rows
from tripkit.plans.lake import build_lake
from tripkit.plans.shared_sql import KEPT_CTE, KEPT_SQL, TRIPS_CTE, TRIPS_SQL
from tripkit.schemas import DECLARED_COLUMNS
from tripkit.session import read_trip_tables, run_folder
from tripkit.sources import lake

_LEGACY_RENAMED = """
SELECT tripduration, starttime AS started_at, stoptime AS ended_at, start_station_id, start_station_name,
       start_station_latitude AS start_lat, start_station_longitude AS start_lng, end_station_id, end_station_name,
       end_station_latitude AS end_lat, end_station_longitude AS end_lng, bikeid, usertype, birth_year, gender,
       batch_year, source_file
FROM legacy_trips"""


def rename_legacy_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Legacy rows under the common trip names (ids and feed columns kept)."""
    legacy, _ = read_trip_tables(spark, tables_dir)
    return standardize_names(legacy)


RENAME_LEGACY_COLUMNS_SQL = _LEGACY_RENAMED


def union_city_feeds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both feeds unioned by column name; one-sided columns NULL, copies kept."""
    legacy, modern = read_trip_tables(spark, tables_dir)
    return trips(legacy, modern)


UNION_CITY_FEEDS_SQL = "SELECT * FROM (" + _LEGACY_RENAMED + ") UNION ALL BY NAME SELECT * FROM modern_trips"


def _trip_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "batch_year", "source_file", "tripduration", "started_at", "ended_at", "start_station_name", "start_lat",
        "start_lng", "end_station_name", "end_lat", "end_lng", "usertype", "birth_year", "gender", "rideable_type",
        "member_casual", *[c for c in ("year", "month") if c in df.columns],
    )


def derive_year_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips of both feeds with ``year`` and ``month`` of the start."""
    legacy, modern = read_trip_tables(spark, tables_dir)
    return _trip_columns(with_calendar(trips(legacy, modern)))


_TRIP_COLUMNS_SQL = """batch_year, source_file, tripduration, started_at, ended_at, start_station_name, start_lat,
       start_lng, end_station_name, end_lat, end_lng, usertype, birth_year, gender, rideable_type, member_casual"""

DERIVE_YEAR_MONTH_SQL = TRIPS_SQL + f"""
SELECT {_TRIP_COLUMNS_SQL}, CAST(year(started_at) AS INTEGER) AS year, CAST(month(started_at) AS INTEGER) AS month
FROM trips"""


def filter_service_area(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips whose both ends lie in the service area."""
    legacy, modern = read_trip_tables(spark, tables_dir)
    return _trip_columns(within_bounds(with_calendar(trips(legacy, modern))))


FILTER_SERVICE_AREA_SQL = KEPT_SQL + f"SELECT {_TRIP_COLUMNS_SQL}, year, month FROM kept"


def filter_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per batch: rows before the area filter, after it, and the difference."""
    legacy, modern = read_trip_tables(spark, tables_dir)
    return area_audit(trips(legacy, modern))


FILTER_AUDIT_SQL = TRIPS_SQL + """
SELECT batch_year, CAST(count(*) AS BIGINT) AS rows_read,
       CAST(count(*) FILTER (WHERE start_lat BETWEEN 40.5 AND 40.92 AND start_lng BETWEEN -74.3 AND -73.68
                                AND end_lat BETWEEN 40.5 AND 40.92 AND end_lng BETWEEN -74.3 AND -73.68) AS BIGINT) AS rows_kept,
       CAST(count(*) - count(*) FILTER (WHERE start_lat BETWEEN 40.5 AND 40.92 AND start_lng BETWEEN -74.3 AND -73.68
                                AND end_lat BETWEEN 40.5 AND 40.92 AND end_lng BETWEEN -74.3 AND -73.68) AS BIGINT) AS rows_dropped
FROM trips GROUP BY batch_year"""


def drop_identifiers_step(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kept trips without station ids, bike id and ride id (source file kept)."""
    legacy, modern = read_trip_tables(spark, tables_dir)
    return drop_identifiers(within_bounds(with_calendar(trips(legacy, modern))))


DROP_IDENTIFIERS_SQL = KEPT_SQL + """
SELECT tripduration, started_at, ended_at, start_station_name, start_lat, start_lng, end_station_name, end_lat, end_lng,
       usertype, birth_year, gender, batch_year, source_file, rideable_type, member_casual, year, month FROM kept"""


def conform_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lake rows presented as the 16 declared columns and types, plus the batch."""
    return conform(lake_rows(spark, tables_dir), keep=("batch_year",))


CONFORM_SCHEMA_SQL = KEPT_SQL + """
SELECT CAST(tripduration AS DECIMAL(38, 9)) AS tripduration, started_at, ended_at, start_station_name,
       start_lat, start_lng, end_station_name, end_lat, end_lng, usertype,
       CAST(birth_year AS BIGINT) AS birth_year, CAST(gender AS BIGINT) AS gender,
       CAST(year AS BIGINT) AS year, CAST(month AS BIGINT) AS month, rideable_type, member_casual, batch_year
FROM kept"""

_KEY_SQL = """unhex(md5(coalesce(strftime(started_at, '%Y-%m-%d %H:%M:%S.%f'), '')
                || coalesce(strftime(ended_at, '%Y-%m-%d %H:%M:%S.%f'), '')
                || coalesce(CAST(start_lat AS VARCHAR), '')))"""


def trip_row_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per lake row: the key columns and the MD5 row key."""
    staged = stage(lake_rows(spark, tables_dir), keep=("batch_year",))
    return staged.select("batch_year", "started_at", "ended_at", "start_lat", "unique_row_id")


TRIP_ROW_KEY_SQL = KEPT_SQL + f"SELECT batch_year, started_at, ended_at, start_lat, {_KEY_SQL} AS unique_row_id FROM kept"


def stage_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged rows of every batch: row key first, then the declared columns, then the batch."""
    staged = stage(lake_rows(spark, tables_dir), keep=("batch_year",))
    return staged.select("unique_row_id", *DECLARED_COLUMNS, "batch_year")


STAGE_BATCH_SQL = KEPT_SQL + f"""
SELECT {_KEY_SQL} AS unique_row_id, CAST(tripduration AS DECIMAL(38, 9)) AS tripduration, started_at, ended_at,
       start_station_name, start_lat, start_lng, end_station_name, end_lat, end_lng, usertype,
       CAST(birth_year AS BIGINT) AS birth_year, CAST(gender AS BIGINT) AS gender,
       CAST(year AS BIGINT) AS year, CAST(month AS BIGINT) AS month, rideable_type, member_casual, batch_year
FROM kept"""


def merge_insert_only(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows the ascending insert-only loads insert, with the batch that inserted them."""
    staged = stage(first_deliveries(lake_rows(spark, tables_dir)), keep=("batch_year",))
    return staged.select("unique_row_id", *DECLARED_COLUMNS, "batch_year")


MERGE_INSERT_ONLY_SQL = "WITH " + TRIPS_CTE + "," + KEPT_CTE + f""",
keyed AS (SELECT *, {_KEY_SQL} AS unique_row_id FROM kept)
SELECT unique_row_id, CAST(tripduration AS DECIMAL(38, 9)) AS tripduration, started_at, ended_at,
       start_station_name, start_lat, start_lng, end_station_name, end_lat, end_lng, usertype,
       CAST(birth_year AS BIGINT) AS birth_year, CAST(gender AS BIGINT) AS gender,
       CAST(year AS BIGINT) AS year, CAST(month AS BIGINT) AS month, rideable_type, member_casual, batch_year
FROM keyed QUALIFY batch_year = min(batch_year) OVER (PARTITION BY unique_row_id)"""


def external_parquet_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each lake batch declared as a 16-column view over its files, all batches together."""
    root = run_folder(spark, "lake")
    audit = build_lake(spark, tables_dir, root)
    views = [
        lake.register_external(spark, f"trips_batch_{year}_ext", lake.batch_path(root, year)).withColumn(
            "batch_year", F.lit(year).cast("int")
        )
        for year in sorted(audit)
    ]
    out = views[0]
    for view in views[1:]:
        out = out.unionByName(view)
    return out


EXTERNAL_PARQUET_TABLE_SQL = CONFORM_SCHEMA_SQL


def write_lake_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every batch's lake folder; per batch folder: data files and rows."""
    root = run_folder(spark, "lake")
    build_lake(spark, tables_dir, root)
    files = lake.read_lake(spark, root).select("batch_year", F.input_file_name().alias("file"))
    return files.groupBy("batch_year").agg(
        F.count_distinct("file").alias("files"), F.count(F.lit(1)).alias("rows")
    )


def heat_cell_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips per batch, month and exact start position, as ``weight``."""
    cells = heat.heat_cells(lake_rows(spark, tables_dir), ["batch_year", "month"])
    return cells.select("batch_year", "month", "start_lat", "start_lng", F.col("trips").alias("weight"))


HEAT_CELL_COUNTS_SQL = KEPT_SQL + """
SELECT batch_year, month, start_lat, start_lng, CAST(count(*) AS BIGINT) AS weight
FROM kept WHERE month IS NOT NULL GROUP BY batch_year, month, start_lat, start_lng"""


def heat_weight_by_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Start cells weighted by the batch's busiest cell."""
    return batch_weighted_cells(lake_rows(spark, tables_dir)).select(
        "batch_year", "month", "start_lat", "start_lng", "weight"
    )


HEAT_WEIGHT_BY_BATCH_SQL = KEPT_SQL + """
SELECT batch_year, month, start_lat, start_lng, count(*) / max(count(*)) OVER (PARTITION BY batch_year) AS weight
FROM kept WHERE month IS NOT NULL GROUP BY batch_year, month, start_lat, start_lng"""


def heat_layer_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per batch and month, the weighted points of its map layer, sorted."""
    layers = heat.heat_layers(batch_weighted_cells(lake_rows(spark, tables_dir)))
    return layers.select("batch_year", "month", "points")


HEAT_LAYER_POINTS_SQL = KEPT_SQL + """,
cells AS (
  SELECT batch_year, month, start_lat, start_lng,
         count(*) / max(count(*)) OVER (PARTITION BY batch_year) AS weight
  FROM kept WHERE month IS NOT NULL GROUP BY batch_year, month, start_lat, start_lng)
SELECT batch_year, month, list([start_lat, start_lng, weight] ORDER BY start_lat, start_lng, weight) AS points
FROM cells GROUP BY batch_year, month"""


def heat_layer_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per batch, its months in order with the layer label and visibility."""
    months = lake_rows(spark, tables_dir).filter(F.col("month").isNotNull()).select("batch_year", "month").distinct()
    return months.select(
        "batch_year",
        "month",
        F.format_string("%d-%02d", F.col("batch_year"), F.col("month")).alias("layer"),
        (F.col("month") == 1).alias("visible"),
    )


HEAT_LAYER_INDEX_SQL = KEPT_SQL + """
SELECT DISTINCT batch_year, month, printf('%d-%02d', batch_year, month) AS layer, month = 1 AS visible
FROM kept WHERE month IS NOT NULL"""


"""Heat-map jobs: where trips start (or end), per month, with weights."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripkit.operators import heat
from tripkit.operators.clean import cleaned_trips
from tripkit.plans.dashboard import loaded_trips
from tripkit.plans.shared_sql import KEPT_SQL, LOADED_TRIPS_SQL
from tripkit.session import read_trip_tables, run_folder


def lake_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cleaned lake rows of every batch, derived from the trip tables."""
    legacy, modern = read_trip_tables(spark, tables_dir)
    return cleaned_trips(legacy, modern)


def heat_weight_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Start cells per batch and month, scaled to the month's busiest cell."""
    cells = heat.heat_cells(lake_rows(spark, tables_dir), ["batch_year", "month"])
    return heat.normalize(cells, ["batch_year", "month"]).select(
        "batch_year", "month", "start_lat", "start_lng", "trips", "weight"
    )


HEAT_WEIGHT_BY_MONTH_SQL = KEPT_SQL + """
SELECT batch_year, month, start_lat, start_lng, CAST(count(*) AS BIGINT) AS trips,
       count(*) / max(count(*)) OVER (PARTITION BY batch_year, month) AS weight
FROM kept WHERE month IS NOT NULL GROUP BY batch_year, month, start_lat, start_lng"""


def batch_weighted_cells(rows: DataFrame) -> DataFrame:
    """Start cells per batch and month, scaled to the batch's busiest cell."""
    cells = heat.heat_cells(rows, ["batch_year", "month"])
    return heat.normalize(cells, ["batch_year"])


def monthly_heatmap_layers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly map layers per batch, written to a layer table per batch year.

    The layers are written as Parquet partitioned by ``batch_year`` below the
    checkpoint root and read back, so the map layer table is a durable output
    rather than a driver-side object.
    """
    layers = heat.heat_layers(batch_weighted_cells(lake_rows(spark, tables_dir)))
    out = run_folder(spark, "heat-layers")
    layers.write.mode("overwrite").partitionBy("batch_year").parquet(out)
    back = spark.read.parquet(out)
    return back.select(back["batch_year"].cast("int").alias("batch_year"), "month", "layer", "visible", "points")


MONTHLY_HEATMAP_LAYERS_SQL = KEPT_SQL + """,
cells AS (
  SELECT batch_year, month, start_lat, start_lng,
         count(*) / max(count(*)) OVER (PARTITION BY batch_year) AS weight
  FROM kept WHERE month IS NOT NULL GROUP BY batch_year, month, start_lat, start_lng)
SELECT batch_year, month, printf('%d-%02d', batch_year, month) AS layer, month = 1 AS visible,
       list([start_lat, start_lng, weight] ORDER BY start_lat, start_lng, weight) AS points
FROM cells GROUP BY batch_year, month"""


def heat_end_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """End cells per batch and month, scaled to the batch's busiest end cell."""
    cells = heat.heat_cells(lake_rows(spark, tables_dir), ["batch_year", "month"], "end_lat", "end_lng")
    return heat.normalize(cells, ["batch_year"]).select("batch_year", "month", "end_lat", "end_lng", "trips", "weight")


HEAT_END_CELLS_SQL = KEPT_SQL + """
SELECT batch_year, month, end_lat, end_lng, CAST(count(*) AS BIGINT) AS trips,
       count(*) / max(count(*)) OVER (PARTITION BY batch_year) AS weight
FROM kept WHERE month IS NOT NULL GROUP BY batch_year, month, end_lat, end_lng"""


def heat_grid_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Start heat on a 0.001-degree grid, scaled per batch and month."""
    cells = heat.grid_cells(lake_rows(spark, tables_dir), ["batch_year", "month"], cell=0.001)
    return heat.normalize(cells, ["batch_year", "month"]).select(
        "batch_year", "month", "lat_cell", "lng_cell", "trips", "weight"
    )


HEAT_GRID_CELLS_SQL = KEPT_SQL + """
SELECT batch_year, month, CAST(floor(start_lat * 1000) AS BIGINT) AS lat_cell,
       CAST(floor(start_lng * 1000) AS BIGINT) AS lng_cell, CAST(count(*) AS BIGINT) AS trips,
       count(*) / max(count(*)) OVER (PARTITION BY batch_year, month) AS weight
FROM kept WHERE month IS NOT NULL
GROUP BY batch_year, month, floor(start_lat * 1000), floor(start_lng * 1000)"""


def heat_cells_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Start cells per calendar year and month of the fact table, scaled per year."""
    cells = heat.heat_cells(loaded_trips(spark, tables_dir).filter("year IS NOT NULL"), ["year", "month"])
    return heat.normalize(cells, ["year"]).select("year", "month", "start_lat", "start_lng", "trips", "weight")


HEAT_CELLS_BY_YEAR_SQL = LOADED_TRIPS_SQL + """
SELECT year, month, start_lat, start_lng, CAST(count(*) AS BIGINT) AS trips,
       count(*) / max(count(*)) OVER (PARTITION BY year) AS weight
FROM fact WHERE year IS NOT NULL AND month IS NOT NULL GROUP BY year, month, start_lat, start_lng"""


def heat_month_comparison(spark: SparkSession, tables_dir: str, before: tuple[int, int] = (2019, 1), after: tuple[int, int] = (2020, 12)) -> DataFrame:
    """How the start heat on a 0.001-degree grid shifted from one calendar month to another."""
    return heat.compare_months(loaded_trips(spark, tables_dir), before, after)


HEAT_MONTH_COMPARISON_SQL = LOADED_TRIPS_SQL + """,
cells AS (
  SELECT CAST(floor(start_lat * 1000) AS BIGINT) AS lat_cell, CAST(floor(start_lng * 1000) AS BIGINT) AS lng_cell,
         count(*) FILTER (WHERE year = 2019) AS b, count(*) FILTER (WHERE year = 2020) AS a
  FROM fact WHERE (year = 2019 AND month = 1) OR (year = 2020 AND month = 12) GROUP BY ALL)
SELECT lat_cell, lng_cell, b AS trips_before, a AS trips_after, coalesce(b / nullif(max(b) OVER (), 0), 0) AS weight_before,
       coalesce(a / nullif(max(a) OVER (), 0), 0) AS weight_after, weight_after - weight_before AS change
FROM cells"""

"""Heat maps: trip counts per position and month, scaled to a busiest cell.

Cells are grouped on exact coordinates (or on a fixed grid), counted with a
partially aggregated ``count``, and divided by the largest cell of a scope:
the whole batch (the default, as the map was first drawn), the month (so every
month peaks at 1.0) or the calendar year. The scope maxima come from a grouped
aggregate with one row per scope; that table is bounded by twelve rows per
year, so it is broadcast to the cells instead of windowing all cells of a
scope in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def heat_cells(rows: DataFrame, keys: list[str], lat: str = "start_lat", lng: str = "start_lng") -> DataFrame:
    """Trips per ``keys`` and exact position; rows with a NULL month are left out."""
    return (
        rows.filter(F.col("month").isNotNull())
        .groupBy(*keys, lat, lng)
        .agg(F.count(F.lit(1)).alias("trips"))
    )


def grid_cells(rows: DataFrame, keys: list[str], cell: float = 0.001) -> DataFrame:
    """Trips per ``keys`` and grid square of ``cell`` degrees.

    A square is named by its south-west corner in multiples of ``cell``
    (``floor(lat / cell)``), which merges the scattered GPS starts of
    electric bikes into stable cells.
    """
    scale = 1.0 / cell
    return (
        rows.filter(F.col("month").isNotNull())
        .groupBy(
            *keys,
            F.floor(F.col("start_lat") * F.lit(scale)).cast("bigint").alias("lat_cell"),
            F.floor(F.col("start_lng") * F.lit(scale)).cast("bigint").alias("lng_cell"),
        )
        .agg(F.count(F.lit(1)).alias("trips"))
    )


def compare_months(rows: DataFrame, before: tuple[int, int], after: tuple[int, int], cell: float = 0.001) -> DataFrame:
    """Trips and weights of each grid square in two calendar months, and how its weight changed.

    A weight is relative to the month's busiest square; in a month without trips all are 0.
    """
    scale = F.lit(1.0 / cell)
    in_month = [(F.col("year") == year) & (F.col("month") == month) for year, month in (before, after)]
    cells = (
        rows.filter(in_month[0] | in_month[1])
        .groupBy(F.floor(F.col("start_lat") * scale).cast("bigint").alias("lat_cell"), F.floor(F.col("start_lng") * scale).cast("bigint").alias("lng_cell"))
        .agg(F.count_if(in_month[0]).alias("trips_before"), F.count_if(in_month[1]).alias("trips_after"))
    )
    weights = {
        f"weight_{side}": F.coalesce(F.try_divide(F.col(f"trips_{side}"), cells.agg(F.max(f"trips_{side}")).scalar()), F.lit(0.0)) for side in ("before", "after")
    }
    return cells.withColumns(weights).withColumn("change", F.col("weight_after") - F.col("weight_before"))


def normalize(cells: DataFrame, scope: list[str], count_col: str = "trips", name: str = "weight") -> DataFrame:
    """Add ``count / max(count)`` within each ``scope`` group; weights lie in (0, 1]."""
    peaks = cells.groupBy(*scope).agg(F.max(count_col).alias("_peak"))
    # One row per scope value (batch, batch-month or year): a calendar-bounded table.
    joined = cells.join(F.broadcast(peaks), scope)
    return joined.withColumn(name, F.col(count_col) / F.col("_peak")).drop("_peak")


def heat_layers(weighted: DataFrame, batch: str = "batch_year", lat: str = "start_lat", lng: str = "start_lng") -> DataFrame:
    """One map layer per (batch, month): label, visibility and sorted points.

    ``points`` lists ``[lat, lng, weight]`` sorted by latitude, then longitude.
    A layer holds one entry per distinct position of its month, which is what
    a map layer draws; for positions that vary per trip use ``grid_cells``.
    """
    point = F.array(F.col(lat), F.col(lng), F.col("weight"))
    layers = weighted.groupBy(batch, "month").agg(F.sort_array(F.collect_list(point)).alias("points"))
    return layers.select(
        batch,
        "month",
        F.format_string("%d-%02d", F.col(batch), F.col("month")).alias("layer"),
        (F.col("month") == 1).alias("visible"),
        "points",
    )

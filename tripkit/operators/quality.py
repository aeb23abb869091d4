"""Feed-quality reports over the raw trip tables.

These look at rows before they reach the lake: why the area filter drops
them, which times cannot be trusted, repeated lines, colliding row keys,
month files delivered twice, and NULL rates per column.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripkit.functions.area import SERVICE_AREA, ServiceArea, kept_flag
from tripkit.functions.geo import distance_km
from tripkit.operators.clean import ids_as_text, standardize_names, union_feeds
from tripkit.schemas import LAKE_COLUMNS

COORDINATES = ("start_lat", "start_lng", "end_lat", "end_lng")


def tagged_trips(legacy: DataFrame, modern: DataFrame) -> DataFrame:
    """Both feeds under the common names with ``source_table`` set."""
    return union_feeds(
        ids_as_text(standardize_names(legacy)).withColumn("source_table", F.lit("legacy_trips")),
        ids_as_text(standardize_names(modern)).withColumn("source_table", F.lit("modern_trips")),
    )


def drop_reason(box: ServiceArea = SERVICE_AREA) -> Column:
    """Why the area filter drops a row (NULL for kept rows).

    First that applies: a NULL or NaN coordinate, a trip end at exactly
    (0, 0), any other position outside the box.
    """
    missing = None
    for c in COORDINATES:
        test = F.col(c).isNull() | F.isnan(F.col(c))
        missing = test if missing is None else missing | test
    zero = ((F.col("start_lat") == 0) & (F.col("start_lng") == 0)) | (
        (F.col("end_lat") == 0) & (F.col("end_lng") == 0)
    )
    return (
        F.when(kept_flag(box), F.lit(None).cast("string"))
        .when(missing, F.lit("missing_coordinate"))
        .when(zero, F.lit("zero_coordinate"))
        .otherwise(F.lit("outside_area"))
    )


def dropped_trip_reasons(trips_with_city: DataFrame, box: ServiceArea = SERVICE_AREA) -> DataFrame:
    """Dropped rows per batch, city and reason."""
    return (
        trips_with_city.select("batch_year", "city", drop_reason(box).alias("reason"))
        .filter(F.col("reason").isNotNull())
        .groupBy("batch_year", "city", "reason")
        .agg(F.count(F.lit(1)).alias("trips"))
    )


def elapsed_seconds() -> Column:
    """``ended_at - started_at`` in seconds, fractions included."""
    return (F.unix_micros("ended_at") - F.unix_micros("started_at")) / F.lit(1_000_000.0)


def invalid_time_reason(tolerance_seconds: int = 60) -> Column:
    """Why a row's times or duration cannot be trusted (NULL when they can)."""
    return (
        F.when(F.col("started_at").isNull() | F.col("ended_at").isNull(), F.lit("missing_time"))
        .when(F.col("ended_at") < F.col("started_at"), F.lit("end_before_start"))
        .when(
            F.col("tripduration").isNotNull()
            & (F.abs(F.col("tripduration") - elapsed_seconds()) > tolerance_seconds),
            F.lit("duration_mismatch"),
        )
    )


def split_invalid_times(trips: DataFrame, tolerance_seconds: int = 60) -> tuple[DataFrame, DataFrame]:
    """(valid rows, quarantined rows with ``reason``) of a renamed trip feed."""
    if "tripduration" not in trips.columns:
        trips = trips.withColumn("tripduration", F.lit(None).cast("bigint"))
    tagged = trips.withColumn("reason", invalid_time_reason(tolerance_seconds))
    return tagged.filter(F.col("reason").isNull()).drop("reason"), tagged.filter(F.col("reason").isNotNull())


def cross_year_trips(kept: DataFrame) -> DataFrame:
    """Kept trips whose start year differs from their delivery batch."""
    return (
        kept.filter(F.col("year").isNotNull() & (F.col("year") != F.col("batch_year")))
        .groupBy("batch_year", "year")
        .agg(F.count(F.lit(1)).alias("trips"))
    )


def duplicate_rows(table: DataFrame, name: str) -> DataFrame:
    """Per batch: rows, distinct rows (every column, NULL equal) and repeats.

    Grouping on all columns collapses copies map-side, so a row repeated a
    million times costs one shuffled row per task.
    """
    counts = table.groupBy(*table.columns).agg(F.count(F.lit(1)).alias("_n"))
    out = counts.groupBy("batch_year").agg(
        F.sum("_n").cast("bigint").alias("rows"), F.count(F.lit(1)).alias("distinct_rows")
    )
    return out.select(
        F.lit(name).alias("table"),
        "batch_year",
        "rows",
        "distinct_rows",
        (F.col("rows") - F.col("distinct_rows")).alias("repeated"),
    )


def key_collisions(lake_rows: DataFrame, key: tuple[str, ...] = ("started_at", "ended_at", "start_lat")) -> DataFrame:
    """Key groups per batch whose rows are not all equal in the lake columns."""
    group = ["batch_year", *key]
    per_row = lake_rows.groupBy(*lake_rows.columns).agg(F.count(F.lit(1)).alias("_n"))
    out = per_row.groupBy(*group).agg(
        F.sum("_n").cast("bigint").alias("rows"), F.count(F.lit(1)).alias("distinct_rows")
    )
    return out.filter(F.col("distinct_rows") > 1)


def redelivered(kept_with_file: DataFrame, key: tuple[str, ...] = ("started_at", "ended_at", "start_lat")) -> DataFrame:
    """Per (batch, file): trips whose key an earlier batch already delivered.

    Rows are first counted per (key, batch, file), which collapses copies;
    the earliest batch per key is then a grouped ``min`` joined back on the
    key with NULL-safe equality, so no key's rows meet in one task.
    """
    per_file = kept_with_file.groupBy(*key, "batch_year", "source_file").agg(F.count(F.lit(1)).alias("_n"))
    first = per_file.groupBy(*key).agg(F.min("batch_year").alias("_first"))
    first = first.select(*[F.col(c).alias(f"_k{i}") for i, c in enumerate(key)], "_first")
    cond = [F.col(c).eqNullSafe(F.col(f"_k{i}")) for i, c in enumerate(key)]
    joined = per_file.join(first, cond).filter(F.col("batch_year") > F.col("_first"))
    return joined.groupBy("batch_year", "source_file").agg(F.sum("_n").cast("bigint").alias("trips"))


def null_profile(table: DataFrame, name: str) -> DataFrame:
    """Per batch and column (except ``batch_year``): rows and NULL count."""
    columns = [c for c in table.columns if c != "batch_year"]
    aggs = [F.count(F.lit(1)).alias("rows")] + [
        F.count_if(F.col(f"`{c}`").isNull()).alias(f"n{i}") for i, c in enumerate(columns)
    ]
    wide = table.groupBy("batch_year").agg(*aggs)
    stacked = F.explode(
        F.array(*[F.struct(F.lit(c).alias("column"), F.col(f"n{i}").alias("nulls")) for i, c in enumerate(columns)])
    )
    return wide.select(F.lit(name).alias("table"), "batch_year", "rows", stacked.alias("s")).select(
        "table", "batch_year", "s.column", "rows", "s.nulls"
    )


def fast_trip_report(trips_with_city: DataFrame, max_kmh: float = 40.0) -> DataFrame:
    """Per batch and city: timed trips and those faster than ``max_kmh`` dock to dock.

    A timed trip has both times with the end after the start; its speed is
    the great-circle distance between its docks over the elapsed time. Trips
    faster than a bike can go point at wrong times or wrong positions.
    """
    elapsed = elapsed_seconds()
    timed = trips_with_city.filter(elapsed > 0)
    kmh = distance_km("start_lat", "start_lng", "end_lat", "end_lng") / (elapsed / F.lit(3600.0))
    out = timed.groupBy("batch_year", "city").agg(
        F.count(F.lit(1)).alias("timed_trips"), F.count_if(kmh > max_kmh).alias("too_fast")
    )
    return out.withColumn("share", F.col("too_fast") / F.col("timed_trips"))


def unusual_days(trips_with_city: DataFrame) -> DataFrame:
    """Each city's trips per day against the same weekday up to four weeks before and after.

    Repeated rows, whatever batch delivered them, are one trip. A city has a row for each day
    from its first to its last trip; ``expected`` is the median of the comparable days.
    """
    columns = [name for name in LAKE_COLUMNS if name != "batch_year"]
    once = trips_with_city.filter(F.col("started_at").isNotNull()).select("city", *columns).distinct()
    daily = once.groupBy("city", F.to_date("started_at").alias("day")).agg(F.count(F.lit(1)).alias("trips"))
    days = daily.groupBy("city").agg(F.min("day").alias("first"), F.max("day").alias("last")).select("city", F.explode(F.sequence("first", "last")).alias("day"))
    whole = days.join(daily, ["city", "day"], "left").fillna(0, ["trips"])
    in_order = Window.partitionBy("city").orderBy("day")  # one row per day
    others = [shift("trips", 7 * weeks).over(in_order) for weeks in range(1, 5) for shift in (F.lag, F.lead)]
    known = whole.withColumn("others", F.sort_array(F.array_compact(F.array(*others))))
    middle = [F.try_element_at("others", F.expr(f"int((size(others) + {odd}) div 2)")) for odd in (1, 2)]
    expected = F.when(F.size("others") > 0, (middle[0] + middle[1]) / 2)
    return known.withColumn("expected", expected).select("city", "day", "trips", "expected", F.try_divide(F.col("trips") - F.col("expected"), F.col("expected")).alias("change"))

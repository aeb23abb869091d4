"""Cleaning: one schema for both layouts, calendar columns, the area filter.

Both layouts are renamed to the common trip names, unioned by name (columns
one layout lacks become NULL), given ``year`` and ``month`` of the start time,
and filtered to trips whose two ends lie in the service area. Every step is a
built-in expression, so Catalyst pushes the area filter through the union into
both Parquet scans and prunes the dropped identifier columns.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripkit.functions.area import SERVICE_AREA, ServiceArea, in_service_area, kept_flag
from tripkit.functions.names import city_of
from tripkit.schemas import IDENTIFIER_COLUMNS, LAKE, LEGACY_RENAMES


def standardize_names(df: DataFrame) -> DataFrame:
    """Rename legacy columns to the common trip names; others are untouched."""
    present = {old: new for old, new in LEGACY_RENAMES.items() if old in df.columns}
    return df.withColumnsRenamed(present) if present else df


def union_feeds(*dfs: DataFrame) -> DataFrame:
    """Bag union by column name; a column one side lacks is NULL there."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)


def with_calendar(df: DataFrame) -> DataFrame:
    """Add ``year`` and ``month`` of ``started_at`` (NULL when it is NULL)."""
    return df.withColumns({"year": F.year("started_at"), "month": F.month("started_at")})


def within_bounds(df: DataFrame, box: ServiceArea = SERVICE_AREA) -> DataFrame:
    """Keep trips whose both ends lie in ``box``; NULL or NaN drops a trip."""
    return df.filter(in_service_area(box))


def drop_identifiers(df: DataFrame) -> DataFrame:
    """Drop station ids, bike id and ride id, where present."""
    return df.drop(*[c for c in IDENTIFIER_COLUMNS if c in df.columns])


def with_city(df: DataFrame, path_col: str = "source_file") -> DataFrame:
    """Add ``city`` from the base name of the source file."""
    return df.withColumn("city", city_of(F.col(path_col)))


def to_lake_columns(df: DataFrame, *keep: str) -> DataFrame:
    """Select the lake's 17 columns in order, NULL-filling absent ones."""
    cols: list[Column] = []
    for field in LAKE.fields:
        if field.name in df.columns:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return df.select(*cols, *keep)


def ids_as_text(df: DataFrame) -> DataFrame:
    """Station ids as text: numbers in the legacy layout, text like ``5521.07`` in the modern one.

    Unioning the two id types directly would let ANSI type coercion pick a
    numeric type and fail on the modern ids, so both sides carry text.
    """
    ids = {c: F.col(c).cast("string") for c in ("start_station_id", "end_station_id") if c in df.columns}
    return df.withColumns(ids) if ids else df


def trips(legacy: DataFrame, modern: DataFrame) -> DataFrame:
    """Both trip feeds under the common names, unfiltered, repeats kept."""
    return union_feeds(ids_as_text(standardize_names(legacy)), ids_as_text(standardize_names(modern)))


def cleaned_trips(legacy: DataFrame, modern: DataFrame, box: ServiceArea = SERVICE_AREA) -> DataFrame:
    """The lake rows of both feeds: renamed, unioned, dated, area-filtered.

    ``batch_year`` stays the row's delivery batch; ``year`` is the calendar
    year of the start, so late rows of the previous December keep their batch.
    """
    df = with_calendar(trips(legacy, modern))
    return to_lake_columns(drop_identifiers(within_bounds(df, box)))


def area_audit(df: DataFrame, box: ServiceArea = SERVICE_AREA, by: str = "batch_year") -> DataFrame:
    """Rows before and after the area filter, and their difference, per ``by``.

    One aggregation pass: ``count(*)`` and a conditional count, so the input
    is read once instead of once per count.
    """
    kept = F.count_if(kept_flag(box))
    return (
        df.groupBy(by)
        .agg(F.count(F.lit(1)).alias("rows_read"), kept.alias("rows_kept"))
        .withColumn("rows_dropped", F.col("rows_read") - F.col("rows_kept"))
    )

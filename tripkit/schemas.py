"""Declared schemas of the trip feeds, the lake and the fact table.

Schemas are fixed, never inferred: CSV cells bind by position, and the lake
is always read with the declared column list, because inference over batches
of different layouts silently loses columns.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 15-column legacy CSV layout (used by both cities before the modern
# layout and by Jersey City throughout). Column names follow the parsed
# trip tables; in the CSV files they bind by position.
LEGACY_CSV = T.StructType(
    [
        T.StructField("tripduration", T.LongType()),
        T.StructField("starttime", T.TimestampType()),
        T.StructField("stoptime", T.TimestampType()),
        T.StructField("start_station_id", T.IntegerType()),
        T.StructField("start_station_name", T.StringType()),
        T.StructField("start_station_latitude", T.DoubleType()),
        T.StructField("start_station_longitude", T.DoubleType()),
        T.StructField("end_station_id", T.IntegerType()),
        T.StructField("end_station_name", T.StringType()),
        T.StructField("end_station_latitude", T.DoubleType()),
        T.StructField("end_station_longitude", T.DoubleType()),
        T.StructField("bikeid", T.LongType()),
        T.StructField("usertype", T.StringType()),
        T.StructField("birth_year", T.IntegerType()),
        T.StructField("gender", T.IntegerType()),
    ]
)

# The 13-column modern CSV layout (New York City from 2020).
MODERN_CSV = T.StructType(
    [
        T.StructField("ride_id", T.StringType()),
        T.StructField("rideable_type", T.StringType()),
        T.StructField("started_at", T.TimestampType()),
        T.StructField("ended_at", T.TimestampType()),
        T.StructField("start_station_name", T.StringType()),
        T.StructField("start_station_id", T.StringType()),
        T.StructField("end_station_name", T.StringType()),
        T.StructField("end_station_id", T.StringType()),
        T.StructField("start_lat", T.DoubleType()),
        T.StructField("start_lng", T.DoubleType()),
        T.StructField("end_lat", T.DoubleType()),
        T.StructField("end_lng", T.DoubleType()),
        T.StructField("member_casual", T.StringType()),
    ]
)

# Trip tables carry where each row came from.
FEED_COLUMNS = T.StructType(
    [
        T.StructField("batch_year", T.IntegerType()),
        T.StructField("source_file", T.StringType()),
    ]
)

LEGACY_TABLE = T.StructType(LEGACY_CSV.fields + FEED_COLUMNS.fields)
MODERN_TABLE = T.StructType(MODERN_CSV.fields + FEED_COLUMNS.fields)

# Legacy names that differ from the common trip names.
LEGACY_RENAMES = {
    "starttime": "started_at",
    "stoptime": "ended_at",
    "start_station_latitude": "start_lat",
    "start_station_longitude": "start_lng",
    "end_station_latitude": "end_lat",
    "end_station_longitude": "end_lng",
}

# Identifiers the lake does not keep.
IDENTIFIER_COLUMNS = ("start_station_id", "end_station_id", "bikeid", "ride_id")

# One cleaned trip as written to the lake (batch_year is the folder).
LAKE = T.StructType(
    [
        T.StructField("batch_year", T.IntegerType()),
        T.StructField("tripduration", T.LongType()),
        T.StructField("started_at", T.TimestampType()),
        T.StructField("ended_at", T.TimestampType()),
        T.StructField("start_station_name", T.StringType()),
        T.StructField("start_lat", T.DoubleType()),
        T.StructField("start_lng", T.DoubleType()),
        T.StructField("end_station_name", T.StringType()),
        T.StructField("end_lat", T.DoubleType()),
        T.StructField("end_lng", T.DoubleType()),
        T.StructField("usertype", T.StringType()),
        T.StructField("birth_year", T.IntegerType()),
        T.StructField("gender", T.IntegerType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("month", T.IntegerType()),
        T.StructField("rideable_type", T.StringType()),
        T.StructField("member_casual", T.StringType()),
    ]
)
LAKE_COLUMNS = tuple(LAKE.fieldNames())

# The 16 columns declared over a lake batch (the external table).
DECLARED = T.StructType(
    [
        T.StructField("tripduration", T.DecimalType(38, 9)),
        T.StructField("started_at", T.TimestampType()),
        T.StructField("ended_at", T.TimestampType()),
        T.StructField("start_station_name", T.StringType()),
        T.StructField("start_lat", T.DoubleType()),
        T.StructField("start_lng", T.DoubleType()),
        T.StructField("end_station_name", T.StringType()),
        T.StructField("end_lat", T.DoubleType()),
        T.StructField("end_lng", T.DoubleType()),
        T.StructField("usertype", T.StringType()),
        T.StructField("birth_year", T.LongType()),
        T.StructField("gender", T.LongType()),
        T.StructField("year", T.LongType()),
        T.StructField("month", T.LongType()),
        T.StructField("rideable_type", T.StringType()),
        T.StructField("member_casual", T.StringType()),
    ]
)
DECLARED_COLUMNS = tuple(DECLARED.fieldNames())

# The fact table: row key, the declared columns, and the partition column.
FACT = T.StructType(
    [T.StructField("unique_row_id", T.BinaryType())]
    + DECLARED.fields
    + [T.StructField("start_date", T.DateType())]
)
FACT_COLUMNS = tuple(FACT.fieldNames())

# Column descriptions stored with the fact table.
FACT_COMMENTS = {
    "unique_row_id": "MD5 of start time, end time and start latitude as text; loads insert a key once.",
    "tripduration": "Seconds from start to end as the operator reports them.",
    "start_lat": "Latitude where the trip began, in degrees.",
    "start_lng": "Longitude where the trip began, in degrees.",
    "end_lat": "Latitude where the trip ended, in degrees.",
    "end_lng": "Longitude where the trip ended, in degrees.",
    "rideable_type": "Classic, electric or docked bike; NULL in the legacy layout.",
    "member_casual": "Whether the rider has a membership; NULL in the legacy layout.",
}


def ddl(schema: T.StructType, comments: dict[str, str] | None = None) -> str:
    """Column list of ``schema`` in SQL DDL form, with optional comments."""
    comments = comments or {}
    parts = []
    for field in schema.fields:
        text = f"`{field.name}` {field.dataType.simpleString()}"
        if field.name in comments:
            escaped = comments[field.name].replace("'", "\\'")
            text += f" COMMENT '{escaped}'"
        parts.append(text)
    return ", ".join(parts)

"""Reporting tables in which the trips of both layouts can be compared."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripkit.operators.reports import rider_age
from tripkit.operators.stations import both_ends, normalized_name


def believable_trips(fact: DataFrame) -> DataFrame:
    """Each trip once, without those that lack a time or end before they start."""
    return fact.distinct().filter(F.col("ended_at") >= F.col("started_at"))


def station_names(trips: DataFrame) -> DataFrame:
    """Every spelling of a station (``spelling``) with the most frequent one (``station``), ties in code-point order."""
    counts = both_ends(trips).filter(F.col("station").isNotNull()).groupBy(F.col("station").alias("spelling")).agg(F.count(F.lit(1)).alias("n"))
    named = counts.withColumn("norm", normalized_name(F.col("spelling")))
    usual = named.groupBy("norm").agg(F.min(F.struct(-F.col("n"), F.col("spelling").alias("station"))).alias("best"))
    return named.join(usual, "norm").select("spelling", F.col("best.station").alias("station"), "n")


def mart_trips(trips: DataFrame, names: DataFrame) -> DataFrame:
    """Trips with minutes, rider kind and station names that mean the same in both layouts."""
    for end in ("start", "end"):
        spelled = names.select(F.col("spelling").alias(f"{end}_station_name"), F.col("station").alias(f"{end}_station"))
        trips = trips.join(spelled, f"{end}_station_name", "left")
    elapsed = (F.unix_micros("ended_at") - F.unix_micros("started_at")) / 60e6
    kind = F.when(F.col("usertype") == "Subscriber", "member").when(F.col("usertype") == "Customer", "casual")
    return trips.select(
        "start_date",
        "started_at",
        "ended_at",
        F.coalesce(F.col("tripduration").cast("double") / 60, elapsed).alias("minutes"),
        "start_station",
        "start_lat",
        "start_lng",
        "end_station",
        "end_lat",
        "end_lng",
        F.coalesce("member_casual", kind).alias("rider"),
        rider_age().alias("age"),
        "gender",
        "rideable_type",
    )

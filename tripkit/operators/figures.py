"""All dashboard figures in one table, from one pass over the fact table.

The trips are counted by every combination of columns that a figure needs at once
(grouping sets), and the figures are derived from these counts. The counts hold one
row per station name, age or month, so all later steps are small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripkit.operators.reports import minutes, ranked, rider_age, with_share
from tripkit.session import stored

KEYS = ["year", "month", "start_station_name", "usertype", "member_casual", "gender", "age"]
SETS = [[], ["year"], ["year", "month"], ["start_station_name"], ["year", "usertype"], ["year", "member_casual"], ["year", "gender"], ["year", "age"]]


def trip_counts(fact: DataFrame) -> DataFrame:
    """Trips and mean minutes for every set of keys; ``keys`` names the set, as other keys are NULL in its rows."""
    counted = fact.withColumn("age", rider_age()).groupingSets(SETS, *KEYS).agg(
        F.grouping_id(*KEYS).alias("id"), F.count(F.lit(1)).alias("trips"), F.avg(minutes()).alias("avg_minutes")
    )
    name = F.lit(None).cast("string")
    for keys in SETS:
        grouped_away = sum(1 << (len(KEYS) - 1 - KEYS.index(key)) for key in KEYS if key not in keys)
        name = F.when(F.col("id") == grouped_away, F.lit(",".join(keys))).otherwise(name)
    return counted.withColumn("keys", name).drop("id")


def _figure(rows: DataFrame, figure: str, period: Column, item: Column, value: Column) -> DataFrame:
    return rows.select(F.lit(figure).alias("figure"), period.cast("string").alias("period"), item.cast("string").alias("item"), value.cast("double").alias("value"))


def dashboard_figures(fact: DataFrame, stations: int = 10) -> DataFrame:
    """One row per ``figure``, ``period`` and ``item`` with its ``value``.

    Figures carry the names of the reports that define them. Periods are a year,
    a month like ``2020-04`` or ``all``.
    """
    counts = stored(trip_counts(fact), "trip-counts")
    every, year = F.lit("all"), F.col("year")

    def of(*keys: str) -> DataFrame:
        rows = counts.where(F.col("keys") == ",".join(keys))
        return rows.dropna(subset=list(keys)) if keys else rows

    month = F.format_string("%d-%02d", year, F.col("month"))
    top = ranked(of("start_station_name"), [], [F.desc("trips"), F.asc("start_station_name")], stations)
    of_gender = {"male": F.col("gender") == 1, "female": F.col("gender") == 2, "unspecified": ~F.col("gender").isin(1, 2)}
    genders = of("year", "gender").groupBy("year").agg(F.sum("trips").alias("trips"), *(F.sum(F.when(test, F.col("trips")).otherwise(0)).alias(name) for name, test in of_gender.items()))
    shares = {name: F.col(name) / F.col("trips") for name in of_gender} | {"ratio": F.try_divide(F.col("male").cast("double"), F.col("female").cast("double"))}
    figures = [
        _figure(of().agg(F.coalesce(F.sum("trips"), F.lit(0)).alias("trips")), "total_trips", every, every, F.col("trips")),
        _figure(of("year"), "avg_trip_minutes", year, every, F.col("avg_minutes")),
        _figure(counts.where("keys = 'year,month' and year is not null"), "monthly_trip_volume", month, every, F.col("trips")),
        _figure(top, "top_start_stations", every, F.col("start_station_name"), F.col("trips")),
        *(_figure(with_share(of("year", kind), ["year"]), f"{kind}_share", year, F.col(kind), F.col("share")) for kind in ("usertype", "member_casual")),
        _figure(genders.select("year", F.explode(F.create_map(*(x for name, share in shares.items() for x in (F.lit(name), share)))).alias("item", "share")), "gender_share", year, F.col("item"), F.col("share")),
        _figure(of("year", "age"), "age_distribution", year, F.col("age"), F.col("trips")),
    ]
    whole = figures[0]
    for figure in figures[1:]:
        whole = whole.union(figure)
    return whole

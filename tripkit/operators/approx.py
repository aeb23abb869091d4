"""Approximate aggregates for dashboards over the full trip history.

Quantiles use ``percentile_approx`` (a mergeable quantile sketch per group),
distinct counts use ``approx_count_distinct`` (HyperLogLog++), sampling uses
Bernoulli ``sample``, and heavy routes ``approx_top_k`` (a frequent-items sketch).
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripkit.operators.reports import minutes, rider_age


def approx_median_minutes(fact: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Per year: approximate median trip minutes (rank error 1/accuracy) and exact count."""
    return (
        fact.filter(F.col("year").isNotNull() & F.col("tripduration").isNotNull())
        .groupBy("year")
        .agg(
            F.percentile_approx(minutes(), 0.5, accuracy).alias("median_minutes"),
            F.count(F.lit(1)).alias("trips"),
        )
    )


def approx_age_quantiles(fact: DataFrame, quantiles: tuple[float, ...] = (0.25, 0.5, 0.75), accuracy: int = 1000) -> DataFrame:
    """Per year and quantile: approximate rider age, untrimmed."""
    qs = F.array(*[F.lit(q) for q in quantiles])
    per_year = (
        fact.filter(F.col("year").isNotNull() & F.col("birth_year").isNotNull())
        .groupBy("year")
        .agg(F.percentile_approx(rider_age().cast("double"), qs, accuracy).alias("ages"))
    )
    return per_year.select(
        "year", F.posexplode(F.col("ages")).alias("i", "age_q")
    ).select("year", qs[F.col("i")].alias("q"), F.col("age_q").cast("double").alias("age_q"))


def approx_distinct_stations(fact: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per month: approximate number of distinct start station names."""
    return (
        fact.filter(F.col("year").isNotNull() & F.col("month").isNotNull() & F.col("start_station_name").isNotNull())
        .groupBy("year", "month")
        .agg(F.approx_count_distinct("start_station_name", rsd).alias("stations"))
    )


def sampled_monthly_volume(fact: DataFrame, fraction: float = 0.01, seed: int | None = 7) -> DataFrame:
    """Monthly trips estimated from a Bernoulli sample of the rows."""
    scale = 1.0 / fraction
    return (
        fact.filter(F.col("year").isNotNull())
        .sample(withReplacement=False, fraction=fraction, seed=seed)
        .groupBy("year", "month")
        .agg(F.round(F.count(F.lit(1)) * F.lit(scale)).cast("bigint").alias("estimate"))
    )


def heavy_routes(fact: DataFrame, report_share: float = 0.0075, tracked: int = 10_000) -> DataFrame:
    """Routes whose approximate trips reach ``report_share`` of all named trips.

    One pass with Spark's frequent-items sketch, which tracks up to ``tracked``
    routes per task and merges them; only the sketches cross the shuffle.
    """
    mark = "\u001f"  # a control character that station names do not hold
    named = fact.filter(F.col("start_station_name").isNotNull() & F.col("end_station_name").isNotNull())
    routes = named.select(F.concat("start_station_name", F.lit(mark), "end_station_name").alias("route"))
    most = math.ceil(1 / report_share)  # no more routes can have that share
    found = routes.agg(F.count("*").alias("all"), F.expr(f"approx_top_k(route, {most}, {tracked})").alias("top"))
    ends = F.split("item", mark)
    return (
        found.select("all", F.inline("top"))
        .where(F.col("count") >= F.col("all") * report_share)
        .select(ends[0].alias("start_station_name"), ends[1].alias("end_station_name"), F.col("count").alias("trips"))
    )

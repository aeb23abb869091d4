"""Ridership reports over the fact table.

Every function takes fact-table rows (``year`` and ``month`` as bigint,
``tripduration`` as decimal seconds) and returns a small aggregate. All of
them are built-in aggregations with map-side partial aggregation; windows run
only over already aggregated rows (at most one row per month or station), and
per-year totals are joined back from a grouped aggregate with one row per
year instead of a window that would put a whole year into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def ranked(df: DataFrame, partition: list[str], order: list[Column], k: int, name: str = "rank") -> DataFrame:
    """Keep the first ``k`` rows of each partition by ``order``, numbered from 1."""
    w = Window.partitionBy(*partition).orderBy(*order) if partition else Window.orderBy(*order)
    return df.withColumn(name, F.row_number().over(w)).filter(F.col(name) <= k)


def top_k(df: DataFrame, order: list[Column], k: int, name: str = "rank") -> DataFrame:
    """Global top ``k`` by ``order`` with a 1-based rank column.

    ``orderBy().limit()`` plans as a per-partition top-k followed by one small
    merge, so no task ever holds more than ``k`` rows per input partition.
    """
    head = df.orderBy(*order).limit(k)
    return head.withColumn(name, F.row_number().over(Window.orderBy(*order)))


def with_share(df: DataFrame, by: list[str], count_col: str = "trips", name: str = "share") -> DataFrame:
    """Add ``count / sum(count)`` within each ``by`` group.

    Group totals come from a grouped aggregate of ``df`` (one row per group,
    e.g. per year) joined back, so no group is funnelled through one task.
    """
    totals = df.groupBy(*by).agg(F.sum(count_col).alias("_total"))
    return df.join(totals, by).withColumn(name, F.col(count_col) / F.col("_total")).drop("_total")


def minutes(col: str = "tripduration") -> Column:
    """Duration in minutes as a double."""
    return F.col(col).cast("double") / 60.0


def total_trips(fact: DataFrame) -> DataFrame:
    """Number of trips loaded, repeats included."""
    return fact.agg(F.count(F.lit(1)).alias("trips"))


def avg_trip_minutes(fact: DataFrame) -> DataFrame:
    """Mean trip minutes per calendar year over rows with a duration."""
    return (
        fact.filter(F.col("year").isNotNull())
        .groupBy("year")
        .agg(F.avg(minutes()).alias("avg_minutes"), F.count("tripduration").alias("trips_with_duration"))
    )


def monthly_volume(fact: DataFrame) -> DataFrame:
    """Trips per calendar year and month."""
    return fact.filter(F.col("year").isNotNull()).groupBy("year", "month").agg(F.count(F.lit(1)).alias("trips"))


def peak_months(fact: DataFrame, k: int = 3) -> DataFrame:
    """Each year's ``k`` busiest months, ties broken by the earlier month."""
    vol = monthly_volume(fact)
    out = ranked(vol, ["year"], [F.col("trips").desc(), F.col("month").asc()], k)
    return out.select("year", F.col("rank").cast("int").alias("rank"), "month", "trips")


def _shifted_change(vol: DataFrame, prev_year: Column, prev_month: Column, prev_name: str) -> DataFrame:
    prev = vol.select(
        F.col("year").alias("_py"), F.col("month").alias("_pm"), F.col("trips").alias(prev_name)
    )
    keyed = vol.withColumns({"_py": prev_year, "_pm": prev_month})
    joined = keyed.join(prev, ["_py", "_pm"], "left")
    return joined.select(
        "year",
        "month",
        "trips",
        prev_name,
        F.try_divide(F.col("trips") - F.col(prev_name), F.col(prev_name).cast("double")).alias("change"),
    )


def monthly_change(fact: DataFrame) -> DataFrame:
    """Relative change against the previous calendar month (NULL after a gap)."""
    vol = monthly_volume(fact)
    prev_year = F.when(F.col("month") == 1, F.col("year") - 1).otherwise(F.col("year"))
    prev_month = F.when(F.col("month") == 1, F.lit(12).cast("bigint")).otherwise(F.col("month") - 1)
    return _shifted_change(vol, prev_year, prev_month, "prev_trips")


def monthly_yoy_change(fact: DataFrame) -> DataFrame:
    """Relative change against the same month one year earlier."""
    vol = monthly_volume(fact)
    return _shifted_change(vol, F.col("year") - 1, F.col("month"), "prev_year_trips")


def top_stations(fact: DataFrame, column: str = "start_station_name", k: int = 10) -> DataFrame:
    """The ``k`` most used stations by exact name; ties by name, code-point order."""
    counts = fact.filter(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("trips"))
    out = top_k(counts, [F.col("trips").desc(), F.col(column).asc()], k)
    return out.select(F.col("rank").cast("int").alias("rank"), column, "trips")


def top_routes(fact: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most travelled (start, end) routes, self-loops included."""
    counts = (
        fact.filter(F.col("start_station_name").isNotNull() & F.col("end_station_name").isNotNull())
        .groupBy("start_station_name", "end_station_name")
        .agg(F.count(F.lit(1)).alias("trips"))
    )
    order = [F.col("trips").desc(), F.col("start_station_name").asc(), F.col("end_station_name").asc()]
    out = top_k(counts, order, k)
    return out.select(F.col("rank").cast("int").alias("rank"), "start_station_name", "end_station_name", "trips")


def top_stations_per_month(fact: DataFrame, k: int = 5) -> DataFrame:
    """For each (year, month), the ``k`` busiest start stations."""
    counts = (
        fact.filter(F.col("year").isNotNull() & F.col("month").isNotNull() & F.col("start_station_name").isNotNull())
        .groupBy("year", "month", "start_station_name")
        .agg(F.count(F.lit(1)).alias("trips"))
    )
    out = ranked(counts, ["year", "month"], [F.col("trips").desc(), F.col("start_station_name").asc()], k)
    return out.select("year", "month", F.col("rank").cast("int").alias("rank"), "start_station_name", "trips")


def share_by(fact: DataFrame, column: str) -> DataFrame:
    """Per year, each value of ``column``: trips and share of the year's trips."""
    counts = (
        fact.filter(F.col("year").isNotNull() & F.col(column).isNotNull())
        .groupBy("year", column)
        .agg(F.count(F.lit(1)).alias("trips"))
    )
    return with_share(counts, ["year"]).select("year", column, "trips", "share")


def gender_share(fact: DataFrame) -> DataFrame:
    """Per year, male (1), female (2) and unspecified (other) counts and shares."""
    g = F.col("gender")
    counts = (
        fact.filter(F.col("year").isNotNull() & g.isNotNull())
        .groupBy("year")
        .agg(
            F.count_if(g == 1).alias("male"),
            F.count_if(g == 2).alias("female"),
            F.count_if((g != 1) & (g != 2)).alias("unspecified"),
        )
    )
    total = (F.col("male") + F.col("female") + F.col("unspecified")).cast("double")
    return counts.select(
        "year",
        "male",
        "female",
        "unspecified",
        (F.col("male") / total).alias("male_share"),
        (F.col("female") / total).alias("female_share"),
        (F.col("unspecified") / total).alias("unspecified_share"),
        F.try_divide(F.col("male").cast("double"), F.col("female").cast("double")).alias("ratio"),
    )


def rider_age() -> Column:
    """Age at the trip: calendar year minus stated birth year, untrimmed."""
    return (F.col("year") - F.col("birth_year")).cast("bigint")


def age_distribution(fact: DataFrame, width: int = 1) -> DataFrame:
    """Trips per year and age (bucketed by ``width`` years), untrimmed."""
    age = rider_age() if width == 1 else (F.floor(rider_age() / width) * width).cast("bigint")
    return (
        fact.filter(F.col("year").isNotNull() & F.col("birth_year").isNotNull())
        .groupBy("year", age.alias("age"))
        .agg(F.count(F.lit(1)).alias("trips"))
    )


def age_gender_distribution(fact: DataFrame) -> DataFrame:
    """Trips per year, stored gender code and age."""
    return (
        fact.filter(F.col("year").isNotNull() & F.col("birth_year").isNotNull() & F.col("gender").isNotNull())
        .groupBy("year", "gender", rider_age().alias("age"))
        .agg(F.count(F.lit(1)).alias("trips"))
    )


def station_flow_balance(fact: DataFrame) -> DataFrame:
    """Per (year, month, station): departures, arrivals and net arrivals.

    Each trip is expanded to a departure of its start and an arrival at its
    end, then one grouped aggregation counts both, instead of two
    aggregations and a full outer join.
    """
    ends = F.explode(
        F.array(
            F.struct(F.col("start_station_name").alias("station"), F.lit(1).alias("d"), F.lit(0).alias("a")),
            F.struct(F.col("end_station_name").alias("station"), F.lit(0).alias("d"), F.lit(1).alias("a")),
        )
    )
    flows = (
        fact.filter(F.col("year").isNotNull() & F.col("month").isNotNull())
        .select("year", "month", ends.alias("e"))
        .select("year", "month", "e.*")
        .filter(F.col("station").isNotNull())
    )
    out = flows.groupBy("year", "month", "station").agg(
        F.sum("d").cast("bigint").alias("departures"), F.sum("a").cast("bigint").alias("arrivals")
    )
    return out.withColumn("net", F.col("arrivals") - F.col("departures"))


def round_trip_share(fact: DataFrame) -> DataFrame:
    """Per month, trips that end at the station they started from."""
    named = (
        F.col("year").isNotNull()
        & F.col("month").isNotNull()
        & F.col("start_station_name").isNotNull()
        & F.col("end_station_name").isNotNull()
    )
    out = (
        fact.filter(named)
        .groupBy("year", "month")
        .agg(
            F.count(F.lit(1)).alias("trips"),
            F.count_if(F.col("start_station_name") == F.col("end_station_name")).alias("round_trips"),
        )
    )
    return out.withColumn("share", F.col("round_trips") / F.col("trips"))


def daily_volume(fact: DataFrame) -> DataFrame:
    """Trips per start date, the fact table's partition grain."""
    return fact.filter(F.col("start_date").isNotNull()).groupBy("start_date").agg(F.count(F.lit(1)).alias("trips"))


def member_share_by_month(fact: DataFrame) -> DataFrame:
    """Per month, members, casual riders, other values and the member share."""
    mc = F.col("member_casual")
    out = (
        fact.filter(F.col("year").isNotNull() & F.col("month").isNotNull() & mc.isNotNull())
        .groupBy("year", "month")
        .agg(
            F.count_if(mc == "member").alias("members"),
            F.count_if(mc == "casual").alias("casuals"),
            F.count_if((mc != "member") & (mc != "casual")).alias("others"),
        )
    )
    total = (F.col("members") + F.col("casuals") + F.col("others")).cast("double")
    return out.withColumn("share", F.col("members") / total)


def rideable_type_share(fact: DataFrame) -> DataFrame:
    """Per month and bike type: trips and share of the month's typed trips."""
    counts = (
        fact.filter(F.col("year").isNotNull() & F.col("month").isNotNull() & F.col("rideable_type").isNotNull())
        .groupBy("year", "month", "rideable_type")
        .agg(F.count(F.lit(1)).alias("trips"))
    )
    return with_share(counts, ["year", "month"]).select("year", "month", "rideable_type", "trips", "share")


def duration_by_usertype(fact: DataFrame) -> DataFrame:
    """Per year and legacy user type: trips, mean and longest minutes."""
    return (
        fact.filter(F.col("year").isNotNull() & F.col("usertype").isNotNull() & F.col("tripduration").isNotNull())
        .groupBy("year", "usertype")
        .agg(
            F.count(F.lit(1)).alias("trips"),
            F.avg(minutes()).alias("avg_minutes"),
            (F.max("tripduration").cast("double") / 60.0).alias("max_minutes"),
        )
    )


def monthly_active_stations(fact: DataFrame) -> DataFrame:
    """Per month: distinct start stations in use and trips."""
    return (
        fact.filter(F.col("year").isNotNull() & F.col("month").isNotNull() & F.col("start_station_name").isNotNull())
        .groupBy("year", "month")
        .agg(F.count_distinct("start_station_name").alias("stations"), F.count(F.lit(1)).alias("trips"))
    )


def duration_histogram(fact: DataFrame, bucket_seconds: int = 300) -> DataFrame:
    """Trips per year and duration bucket of ``bucket_seconds`` (floor)."""
    bucket = F.floor(F.col("tripduration") / F.lit(bucket_seconds)).cast("bigint")
    return (
        fact.filter(F.col("year").isNotNull() & F.col("tripduration").isNotNull())
        .groupBy("year", bucket.alias("bucket"))
        .agg(F.count(F.lit(1)).alias("trips"))
    )


def weekday_hour_profile(trips_with_city: DataFrame) -> DataFrame:
    """Trips per city, weekday (1 = Sunday ... 7 = Saturday) and start hour."""
    return (
        trips_with_city.filter(F.col("started_at").isNotNull())
        .groupBy("city", F.dayofweek("started_at").alias("weekday"), F.hour("started_at").alias("hour"))
        .agg(F.count(F.lit(1)).alias("trips"))
    )

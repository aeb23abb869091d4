"""Station views: name variants, position variants and the station directory.

Stations are known only by name (the lake drops station ids), so these
reports show where names need merging and what each name stands for.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripkit.operators.nearest import nearest_places
from tripkit.operators.reports import rider_age
from tripkit.session import stored


def both_ends(df: DataFrame, *extra: str) -> DataFrame:
    """One row per trip end: ``station`` and ``is_start``, plus ``extra`` columns.

    ``explode`` of a two-element array keeps this a narrow (shuffle-free)
    step ahead of the grouped aggregation that follows.
    """
    ends = F.explode(
        F.array(
            F.struct(F.col("start_station_name").alias("station"), F.lit(True).alias("is_start")),
            F.struct(F.col("end_station_name").alias("station"), F.lit(False).alias("is_start")),
        )
    )
    return df.select(*extra, ends.alias("e")).select(*extra, "e.station", "e.is_start")


def normalized_name(name: Column) -> Column:
    """Name without surrounding white space, lower-cased (Unicode rules)."""
    return F.lower(F.regexp_replace(name, r"(?U)^\s+|\s+$", ""))


def name_variants(trips: DataFrame) -> DataFrame:
    """Normalized names with two or more raw spellings, and the trips that use any of them.

    A trip that starts and ends at the same station counts once, however its two
    ends are spelled. Trips are first counted per combination of spellings, so
    the list gathered per name holds distinct spellings only.
    """
    names = F.array_compact(F.array("start_station_name", "end_station_name"))
    counted = trips.groupBy(names.alias("names")).agg(F.count(F.lit(1)).alias("n"))
    per_name = counted.select("n", "names", F.explode(F.array_distinct(F.transform("names", normalized_name))).alias("norm"))
    spelled = per_name.select("norm", "n", F.filter("names", lambda name: normalized_name(name) == F.col("norm")).alias("own"))
    out = spelled.groupBy("norm").agg(
        F.sort_array(F.array_distinct(F.flatten(F.collect_set("own")))).alias("variants"), F.sum("n").cast("bigint").alias("trips")
    )
    return out.filter(F.size("variants") >= 2).select("norm", "variants", "trips")


def coordinate_variants(starts: DataFrame) -> DataFrame:
    """Start names recorded with more than one distinct (lat, lng) position."""
    per_pos = (
        starts.filter(
            F.col("start_station_name").isNotNull() & F.col("start_lat").isNotNull() & F.col("start_lng").isNotNull()
        )
        .groupBy("start_station_name", "start_lat", "start_lng")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    out = per_pos.groupBy("start_station_name").agg(
        F.count(F.lit(1)).alias("positions"), F.sum("_n").cast("bigint").alias("trips")
    )
    return out.filter(F.col("positions") >= 2)


def usual_start_position(fact: DataFrame) -> DataFrame:
    """Per start name, the position most often recorded; ties by smaller lat, lng."""
    per_pos = (
        fact.filter(F.col("start_station_name").isNotNull())
        .groupBy("start_station_name", "start_lat", "start_lng")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    # Largest count first, then the smaller latitude and longitude.
    best = F.max(F.struct(F.col("_n"), (-F.col("start_lat")).alias("nl"), (-F.col("start_lng")).alias("ng")))
    top = per_pos.groupBy("start_station_name").agg(best.alias("b"))
    return top.select(
        F.col("start_station_name").alias("station"),
        (-F.col("b.nl")).alias("lat"),
        (-F.col("b.ng")).alias("lng"),
    )


def station_directory(fact: DataFrame) -> DataFrame:
    """One row per station name: trips started and ended, usual position, first and last use."""
    ends = both_ends(fact, "started_at").filter(F.col("station").isNotNull())
    usage = ends.groupBy("station").agg(
        F.count_if(F.col("is_start")).alias("trips_started"),
        F.count_if(~F.col("is_start")).alias("trips_ended"),
        F.min("started_at").alias("first_seen"),
        F.max("started_at").alias("last_seen"),
    )
    out = usage.join(usual_start_position(fact), "station", "left")
    return out.select("station", "trips_started", "trips_ended", "lat", "lng", "first_seen", "last_seen")


def station_expansion(fact: DataFrame) -> DataFrame:
    """Trips of each month by the month in which their start station opened.

    A station, known by its normalized name, opens in the first month in which a trip starts there.
    """
    monthly = (
        fact.filter(F.col("year").isNotNull() & F.col("month").isNotNull() & F.col("start_station_name").isNotNull())
        .groupBy(normalized_name(F.col("start_station_name")).alias("station"), "year", "month")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    opened = F.min(F.struct("year", "month")).over(Window.partitionBy("station")).alias("opened")  # one row per month of a station
    return (
        monthly.select("*", opened)
        .groupBy(F.col("opened.year").alias("open_year"), F.col("opened.month").alias("open_month"), "year", "month")
        .agg(F.count(F.lit(1)).alias("stations"), F.sum("n").alias("trips"))
    )


def rider_age_by_station(fact: DataFrame) -> DataFrame:
    """Exact median of stated rider ages per year and start station, untrimmed.

    Trips are counted per age first, so a busy station brings as many rows as it has ages.
    """
    per_age = (
        fact.filter(F.col("year").isNotNull() & F.col("birth_year").isNotNull() & F.col("start_station_name").isNotNull())
        .groupBy("year", "start_station_name", rider_age().alias("age"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return per_age.groupBy("year", "start_station_name").agg(F.percentile("age", F.lit(0.5), F.col("n")).alias("median_age"), F.sum("n").alias("trips"))


def id_crosswalk(legacy: DataFrame, modern: DataFrame) -> DataFrame:
    """Station ids of both layouts by the normalized name that each id is most often used with.

    Both tables hold ``start_station_id``, ``start_station_name`` and the same for
    the end. Ties go to the first name in code-point order.
    """
    sides = []
    for layout, df in (("legacy", legacy), ("modern", modern)):
        ends = F.array(*(F.struct(F.col(f"{end}_station_id").alias("id"), F.col(f"{end}_station_name").alias("name")) for end in ("start", "end")))
        used = df.select(F.explode(ends).alias("e")).select("e.*").filter(F.col("id").isNotNull() & F.col("name").isNotNull())
        counts = used.groupBy("id", normalized_name(F.col("name")).alias("station")).agg(F.count(F.lit(1)).alias("n"))
        usual = counts.groupBy("id").agg(F.min(F.struct(-F.col("n"), F.col("station").alias("station"))).alias("best"))
        sides.append(usual.groupBy(F.col("best.station").alias("station")).agg(F.sort_array(F.collect_list("id")).alias(f"{layout}_ids")))
    ids = [F.coalesce(c, F.array().cast(kind)).alias(c) for c, kind in (("legacy_ids", "array<int>"), ("modern_ids", "array<string>"))]
    return sides[0].join(sides[1], "station", "full").select("station", *ids)


def bike_relocations(legacy: DataFrame) -> DataFrame:
    """Per month and station, bikes brought and taken away between two trips.

    A bike was moved if its next trip starts at another station than the last one
    ended at. Trips are put in order per bike and day; only each day's first and last
    trip are compared across days, so one bike's whole history is never sorted at once.
    """
    order = ["starttime", "stoptime", "start_station_id", "end_station_id"]
    day = F.to_date("starttime").alias("day")
    trips = legacy.filter(F.col("bikeid").isNotNull() & F.col("starttime").isNotNull()).select("bikeid", *order).distinct().select("bikeid", day, F.struct(*order).alias("trip"))
    within = trips.select("trip", F.lead("trip").over(Window.partitionBy("bikeid", "day").orderBy("trip")).alias("next"))
    days = trips.groupBy("bikeid", "day").agg(F.min("trip").alias("first"), F.max("trip").alias("last"))
    between = days.select(F.col("last").alias("trip"), F.lead("first").over(Window.partitionBy("bikeid").orderBy("day")).alias("next"))
    moves = within.union(between).filter("trip.end_station_id != next.start_station_id")
    sides = F.array(F.struct(F.col("trip.end_station_id").alias("station_id"), F.lit(0).alias("i")), F.struct(F.col("next.start_station_id").alias("station_id"), F.lit(1).alias("i")))
    # The bike stood at the first station and was brought to the second.
    moved = moves.select(F.year("next.starttime").alias("year"), F.month("next.starttime").alias("month"), F.explode(sides).alias("s"))
    counts = moved.groupBy("year", "month", "s.station_id").agg(F.sum("s.i").alias("moved_in"), F.sum(1 - F.col("s.i")).alias("moved_out"))
    return counts.withColumn("net", F.col("moved_in") - F.col("moved_out"))


def flow_forecast(fact: DataFrame, first_day: str, last_day: str, history: int = 28) -> DataFrame:
    """Departures and arrivals per station and day, and what the days before let expect.

    The forecast is the mean of the last ``history`` days, days without trips
    included, or of all days since the station was first used if those are fewer.
    It looks at earlier days only. A station has a row from the day after its
    first use on.
    """
    ends = F.array(
        F.struct(F.col("start_station_name").alias("station"), F.to_date("started_at").alias("day"), F.lit(1).alias("d")),
        F.struct(F.col("end_station_name").alias("station"), F.to_date("ended_at").alias("day"), F.lit(0).alias("d")),
    )
    used = fact.select(F.explode(ends).alias("e")).select("e.*").filter(F.col("station").isNotNull() & F.col("day").isNotNull() & (F.col("day") <= F.lit(last_day).cast("date")))
    daily = stored(used.groupBy("station", "day").agg(F.sum("d").alias("departures"), F.sum(1 - F.col("d")).alias("arrivals")), "daily-flows")
    first, last = F.lit(first_day).cast("date"), F.lit(last_day).cast("date")
    opened = daily.groupBy("station").agg(F.min("day").alias("opened")).filter(F.col("opened") < last)
    calendar = opened.select("station", "opened", F.explode(F.sequence(F.greatest("opened", F.date_sub(first, history)), last)).alias("day"))
    whole = calendar.join(daily, ["station", "day"], "left").fillna(0, ["departures", "arrivals"])
    before = Window.partitionBy("station").orderBy("day").rowsBetween(-history, -1)
    forecasts = [F.avg(side).over(before).alias(f"{side}_forecast") for side in ("departures", "arrivals")]
    out = whole.select("day", "station", "departures", "arrivals", *forecasts, "opened")
    return out.filter((F.col("day") >= first) & (F.col("day") > F.col("opened"))).drop("opened")


def bikes_needed(fact: DataFrame) -> DataFrame:
    """Per station and day, the bikes that must stand there at midnight and the docks that must be free.

    A balance starts at 0 each midnight, falls with each departure and rises with each
    arrival; what happens at the same moment counts together. Repeated rows are one trip.
    """
    ends = F.array(
        F.struct(F.col("start_station_name").alias("name"), F.col("started_at").alias("moment"), F.lit(1).alias("d")),
        F.struct(F.col("end_station_name").alias("name"), F.col("ended_at").alias("moment"), F.lit(0).alias("d")),
    )
    used = fact.distinct().select(F.explode(ends).alias("e")).select("e.*").filter(F.col("name").isNotNull() & F.col("moment").isNotNull())
    moments = (
        used.groupBy(normalized_name(F.col("name")).alias("station"), F.to_date("moment").alias("day"), "moment")
        .agg(F.sum("d").alias("departures"), F.sum(1 - F.col("d")).alias("arrivals"))
    )
    balance = F.sum(F.col("arrivals") - F.col("departures")).over(Window.partitionBy("station", "day").orderBy("moment"))
    return moments.withColumn("balance", balance).groupBy("station", "day").agg(
        F.sum("departures").alias("departures"),
        F.sum("arrivals").alias("arrivals"),
        F.greatest(F.lit(0), -F.min("balance")).alias("bikes_needed"),
        F.greatest(F.lit(0), F.max("balance")).alias("docks_needed"),
    )


def undocked_ends(fact: DataFrame) -> DataFrame:
    """Trips that ended away from a dock, with the nearest station and its distance in metres.

    Stations are known by their normalized start names and stand where most of
    their trips start. Repeated rows stay. Without an end position, or without any
    station, ``station`` and ``metres`` are NULL.
    """
    usual = usual_start_position(fact.select(normalized_name(F.col("start_station_name")).alias("start_station_name"), "start_lat", "start_lng"))
    places = stored(usual.select(F.col("station").alias("place"), F.col("lat").alias("place_lat"), F.col("lng").alias("place_lng")), "station-positions")
    ends = fact.where(F.col("end_station_name").isNull()).select("started_at", "ended_at", "end_lat", "end_lng")
    nearest = nearest_places(ends.select(F.col("end_lat").alias("lat"), F.col("end_lng").alias("lng")), places)
    located = nearest.select(F.col("lat").alias("end_lat"), F.col("lng").alias("end_lng"), F.col("place").alias("station"), "metres")
    return ends.join(located, ["end_lat", "end_lng"], "left").select(*ends.columns, "station", "metres")

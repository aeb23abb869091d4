"""The nearest of many places for each position, without comparing all of them.

Positions become points in space (metres from the earth's centre), which have no
seam at the date line or the poles. Space is divided into cubes of 256 m, and of
twice the edge with each further level. The smallest cubes that hold a place in or
next to a position's own cube say how far away the nearest one can be at most; cubes
of four times that edge around the position then hold it for certain.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripkit.functions.geo import EARTH_RADIUS_KM, distance_km

EDGE = 256.0
#: Cubes of the last level that a search starts from are wider than the earth.
LEVELS = 17


def _cube(lat: str, lng: str) -> list[Column]:
    """Numbers of the smallest cube around a position."""
    radius = EARTH_RADIUS_KM * 1000 / EDGE
    p, q = F.radians(lat), F.radians(lng)
    axes = (F.cos(p) * F.cos(q), F.cos(p) * F.sin(q), F.sin(p))
    return [F.floor(axis * radius).alias(name) for axis, name in zip(axes, "xyz", strict=True)]


def _at(level: Column | int) -> list[Column]:
    """The cube of a higher level that holds the smallest cube."""
    return [F.call_function("shiftright", F.col(name), F.lit(level) if isinstance(level, int) else level).alias(name) for name in "xyz"]


def _with_neighbours(cubes: DataFrame) -> DataFrame:
    """Each row for its own cube and the 26 around it."""
    steps = F.array(*(F.struct(*(F.lit(s).alias(f"d{n}") for s, n in zip((a, b, c), "xyz", strict=True))) for a in (-1, 0, 1) for b in (-1, 0, 1) for c in (-1, 0, 1)))
    moved = cubes.withColumn("step", F.explode(steps))
    for name in "xyz":
        moved = moved.withColumn(name, F.col(name) + F.col(f"step.d{name}"))
    return moved.drop("step")


def nearest_places(positions: DataFrame, places: DataFrame) -> DataFrame:
    """The nearest place for each distinct position (``lat``, ``lng``), with its distance in ``metres``.

    ``places`` hold ``place``, ``place_lat`` and ``place_lng``. Ties go to the first
    ``place`` in code-point order. Positions and places with a NULL or non-finite
    coordinate take no part; without places there are no rows.
    """
    finite = [F.abs(c) <= 360 for c in ("lat", "lng", "place_lat", "place_lng")]
    points = positions.where(finite[0] & finite[1]).select("lat", "lng").distinct().select("lat", "lng", F.struct(*_cube("lat", "lng")).alias("cube"))
    levels = F.explode(F.sequence(F.lit(0), F.lit(LEVELS + 2))).alias("level")
    cubed = places.where(finite[2] & finite[3]).select("place", "place_lat", "place_lng", *_cube("place_lat", "place_lng"), levels)
    cubed = cubed.select("place", "place_lat", "place_lng", "level", *_at(F.col("level")))

    # One search for each smallest cube that holds positions, however many they are.
    starts = points.select("cube").distinct().select("cube", "cube.*", F.explode(F.sequence(F.lit(0), F.lit(LEVELS))).alias("level"))
    around = _with_neighbours(starts.select("cube", "level", *_at(F.col("level"))))
    taken = cubed.select("level", *"xyz").distinct()
    reach = around.join(taken, ["level", *"xyz"]).groupBy("cube").agg((F.min("level") + 2).alias("level"))

    search = points.join(reach, "cube").select("lat", "lng", "level", "cube.*").select("lat", "lng", "level", *_at(F.col("level")))
    found = _with_neighbours(search).join(cubed, ["level", *"xyz"])
    metres = distance_km("lat", "lng", "place_lat", "place_lng") * 1000
    best = F.min(F.struct(metres.alias("metres"), F.col("place").alias("place"))).alias("best")
    return found.groupBy("lat", "lng").agg(best).select("lat", "lng", "best.place", "best.metres")

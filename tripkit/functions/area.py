"""The service-area box that decides which trips are kept."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ServiceArea:
    """A latitude/longitude box; edges count as inside."""

    min_lat: float
    max_lat: float
    min_lng: float
    max_lng: float


# New York City and Jersey City service area, in degrees:
# latitude 40.50 to 40.92, longitude -74.30 to -73.68.
SERVICE_AREA = ServiceArea(min_lat=40.50, max_lat=40.92, min_lng=-74.30, max_lng=-73.68)


def _inside(lat: Column, lng: Column, box: ServiceArea) -> Column:
    # between() is false for NaN and NULL for NULL, and filter() drops both.
    return lat.between(box.min_lat, box.max_lat) & lng.between(box.min_lng, box.max_lng)


def in_service_area(box: ServiceArea = SERVICE_AREA) -> Column:
    """True when both trip ends lie in ``box``; NULL or false otherwise."""
    return _inside(F.col("start_lat"), F.col("start_lng"), box) & _inside(
        F.col("end_lat"), F.col("end_lng"), box
    )


def kept_flag(box: ServiceArea = SERVICE_AREA) -> Column:
    """``in_service_area`` as a non-NULL boolean, for counting."""
    return F.coalesce(in_service_area(box), F.lit(False))

"""Column expressions built only from Spark's built-in functions."""

from tripkit.functions.area import SERVICE_AREA, ServiceArea, in_service_area
from tripkit.functions.keys import KEY_TIME_FORMAT, row_key, row_key_text
from tripkit.functions.names import base_name, city_of

__all__ = [
    "SERVICE_AREA",
    "ServiceArea",
    "in_service_area",
    "KEY_TIME_FORMAT",
    "row_key",
    "row_key_text",
    "base_name",
    "city_of",
]

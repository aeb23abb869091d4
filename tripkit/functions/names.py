"""File-name helpers for telling the two cities' feeds apart."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A file whose base name starts with this prefix belongs to Jersey City.
JC_PREFIX = "JC"


def base_name(path: Column) -> Column:
    """Text after the last ``/`` of a path."""
    return F.regexp_extract(path, r"([^/]*)$", 1)


def city_of(path: Column) -> Column:
    """``JC`` for Jersey City files, ``NYC`` for everything else."""
    return F.when(base_name(path).startswith(JC_PREFIX), F.lit("JC")).otherwise(F.lit("NYC"))

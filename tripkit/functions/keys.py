"""The fact table's row key.

The key is the MD5 digest of the start time, end time and start latitude as
text, NULL as empty text, joined without a separator. Two trips whose joined
texts are equal share a key, and the insert-only merge treats them as one
trip. The text form must never change: every stored row would look new.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Timestamps are written with microseconds so no fraction is lost.
KEY_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"

KEY_COLUMNS = ("started_at", "ended_at", "start_lat")


def _text(name: str) -> Column:
    col = F.col(name)
    if name in ("started_at", "ended_at"):
        text = F.date_format(col, KEY_TIME_FORMAT)
    else:
        text = col.cast("string")
    return F.coalesce(text, F.lit(""))


def row_key_text(columns: tuple[str, ...] = KEY_COLUMNS) -> Column:
    """The joined text the key digests."""
    return F.concat(*[_text(c) for c in columns])


def row_key(columns: tuple[str, ...] = KEY_COLUMNS) -> Column:
    """16-byte MD5 digest of ``row_key_text``."""
    return F.unhex(F.md5(row_key_text(columns)))

"""Record-time formatting that never depends on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_NTZ_EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def epoch_millis(ts: Column) -> Column:
    """Milliseconds since 1970-01-01 UTC of a timestamp, floored."""
    return F.unix_millis(ts)


def format_epoch_millis(ms: Column, zone: str = "UTC") -> Column:
    """Epoch milliseconds as ``yyyy-MM-dd HH:mm:ss`` wall-clock text in ``zone``.

    The fraction of a second is dropped by flooring (-1 ms is
    ``1969-12-31 23:59:59``).  The instant is built as a zone-less timestamp
    from the epoch, so the session time zone cannot leak into the text, and
    then shifted to the zone's wall clock under that zone's rules for the
    instant.
    """
    seconds = F.floor(ms / F.lit(1000))
    utc_wall = F.timestamp_add("SECOND", seconds, F.expr(_NTZ_EPOCH))
    if zone.upper() not in ("UTC", "Z", "ETC/UTC", "GMT", "+00:00"):
        utc_wall = F.convert_timezone(F.lit("UTC"), F.lit(zone), utc_wall)
    return F.substring(utc_wall.cast("string"), 1, 19)


def format_timestamp(ts: Column, zone: str = "UTC") -> Column:
    """A timestamp as ``yyyy-MM-dd HH:mm:ss`` text in ``zone``, floored to the second."""
    return format_epoch_millis(epoch_millis(ts), zone)

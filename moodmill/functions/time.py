"""Time bucketing that is exact in UTC whatever the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_HOUR = 3_600_000_000
_MICROS_PER_DAY = 86_400_000_000


def _col(c):
    return F.col(c) if isinstance(c, str) else c


def utc_hour(c: Column | str) -> Column:
    """The timestamp truncated to its UTC hour."""
    m = F.unix_micros(_col(c))
    return F.timestamp_micros(F.floor(m / _MICROS_PER_HOUR) * _MICROS_PER_HOUR)


def utc_day(c: Column | str) -> Column:
    """The UTC calendar date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(c)) / _MICROS_PER_DAY).cast("int"))


def epoch_window_start(c: Column | str, width_seconds: int) -> Column:
    """Start of the epoch-aligned tumbling window of the given width holding c."""
    w = width_seconds * 1_000_000
    return F.timestamp_micros(F.floor(F.unix_micros(_col(c)) / w) * w)

"""Calendar values of timestamps, computed in UTC whatever the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_DAY_MICROS = 86_400_000_000


def utc_day(ts: str) -> Column:
    """The UTC calendar date of a timestamp column."""
    return F.date_from_unix_date(F.floor(F.unix_micros(F.col(ts)) / F.lit(_DAY_MICROS)).cast("int"))


def utc_micros(day: Column) -> Column:
    """The start of a date in UTC, in microseconds since 1970."""
    return F.unix_date(day).cast("long") * F.lit(_DAY_MICROS)

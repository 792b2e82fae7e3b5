"""Calendar units of timestamps in UTC, whatever the session's time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def utc_hour(timestamp: str) -> Column:
    """Start of the hour."""
    return F.timestamp_micros(F.floor(F.unix_micros(timestamp) / F.lit(3_600_000_000)) * F.lit(3_600_000_000))


def utc_day(timestamp: str) -> Column:
    """The calendar day."""
    return F.date_from_unix_date(F.floor(F.unix_micros(timestamp) / F.lit(86_400_000_000)).cast("int"))

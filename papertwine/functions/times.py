"""Timestamp arithmetic that is independent of the session time zone."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import date_from_unix_date, lit, pmod, unix_micros


def to_microseconds(duration: timedelta) -> int:
    """Convert ``duration`` to microseconds, the unit used by ``unix_micros``."""
    return duration // timedelta(microseconds=1)


def utc_date(timestamp: Column | str) -> Column:
    """Return the calendar date of ``timestamp`` in UTC."""
    micros_per_day = lit(to_microseconds(timedelta(days=1)))
    micros = unix_micros(timestamp)
    return date_from_unix_date(
        ((micros - pmod(micros, micros_per_day)) / micros_per_day).cast("int")
    )

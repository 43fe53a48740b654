"""UTC calendar parts of a timestamp, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_DAY_US = 86_400_000_000
_HOUR_US = 3_600_000_000


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of an instant."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(_DAY_US)).cast("int"))


def utc_hour(ts: Column) -> Column:
    """The instant truncated to its UTC hour."""
    us = F.unix_micros(ts)
    return F.timestamp_micros(us - F.pmod(us, F.lit(_HOUR_US)))


def seconds_between(start: Column, end: Column) -> Column:
    """``end - start`` in seconds, at microsecond precision."""
    return (F.unix_micros(end) - F.unix_micros(start)) / F.lit(1_000_000.0)


def epoch_seconds(ts: Column) -> Column:
    """Seconds since 1970-01-01 UTC with fractions."""
    return F.unix_micros(ts) / F.lit(1_000_000.0)

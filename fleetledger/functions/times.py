"""Timestamp literals and conversions for zone-less timestamps."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def ntz(value: dt.datetime) -> Column:
    """A TIMESTAMP_NTZ literal, independent of the session and process time zones."""
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def micros(c: Column) -> Column:
    """Microseconds of a zone-less timestamp's wall clock."""
    return F.unix_micros(F.to_utc_timestamp(c.cast("timestamp"), F.current_timezone()))


def from_micros(c: Column) -> Column:
    """Inverse of :func:`micros`."""
    return F.from_utc_timestamp(F.timestamp_micros(c), F.current_timezone()).cast("timestamp_ntz")

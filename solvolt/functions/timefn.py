"""Calendar and timestamp helpers for local wall-clock (``timestamp_ntz``) times."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def hour_ending_ts(day: Column, hour: Column | int) -> Column:
    """Midnight of ``day`` plus ``hour`` hours; hour 24 is 00:00 of the next day."""
    hour_col = hour if isinstance(hour, Column) else F.lit(hour)
    return F.timestamp_add("HOUR", hour_col, day.cast("timestamp_ntz"))


def floor_minute(ts: Column) -> Column:
    """Drop seconds (and fractions) from a ``timestamp_ntz``."""
    return F.date_trunc("minute", ts).cast("timestamp_ntz")


def epoch_seconds(ts_ntz: Column) -> Column:
    """Seconds since 1970-01-01 00:00 of a wall-clock time read as UTC.

    Built from date and time parts, so it does not depend on the session zone.
    """
    return (
        F.unix_date(ts_ntz.cast("date")).cast("double") * 86400.0
        + F.hour(ts_ntz) * 3600.0
        + F.minute(ts_ntz) * 60.0
        + F.second(ts_ntz)
    )


def local_to_utc(ts_ntz: Column, tz: Column) -> Column:
    """Read a local wall-clock time in zone ``tz`` and return the UTC wall-clock time."""
    return F.convert_timezone(tz, F.lit("UTC"), ts_ntz)


def hour_of_day(ts: Column) -> Column:
    return F.hour(ts).cast("long")


def weekday_monday0(ts: Column) -> Column:
    """Weekday with Monday = 0 ... Sunday = 6."""
    return F.weekday(ts).cast("long")


def month_of(ts: Column) -> Column:
    return F.month(ts).cast("long")


def season_of(month: Column) -> Column:
    """Meteorological season: Dec-Feb 1, Mar-May 2, Jun-Aug 3, Sep-Nov 4."""
    return F.floor((month % 12 + 3) / 3).cast("long")


def hour_sin(hour: Column) -> Column:
    return F.sin(hour * (2.0 * math.pi / 24.0))


def hour_cos(hour: Column) -> Column:
    return F.cos(hour * (2.0 * math.pi / 24.0))

"""Time arithmetic on epoch microseconds, independent of the session time zone.

Buckets, hours and days are computed from ``unix_micros`` so results are in UTC
whatever ``spark.sql.session.timeZone`` says, and the expressions stay in
generated code.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def micros(ts: Column) -> Column:
    return F.unix_micros(ts)


def floor_to(ts: Column, width_micros: int) -> Column:
    """Start of the epoch-aligned bucket of ``width_micros`` holding ``ts``."""
    m = F.unix_micros(ts)
    return F.timestamp_micros(m - F.pmod(m, F.lit(width_micros)))


def hour_start(ts: Column) -> Column:
    return floor_to(ts, MICROS_PER_HOUR)


def utc_hour(ts: Column) -> Column:
    """Hour of day 0-23 in UTC."""
    return F.floor(F.pmod(F.unix_micros(ts), F.lit(MICROS_PER_DAY)) / MICROS_PER_HOUR).cast("int")


def utc_minute_of_day(ts: Column) -> Column:
    """Minutes after midnight in UTC, with the fraction (so 9:00:30 is 540.5)."""
    return F.pmod(F.unix_micros(ts), F.lit(MICROS_PER_DAY)) / MICROS_PER_MINUTE


def utc_date(ts: Column) -> Column:
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / MICROS_PER_DAY).cast("int"))


def seconds_between(later: Column, earlier: Column) -> Column:
    """``later - earlier`` in seconds with microsecond precision."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(float(MICROS_PER_SECOND))


def utc_text(ts: Column, fmt: str = "yyyy-MM-dd HH:mm:ss") -> Column:
    """Render a timestamp as UTC wall-clock text whatever the session zone."""
    return F.date_format(F.to_utc_timestamp(ts, F.current_timezone()), fmt)

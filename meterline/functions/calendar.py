"""Calendar parts of wall-clock (zone-free) timestamps."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def ntz_literal(value: dt.datetime | dt.date | str) -> Column:
    """A TIMESTAMP_NTZ literal, so comparisons with zone-free columns need no cast
    and stay pushable into the Parquet scan."""
    if isinstance(value, dt.date) and not isinstance(value, dt.datetime):
        value = dt.datetime(value.year, value.month, value.day)
    if isinstance(value, dt.datetime):
        value = value.strftime("%Y-%m-%d %H:%M:%S.%f")
    return F.lit(value).cast("timestamp_ntz")


def year_range_predicate(ts: Column, first_year: int, last_year: int) -> Column:
    """Inclusive year range as a half-open timestamp range.

    A range on the raw column (rather than ``year(ts) BETWEEN ...``) lets the
    Parquet reader skip row groups by their min/max statistics. NULL timestamps
    fail the predicate and are dropped.
    """
    lo = ntz_literal(dt.datetime(first_year, 1, 1))
    hi = ntz_literal(dt.datetime(last_year + 1, 1, 1))
    return (ts >= lo) & (ts < hi)


def pickup_year(ts: Column) -> Column:
    return F.year(ts).cast("int")


def pickup_month(ts: Column) -> Column:
    return F.month(ts).cast("int")


def pickup_quarter(ts: Column) -> Column:
    return F.quarter(ts).cast("int")


def iso_weekday(ts: Column) -> Column:
    """1 for Monday to 7 for Sunday."""
    return ((F.dayofweek(ts) + 5) % 7 + 1).cast("int")


def minutes_between(start: Column, end: Column) -> Column:
    """Fractional minutes from start to end (negative when end is earlier)."""
    return seconds_between(start, end) / 60.0


def _elapsed_seconds(start: Column, end: Column) -> Column:
    """Exact elapsed seconds as decimal(20,6). Subtracting zone-free timestamps
    gives a day-time interval computed on wall-clock values alone, whatever the
    session time zone (no daylight-saving gaps are applied)."""
    return (end - start).cast("interval second").cast("decimal(20,6)")


def micros_between(start: Column, end: Column) -> Column:
    """Whole microseconds from start to end on wall-clock values."""
    return (_elapsed_seconds(start, end) * 1000000).cast("bigint")


def seconds_between(start: Column, end: Column) -> Column:
    """Fractional seconds from start to end, exact to the microsecond."""
    return micros_between(start, end) / 1e6


EPOCH = dt.datetime(1970, 1, 1)


def wall_clock_to_moment(ts: Column) -> Column:
    """A zone-free time as the TIMESTAMP that shows the same clock in UTC, for operators that take only these."""
    return F.timestamp_micros(micros_between(ntz_literal(EPOCH), ts))


def moment_to_wall_clock(moment: Column) -> Column:
    """The inverse of ``wall_clock_to_moment``, whatever the session's time zone."""
    seconds = (F.unix_micros(moment).cast("decimal(20,0)") / 1000000).cast("decimal(18,6)")
    return ntz_literal(EPOCH) + F.make_dt_interval(secs=seconds)

"""UTC time arithmetic in integer microseconds, independent of the session time zone."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    date_from_unix_date,
    date_sub,
    lit,
    next_day,
    pmod,
    timestamp_micros,
    unix_micros,
)

SECOND_US = 1_000_000
HOUR_US = 3_600 * SECOND_US
DAY_US = 24 * HOUR_US

_EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)

# Lower-bound sentinel in the first century, earlier than any stored timestamp.
EARLIEST_US = -700_000 * DAY_US


def floor_div(value: Column, divisor: Column | int) -> Column:
    """Perform exact integer division, rounding towards negative infinity."""
    return call_function("div", value - pmod(value, divisor), lit(divisor))


def period_index(ts: Column | str, period_us: int) -> Column:
    """Return the index of the period containing `ts`, counted from the Unix epoch."""
    return floor_div(unix_micros(ts), period_us)


def ceil_period_index(ts: Column | str, period_us: int) -> Column:
    """Return the index of the first period that starts at or after `ts`."""
    return floor_div(unix_micros(ts) + (period_us - 1), period_us)


def period_start(index: Column, period_us: int) -> Column:
    """Return the start timestamp of the period with the given index."""
    return timestamp_micros(index * period_us)


def utc_hour(ts: Column | str) -> Column:
    """Truncate `ts` to the start of its UTC hour."""
    return period_start(period_index(ts, HOUR_US), HOUR_US)


def utc_day(ts: Column | str) -> Column:
    """Return the UTC date of `ts`."""
    return date_from_unix_date(period_index(ts, DAY_US).cast("int"))


def utc_week_start(ts: Column | str) -> Column:
    """Return the Monday of the UTC week containing `ts`."""
    return date_sub(next_day(utc_day(ts), "Monday"), 7)


def add_seconds(ts: Column | str, seconds: Column | int) -> Column:
    """Add `seconds` to `ts`."""
    return timestamp_micros(unix_micros(ts) + lit(seconds).cast("bigint") * SECOND_US)


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of microseconds from `start` to `end`."""
    return unix_micros(end) - unix_micros(start)


def timestamp_literal(micros: int | None) -> Column:
    """Create a timestamp literal from epoch microseconds."""
    return timestamp_micros(lit(micros).cast("bigint"))


def to_micros(dt: datetime) -> int:
    """Convert a datetime to epoch microseconds. Naive datetimes are treated as UTC."""
    aware_dt = dt if dt.tzinfo else dt.replace(tzinfo=timezone.utc)
    return (aware_dt - _EPOCH) // timedelta(microseconds=1)


def from_micros(micros: int) -> datetime:
    """Convert epoch microseconds to a UTC datetime."""
    return _EPOCH + timedelta(microseconds=micros)


def max_subquery(df: DataFrame, column: str) -> Column:
    """Return the maximum of a column as a scalar subquery."""
    return df.agg(F.max(column)).scalar()


def get_time_range(df: DataFrame, column: str) -> tuple[int, int] | None:
    """Return the min and max of a timestamp column in epoch microseconds, or None if it has no values."""
    micros = unix_micros(column)
    min_us, max_us = df.agg(F.min(micros), F.max(micros)).first()
    return None if min_us is None else (min_us, max_us)


def generate_full_hours(df: DataFrame, column: str) -> DataFrame:
    """Generate a row with the index (`hour`) of each hour boundary between a column's min and max timestamps."""
    min_us, max_us = get_time_range(df, column) or (0, -1)
    return df.sparkSession.range(-(-min_us // HOUR_US), max_us // HOUR_US + 1).toDF(
        "hour"
    )

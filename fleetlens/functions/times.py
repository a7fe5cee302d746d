"""UTC time arithmetic on epoch microseconds, independent of the session's time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    date_from_unix_date,
    lit,
    pmod,
    timestamp_micros,
    trunc,
    unix_date,
    unix_micros,
)

SECOND_US = 1_000_000
MINUTE_US = 60 * SECOND_US
HOUR_US = 60 * MINUTE_US
DAY_US = 24 * HOUR_US


def int_divide(dividend: Column, divisor: int) -> Column:
    """Divide using exact integer arithmetic, truncating toward zero."""
    return call_function("div", dividend, lit(divisor))


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the microseconds from ``start`` to ``end``, negative if ``end`` is earlier."""
    return unix_micros(end) - unix_micros(start)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the whole seconds from ``start`` to ``end``, truncated toward zero."""
    return int_divide(micros_between(start, end), SECOND_US)


def add_micros(timestamp: Column | str, micros: int) -> Column:
    """Add ``micros`` microseconds to a timestamp."""
    return timestamp_micros(unix_micros(timestamp) + micros)


def slot_start(timestamp: Column | str, width_us: int) -> Column:
    """Round a timestamp down to the start of its fixed-width, epoch-aligned time bucket."""
    micros = unix_micros(timestamp)
    return timestamp_micros(micros - pmod(micros, lit(width_us)))


def utc_day(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    midnight_us = unix_micros(slot_start(timestamp, DAY_US))
    return date_from_unix_date(int_divide(midnight_us, DAY_US).cast("int"))


def utc_week(timestamp: Column | str) -> Column:
    """Return the Monday of a timestamp's UTC week."""
    return trunc(utc_day(timestamp), "week")


def day_start(day: Column | str) -> Column:
    """Return the timestamp of UTC midnight at the start of a date."""
    return timestamp_micros(unix_date(day).cast("long") * DAY_US)

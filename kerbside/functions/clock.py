"""Time arithmetic. All times are UTC values stored as TIMESTAMP_NTZ, regardless of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    expr,
    lit,
    substring,
    timestamp_add,
    timestamp_seconds,
    unix_date,
    unix_micros,
    when,
)

from kerbside.functions.cleaning import real_time

MICROS_PER_SECOND = 1_000_000
MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def second_of_day(time: Column) -> Column:
    """Convert an HH:mm:ss string to seconds since midnight, or null if the time is invalid."""
    hours, minutes, seconds = (
        substring(time, start, 2).try_cast("long") for start in (1, 4, 7)
    )
    return when(real_time(time).isNotNull(), hours * HOUR + minutes * MINUTE + seconds)


def to_epoch_second(date: Column, time: Column) -> Column:
    """Convert a date and an HH:mm:ss string to epoch seconds, or null if either is invalid."""
    return unix_date(date).cast("long") * DAY + second_of_day(time)


def from_epoch_second(epoch_second: Column) -> Column:
    """Convert whole epoch seconds to a UTC TIMESTAMP_NTZ."""
    return timestamp_add("SECOND", epoch_second, expr(_EPOCH))


def to_instant(utc_time: Column) -> Column:
    """Convert a UTC TIMESTAMP_NTZ to a TIMESTAMP, as required by watermarks and the ``unix_*`` functions."""
    return timestamp_seconds((utc_time - expr(_EPOCH)).cast("decimal(18, 6)"))


def from_instant(instant: Column) -> Column:
    """Convert a TIMESTAMP to a UTC TIMESTAMP_NTZ."""
    return timestamp_add("MICROSECOND", unix_micros(instant), expr(_EPOCH))


def slot(value: Column, width: Column | int) -> Column:
    """Return the index of the fixed-width bucket containing an integer, using floor division exact for all longs."""
    width = lit(width)
    return call_function("div", value, width) - (value % width < 0).cast("long")

"""Shared business definitions for rides, such as completed, cancelled and revenue."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    get,
    lit,
    pmod,
    try_divide,
    when,
    xxhash64,
)

from kerbside.functions.calendar import Calendar
from kerbside.functions.clock import HOUR, to_epoch_second, second_of_day

COMPLETED = "Completed"

# Exclusive end hour of each day part. All other times, including unknown ones, count as night.
DAY_PART_END_HOURS = {"Morning": 12, "Afternoon": 16, "Evening": 20}
NIGHT = "Night"

# Placeholder customer names, since the messages do not include real ones.
PLACEHOLDER_NAMES = ("Aarav", "Riya", "Kabir", "Ananya")


def is_completed() -> Column:
    """Return whether the booking status is exactly "Completed". Never null."""
    return col("booking_status").eqNullSafe(COMPLETED)


def is_flag_set(flag_column: str) -> Column:
    """Return whether a flag column is exactly the string "1". Never null."""
    return col(flag_column).eqNullSafe("1")


def is_cancelled() -> Column:
    """Return whether the customer or the driver cancelled the ride. Never null."""
    return is_flag_set("cancelled_rides_by_customer") | is_flag_set(
        "cancelled_rides_by_driver"
    )


def completed_measure_or_zero(measure: str) -> Column:
    """Return the measure for completed rides, or 0 for other rides and null values."""
    return coalesce(when(is_completed(), col(measure)), lit(0.0))


def fare_per_distance() -> Column:
    """Return the fare per kilometre for completed rides with a positive distance, otherwise null."""
    return try_divide(
        "booking_value",
        when(is_completed() & (col("ride_distance") > 0), col("ride_distance")),
    )


def time_of_day(time: Column) -> Column:
    """Return the day part for an HH:mm:ss string."""
    return part_of_day(second_of_day(time))


def part_of_day(seconds: Column) -> Column:
    """Return the day part for a time given in seconds since midnight."""
    day_parts = (
        when(seconds < end_hour * HOUR, day_part)
        for day_part, end_hour in DAY_PART_END_HOURS.items()
    )
    return coalesce(*day_parts, lit(NIGHT))


def placeholder_name(customer_id: Column) -> Column:
    """Pick a name by hashing the customer id, so the result is deterministic across task retries and reruns."""
    index = pmod(xxhash64(customer_id), lit(len(PLACEHOLDER_NAMES)))
    return get(lit(list(PLACEHOLDER_NAMES)), index.cast("int"))


def ride_date(year: int) -> Column:
    """Return the date of a fact row, or null if its date key is not a valid day in ``year``."""
    return Calendar.of_year(year).date(col("date_key"))


def ride_start(year: int) -> Column:
    """Return a fact row's start time in epoch seconds, or null unless it has both a date in ``year`` and a time."""
    return to_epoch_second(ride_date(year), col("time"))

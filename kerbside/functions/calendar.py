"""The date range covered by the star schema, and its yyyyMMdd date keys."""

import datetime
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_add,
    date_format,
    dayofmonth,
    dayofweek,
    lit,
    quarter,
    try_make_timestamp_ntz,
    weekofyear,
    when,
)

DEFAULT_YEAR = 2024


def to_date_key(day: datetime.date) -> int:
    """Convert a date to a yyyyMMdd integer key."""
    return day.year * 10000 + day.month * 100 + day.day


@dataclass(frozen=True)
class Calendar:
    """An inclusive date range from ``first`` to ``last``. Dates outside the range have no date key."""

    first: datetime.date
    last: datetime.date

    def __post_init__(self) -> None:
        if self.last < self.first:
            raise ValueError(
                f"the calendar ends on {self.last}, before its first day {self.first}"
            )

    @classmethod
    def of_year(cls, year: int) -> "Calendar":
        """Create a calendar covering one full year."""
        return cls(datetime.date(year, 1, 1), datetime.date(year, 12, 31))

    @property
    def end_second(self) -> int:
        """The exclusive end of the range (midnight after the last day), in epoch seconds."""
        return int((self.last - datetime.date(1969, 12, 31)).total_seconds())

    def key(self, date: Column) -> Column:
        """Return the date key, or null if the date is outside the calendar."""
        date_key = F.year(date) * 10000 + F.month(date) * 100 + dayofmonth(date)
        return when(date.between(self.first, self.last), date_key)

    def date(self, key: Column) -> Column:
        """Convert a date key to a date, or null if the key is invalid or outside the calendar."""
        in_range = key.between(to_date_key(self.first), to_date_key(self.last))
        year, month, day = (
            part.cast("int") for part in (key / 10000, key % 10000 / 100, key % 100)
        )
        midnight = try_make_timestamp_ntz(year, month, day, lit(0), lit(0), lit(0))
        return when(in_range, midnight.cast("date"))

    def days(self, spark: SparkSession) -> DataFrame:
        """Build the date dimension, with one row per day. Weeks are ISO weeks, and Sunday is weekday 1."""
        offsets = spark.range(0, (self.last - self.first).days + 1, numPartitions=1)
        date = date_add(lit(self.first), col("id").cast("int"))
        return offsets.select(
            self.key(date).alias("date_key"),
            date.alias("date"),
            F.year(date).alias("year"),
            quarter(date).alias("quarter"),
            F.month(date).alias("month"),
            month_name(date).alias("month_name"),
            dayofmonth(date).alias("day_of_month"),
            dayofweek(date).alias("day_of_week"),
            day_name(date).alias("day_name"),
            weekofyear(date).alias("week_number"),
        )


DEFAULT_CALENDAR = Calendar.of_year(DEFAULT_YEAR)
UNBOUNDED_CALENDAR = Calendar(datetime.date.min, datetime.date.max)


def month_name(date: Column) -> Column:
    """Return the full English month name."""
    return date_format(date, "MMMM")


def day_name(date: Column) -> Column:
    """Return the full English weekday name."""
    return date_format(date, "EEEE")

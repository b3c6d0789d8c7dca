"""Unit tests for the cleaning, time, calendar and ride attribute column functions."""

import datetime
from collections import Counter

import pytest
from pyspark.sql.functions import col, unix_micros

from kerbside.functions import cleaning, clock, rides
from kerbside.functions.calendar import DEFAULT_CALENDAR, Calendar
from tests.support import assert_rows, make_df


def assert_column_mapping(spark, column_fn, input_type, cases):
    input_df = make_df(spark, f"given {input_type}", [(value,) for value in cases])
    assert_rows(input_df.withColumn("result", column_fn(col("given"))), cases.items())


def test_plain_number_parses_only_unsigned_decimals(spark):
    invalid = [
        None,
        "",
        ".5",
        "5.",
        "-5",
        "+5",
        "1e3",
        "1,250",
        "NaN",
        "null",
        "5\t",
        "5\n",
        "٥",
        "5d",
        "9" * 400,
    ]
    assert_column_mapping(
        spark,
        cleaning.plain_number,
        "string",
        {"007": 7.0, "1.50": 1.5, "0": 0.0} | dict.fromkeys(invalid),
    )


def test_real_date_parses_only_valid_dates_in_exact_format(spark):
    valid = {
        "29-02-2024": datetime.date(2024, 2, 29),
        "10-10-1582": datetime.date(1582, 10, 10),
    }
    invalid = [
        None,
        "",
        "29-02-2023",
        "31-04-2024",
        "1-02-2024",
        "2024-01-31",
        "01-01-2024\n",
        "01-01-0000",
        "01-01-20245",
    ]
    assert_column_mapping(
        spark, cleaning.real_date, "string", valid | dict.fromkeys(invalid)
    )


def test_second_of_day_parses_only_valid_times_in_exact_format(spark):
    invalid = [
        None,
        "",
        "24:00:00",
        "9:05:00",
        "12:00",
        "12:00:60",
        "12:00:00 PM",
        "12:00:00\n",
    ]
    assert_column_mapping(
        spark,
        clock.second_of_day,
        "string",
        {"00:00:00": 0, "23:59:59": 86399} | dict.fromkeys(invalid),
    )


def test_time_of_day_bucket_boundaries(spark):
    cases = {
        "00:00:00": "Morning",
        "11:59:59": "Morning",
        "12:00:00": "Afternoon",
        "15:59:59": "Afternoon",
    }
    cases |= {
        "16:00:00": "Evening",
        "19:59:59": "Evening",
        "20:00:00": "Night",
        "09:99:00": "Night",
        None: "Night",
    }
    assert_column_mapping(spark, rides.time_of_day, "string", cases)


def test_fare_per_distance_requires_completed_ride_with_positive_distance(spark):
    cases = [
        ("Completed", 9.0, 2.0, 4.5),
        ("Completed", 9.0, 0.0, None),
        ("Completed", 9.0, -1.0, None),
    ]
    cases += [
        ("Completed", None, 2.0, None),
        ("completed", 9.0, 2.0, None),
        (None, 9.0, 2.0, None),
    ]
    input_df = make_df(
        spark,
        "booking_status string, booking_value double, ride_distance double",
        [c[:3] for c in cases],
    )
    assert_rows(input_df.withColumn("fare", rides.fare_per_distance()), cases)


def test_placeholder_names_are_approximately_uniform(spark):
    name_counts = Counter(
        name
        for (name,) in spark.range(8000)
        .select(rides.placeholder_name(col("id")))
        .collect()
    )
    assert set(name_counts) == set(rides.PLACEHOLDER_NAMES)
    assert all(1800 < count < 2200 for count in name_counts.values())


def test_date_keys_must_be_valid_dates_within_calendar_range(spark):
    invalid = [
        None,
        20240230,
        20241301,
        20240400,
        20231231,
        20250101,
        0,
        -20240101,
        2**31 - 1,
    ]
    valid = {
        20240229: datetime.date(2024, 2, 29),
        20241231: datetime.date(2024, 12, 31),
    }
    assert_column_mapping(
        spark, DEFAULT_CALENDAR.date, "int", valid | dict.fromkeys(invalid)
    )


def test_calendar_can_span_years(spark):
    calendar = Calendar(datetime.date(2024, 12, 31), datetime.date(2025, 1, 1))
    assert_rows(
        calendar.days(spark),
        [
            (
                20241231,
                datetime.date(2024, 12, 31),
                2024,
                4,
                12,
                "December",
                31,
                3,
                "Tuesday",
                1,
            ),
            (
                20250101,
                datetime.date(2025, 1, 1),
                2025,
                1,
                1,
                "January",
                1,
                4,
                "Wednesday",
                1,
            ),
        ],
    )
    with pytest.raises(ValueError, match="before its first day"):
        Calendar(calendar.last, calendar.first)


def test_utc_conversion_ignores_session_time_zone_and_dst(spark):
    times = [
        datetime.datetime(2024, 3, 10, 2, 30, 0, 1),
        datetime.datetime(2024, 11, 3, 1, 30),
    ]
    times += [
        datetime.datetime(1969, 12, 31, 23, 59, 59, 500_000),
        datetime.datetime(9999, 12, 31),
    ]
    epoch_micros = {
        time: (time - datetime.datetime(1970, 1, 1))
        // datetime.timedelta(microseconds=1)
        for time in times
    }
    assert_column_mapping(
        spark,
        lambda time: unix_micros(clock.to_instant(time)),
        "timestamp_ntz",
        epoch_micros,
    )
    round_trip_cases = dict(zip(times, times))
    assert_column_mapping(
        spark,
        lambda time: clock.from_instant(clock.to_instant(time)),
        "timestamp_ntz",
        round_trip_cases,
    )


def test_slot_is_exact_floor_division_for_negative_and_large_positions(spark):
    positions = [-61, -60, -1, 0, 59, 60, 2**62 + 1]
    assert_column_mapping(
        spark,
        lambda position: clock.slot(position, 60),
        "bigint",
        {value: value // 60 for value in positions},
    )

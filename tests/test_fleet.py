"""Tests for the idle time, peak load and ride overlap reports, checked against hand-computed values."""

import datetime
import math

from kerbside import schema
from kerbside.reports import fleet
from tests.support import assert_rows, make_df

COLUMNS = (
    "driver_id",
    "date_key",
    "time",
    "avg_ctat",
    "pickup_location_key",
    "drop_location_key",
)


def facts(spark, *rides):
    rows = [
        dict(zip(COLUMNS, ride), booking_id=f"B{n}", booking_status="Completed")
        for n, ride in enumerate(rides)
    ]
    return make_df(spark, schema.FACT_RIDES, rows)


def test_idle_time_is_attributed_to_drop_off_location_and_time(spark):
    rides_df = facts(
        spark,
        ("D", 20250301, "11:50:00", 30.0, 1, 2),
        ("D", 20250301, "12:20:00", 10.0, 2, 2),
        ("D", 20250301, "15:30:00", 40.0, 9, 3),
        ("D", 20250304, "16:10:00", 240.0, 3, None),
        (None, 20250301, "08:00:00", 5.0, 1, 2),
    )
    expected = [
        (2, "Afternoon", 2, 2, 1, 90.0, 1, 0.0),
        (3, "Evening", 1, 1, 1, 3 * 24 * 60.0, 1, None),
        (None, "Night", 1, 0, 0, None, 0, None),
    ]
    assert_rows(fleet.compute_idle_time(rides_df), expected)


def test_peak_load_counts_full_duration_across_year_boundary(spark):
    ride_timings = [
        (20241231, "23:50:00", 60.0),
        (20250101, "00:20:00", 6.0),
        (20250101, "00:20:00", math.inf),
    ]
    peak_load_df = fleet.compute_peak_load(
        facts(spark, *(("D", *ride) for ride in ride_timings))
    ).drop("vehicle_type")
    expected = [
        (
            datetime.date(2024, 12, 31),
            1,
            10 / 60,
            1,
            datetime.datetime(2024, 12, 31, 23, 50),
        ),
        (
            datetime.date(2025, 1, 1),
            2,
            56 / 60,
            2,
            datetime.datetime(2025, 1, 1, 0, 20),
        ),
    ]
    assert_rows(peak_load_df, expected)


def test_ride_with_infinite_duration_overlaps_every_later_ride(spark):
    rides_df = facts(
        spark, ("D", 20241230, "23:59:59", math.inf), ("D", 20241231, "23:59:59", None)
    )
    assert_rows(fleet.find_overlapping_rides(rides_df), [("B0", "B1", "D", 86_400)])

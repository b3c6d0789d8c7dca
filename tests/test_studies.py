"""Test the what-if analyses and the drift audit against hand-computed results."""

from kerbside import schema
from kerbside.audits.layers import compute_distribution_drift
from kerbside.streaming.studies import (
    compute_correction_impact,
    backtest_dedup_horizons,
)
from kerbside.streaming.surge import backtest_surge_factors
from tests.support import assert_rows, at, make_df, make_log_df


def make_priced_ride(booking_id, value, **fields):
    return dict(
        Booking_ID=booking_id,
        Booking_Status="Completed",
        Booking_Value=value,
        Ride_Distance=1,
        **fields,
    )


def test_correction_impact_reports_false_alarms_and_missed_alerts(spark):
    originals = [
        (0, make_priced_ride("typo", 400)),
        (300, make_priced_ride("too low", 10)),
        (600, make_priced_ride("dear anyway", 90)),
    ]
    corrections = [
        (5000, make_priced_ride("typo", 40)),
        (5000, make_priced_ride("too low", 100)),
        (5000, make_priced_ride("dear anyway", 80)),
    ]
    expected = [("value_per_km", at(0), 50.0, 400.0, 40.0, "false_alarm")]
    expected += [("value_per_km", at(300), 50.0, 10.0, 100.0, "missed")]
    assert_rows(
        compute_correction_impact(make_log_df(spark, originals + corrections)), expected
    )


def test_dedup_misses_duplicates_only_when_gap_exceeds_horizon(spark):
    arrivals = [(0, "a"), (60, "a"), (121, "a"), (4000, "a"), (5, "b"), (9000, None)]
    log_df = make_log_df(
        spark, [(second, {"Booking_ID": booking_id}) for second, booking_id in arrivals]
    )
    assert_rows(
        backtest_dedup_horizons(log_df, [60, 61, 3879]),
        [(60, 2, 3, 2), (61, 2, 3, 1), (3879, 2, 3, 0)],
    )


def test_surge_triggers_only_when_rate_ratio_exceeds_factor(spark):
    baseline_rides = [
        (0, make_priced_ride(f"calm{n}", 10, Pickup_Location="Quay")) for n in range(2)
    ]
    surge_rides = [
        (
            600,
            make_priced_ride(
                f"rush{n}", 40, Pickup_Location="Quay", Incomplete_Rides=n % 2
            ),
        )
        for n in range(4)
    ]
    # Four rides in five minutes is a rate of 48 per hour, 24 times that of the previous hour.
    expected = [
        (23, 1, 4, 50.0, 0.0, 40.0, 10.0),
        (24, 0, 0, None, 100 / 3, None, 30.0),
    ]
    assert_rows(
        backtest_surge_factors(
            make_log_df(spark, baseline_rides + surge_rides), [23, 24]
        ),
        expected,
    )


def test_drift_equals_total_variation_distance(spark):
    silver_df = make_df(
        spark,
        schema.SILVER,
        [{"vehicle_type": vehicle_type} for vehicle_type in ("Van", None, None, None)],
    )
    fact_rows = [
        {"vehicle_type": vehicle_type, "time_of_day": "Night"}
        for vehicle_type in ("Van", "Bike")
    ]
    drift_df = compute_distribution_drift(
        silver_df, make_df(spark, schema.FACT_RIDES, fact_rows)
    ).filter("distance > 0")
    assert_rows(drift_df, [("vehicle_type", 0.75, None, 0.75, 0.0)])

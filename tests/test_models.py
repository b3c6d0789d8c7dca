"""Test the models for holdout accuracy, data leakage and handling of degenerate input."""

import datetime

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from kerbside import schema
from kerbside.models import demand, fares, networks, queries, risk, segments, trips
from kerbside.sources.lake import DataFolder
from tests.support import (
    assert_rows,
    make_df,
    run_reference_sql,
    stationary_distribution,
    to_sorted_tuples,
)


@pytest.fixture(params=["sf0.01", "sf0.1"])
def folder(request, data_root):
    return str(data_root / request.param)


def make_completed_facts(spark, rows):
    return make_df(
        spark,
        schema.FACT_RIDES,
        [{"booking_status": "Completed", **row} for row in rows],
    )


def area_under_curve(scores, labels):
    num_positives = labels.sum()
    return (scores.rank()[labels].sum() - num_positives * (num_positives + 1) / 2) / (
        num_positives * (~labels).sum()
    )


def rms(errors):
    return np.sqrt((errors**2).mean())


def test_flow_rank_matches_stationary_distribution(spark, any_export):
    expected = stationary_distribution(
        to_sorted_tuples(run_reference_sql(any_export, "completed_routes"))
    )
    assert_rows(queries.location_flow_rank(spark, any_export), expected)


def test_links_require_three_rides_and_a_fifth_of_customer_rides(spark):
    pair_ride_counts = {
        ("c2", "x"): 3,
        ("c2", "y"): 12,
        ("c1", "y"): 3,
        ("c3", "x"): 3,
        ("c3", "z"): 13,
    }
    pair_ride_counts |= {("x", "w"): 3, ("c4", "x"): 2}
    rides = [
        {"customer_id": c, "driver_id": d}
        for (c, d), count in pair_ride_counts.items()
        for _ in range(count)
    ]
    groups = {
        ("c1", 2, 2): (["c1", "c2"], ["x", "y"]),
        ("c3", 1, 1): (["c3"], ["z"]),
        ("x", 1, 1): (["x"], ["w"]),
    }
    expected = [
        (member_type, member, *group)
        for group, member_lists in groups.items()
        for member_type, members in zip(("customer", "driver"), member_lists)
        for member in members
    ]
    assert_rows(
        networks.find_linked_groups(make_completed_facts(spark, rides)), expected
    )


def test_fare_models_recover_coefficients_without_holdout_leakage(spark):
    def make_rides(vehicle, date_key, distances, surcharge=0):
        fields = {"vehicle_type": vehicle, "date_key": date_key}
        return [
            fields | {"ride_distance": km, "booking_value": 40 + 12 * km + surcharge}
            for km in distances
        ]

    facts = make_rides("Van", 20240831, range(1, 11)) + make_rides(
        "Van", 20240901, [3, 4], surcharge=5
    )
    facts += make_rides("Untested", 20240101, range(1, 11)) + make_rides(
        "Few", 20240101, range(1, 10)
    )
    facts += make_rides("One distance", 20240101, [0.1] * 12) + make_rides(
        "Van", None, [1], surcharge=999
    )
    fare_models_df = fares.evaluate_fare_models(
        make_completed_facts(spark, facts), queries.HOLDOUT_START
    )
    assert_rows(
        fare_models_df,
        [("Van", 10, 2, 40.0, 12.0, 5.0), ("Untested", 10, 0, 40.0, 12.0, None)],
    )


def test_risk_model_meets_holdout_auc_and_calibration_thresholds(spark, folder):
    holdout_pdf = run_reference_sql(folder, "held_out_cancellations").to_pandas()
    scored_pdf = holdout_pdf.merge(
        queries.cancellation_risk_model(spark, folder).toPandas(),
        how="outer",
        validate="1:1",
    )
    assert (
        len(scored_pdf) == len(holdout_pdf)
        and (scored_pdf.cancelled == scored_pdf.outcome).all()
        and scored_pdf.risk.between(0, 1).all()
    )
    wait_time_auc = area_under_curve(scored_pdf.avg_vtat.fillna(-1), scored_pdf.outcome)
    assert area_under_curve(scored_pdf.risk, scored_pdf.outcome) > wait_time_auc - 0.02
    assert scored_pdf.risk.mean() == pytest.approx(scored_pdf.outcome.mean(), abs=0.02)


def test_risk_model_does_not_leak_holdout_labels(spark, awkward_export):
    facts_df = DataFolder(spark, awkward_export).facts()
    is_holdout = col("date_key") >= 20240901
    outcome_columns = ["booking_status", *schema.FLAG_COLUMNS]
    altered_df = facts_df.withColumns(
        {name: when(is_holdout, "1").otherwise(col(name)) for name in outcome_columns}
    )
    score_dfs = [
        risk.score_bookings(df, queries.HOLDOUT_START).drop("cancelled")
        for df in (facts_df, altered_df)
    ]
    assert dict(score_dfs[0].collect()) == pytest.approx(dict(score_dfs[1].collect()))


@pytest.mark.parametrize(
    "flags", [[], [None], ["1"], [None, "1"]], ids=["none", "kept", "cancelled", "both"]
)
def test_risk_model_scores_every_ride_with_degenerate_training_data(spark, flags):
    training_rows = [
        {"date_key": 20240101, "cancelled_rides_by_driver": flag} for flag in flags
    ]
    holdout_rows = [
        {"date_key": 20240901, "avg_vtat": wait, "vehicle_type": "new"}
        for wait in (None, -3, 1e9, float("nan"))
    ]
    scores = risk.score_bookings(
        make_completed_facts(spark, training_rows + holdout_rows), queries.HOLDOUT_START
    ).collect()
    assert len(scores) == 4 and all(0 < row.risk < 1 for row in scores)


def test_trip_time_model_beats_mean_baseline_on_holdout(spark, folder):
    holdout_pdf = run_reference_sql(folder, "held_out_trips").to_pandas()
    predictions_pdf = holdout_pdf.merge(
        queries.trip_time_model(spark, folder).toPandas(), how="outer", validate="1:1"
    )
    assert (
        len(predictions_pdf) == len(holdout_pdf)
        and (predictions_pdf.estimated_minutes > 0).all()
    )
    baseline_rmse = rms(predictions_pdf.baseline_minutes - predictions_pdf.trip_minutes)
    assert (
        rms(predictions_pdf.estimated_minutes - predictions_pdf.trip_minutes)
        < 0.85 * baseline_rmse
    )
    assert predictions_pdf.estimated_minutes.mean() == pytest.approx(
        predictions_pdf.trip_minutes.mean(), rel=0.05
    )


def test_trip_time_model_learns_route_and_time_of_day_without_holdout_leakage(spark):
    def make_ride(date_key, location_keys, time_of_day, minutes):
        route = dict(zip(("pickup_location_key", "drop_location_key"), location_keys))
        return route | {
            "date_key": date_key,
            "time_of_day": time_of_day,
            "avg_ctat": minutes,
        }

    training_cases = {
        ((1, 2), "Night"): 10,
        ((1, 2), "Evening"): 20,
        ((1, 3), "Night"): 30,
        ((1, 3), "Evening"): 60,
    }
    facts = [
        make_ride(20240831, *features, minutes)
        for features, minutes in training_cases.items()
        for _ in range(200)
    ]
    facts += [
        make_ride(20240831, (1, 2), "Night", minutes)
        for minutes in (None, 0, -5, float("nan"), float("inf"))
    ]
    holdout_cases = {
        ((2, 1), "Night"): 10,
        ((1, 3), "Evening"): 60,
        ((8, 9), "Evening"): 40,
        ((None, 1), "Dawn"): 30,
    }
    facts += [
        make_ride(20240901, *features, 999) | {"booking_id": str(minutes)}
        for features, minutes in holdout_cases.items()
    ]
    predictions = trips.predict_trip_times(
        make_completed_facts(spark, facts), queries.HOLDOUT_START
    ).collect()
    assert {
        row.booking_id: row.estimated_minutes for row in predictions
    } == pytest.approx(
        {str(minutes): minutes for minutes in holdout_cases.values()}, rel=0.01
    )


def test_forecast_beats_last_week_baseline_and_approximates_total_demand(spark, folder):
    forecast_pdf = queries.demand_forecast(spark, folder).toPandas()
    assert (forecast_pdf.forecast_rides >= 0).all()
    assert rms(forecast_pdf.forecast_rides - forecast_pdf.actual_rides) < rms(
        forecast_pdf.baseline_rides - forecast_pdf.actual_rides
    )
    assert forecast_pdf.forecast_rides.sum() == pytest.approx(
        forecast_pdf.actual_rides.sum(), rel=0.15
    )


def test_forecast_actual_and_baseline_counts_match_reference_sql(spark, export):
    counts_df = queries.demand_forecast(spark, export).drop("forecast_rides")
    assert_rows(counts_df, run_reference_sql(export, "actual_and_baseline_demand"))


def test_forecast_does_not_leak_future_rides(spark, export):
    facts_df = DataFolder(spark, export).facts()
    with_future_df, without_future_df = (
        demand.forecast_pickups(df, queries.FORECAST_START).drop("actual_rides")
        for df in (facts_df, facts_df.where("date_key < 20241001"))
    )
    assert_rows(with_future_df, without_future_df)


def test_city_forecast_captures_trend_and_weekly_seasonality():
    def simulate_demand(day):
        return round((5000 + 10 * day) * (1.6 if day % 7 == 4 else 0.9))

    forecast = demand.forecast_city_demand(
        {day: simulate_demand(day) for day in range(-200, 0)}, 14
    )
    assert forecast == pytest.approx(
        [simulate_demand(day) for day in range(14)], rel=0.02
    )
    assert (
        min(
            demand.forecast_city_demand({day: -day - 20 for day in range(-60, -20)}, 14)
        )
        == 0
    )


def test_forecast_handles_a_single_training_ride(spark):
    facts_df = make_completed_facts(
        spark, [{"pickup_location_key": 1, "date_key": 20240229}]
    )
    forecast_df = demand.forecast_pickups(
        facts_df, datetime.date(2024, 3, 1), horizon=1
    )
    assert_rows(forecast_df, [(1, datetime.date(2024, 3, 1), 0, 0, 1.0)])


def test_segments_are_compact_and_converged(spark, folder):
    segments_df = queries.customer_segments(spark, folder)
    assert_rows(segments_df.drop("segment"), run_reference_sql(folder, "riding_habits"))

    customers_pdf = segments_df.toPandas()
    assert set(customers_pdf.segment) == set(range(5))
    features = np.column_stack(
        [
            np.log(customers_pdf.rides),
            customers_pdf.avg_value,
            customers_pdf.avg_distance,
        ]
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    centroids = np.array(
        [
            features[customers_pdf.segment == segment].mean(axis=0)
            for segment in range(5)
        ]
    )
    squared_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == customers_pdf.segment).mean() > 0.97
    assert ((features - centroids[customers_pdf.segment]) ** 2).sum() < 0.5 * (
        features**2
    ).sum()


@pytest.mark.parametrize(
    ("values", "used"),
    [([9], 1), ([9, 9, 9], 1), ([9, 9, 20], 2), ([1e308, -1e308, 9], 1)],
)
def test_segmentation_handles_fewer_distinct_customers_than_segments(
    spark, values, used
):
    rides = [
        {"customer_id": str(n), "booking_value": value, "ride_distance": 0.1}
        for n, value in enumerate(values)
    ]
    assignments = segments.segment_customers(
        make_completed_facts(spark, rides)
    ).collect()
    assert len(assignments) == len(values) and {
        row.segment for row in assignments
    } == set(range(used))

"""Tests for sketch-based approximate reports, checked against exact results."""

import bisect

import pytest

from kerbside.reports import places, queries
from tests.support import (
    assert_rows,
    collect_dicts,
    run_reference_sql,
    to_sorted_tuples,
)


@pytest.fixture(params=["large", "awkward"])
def folder(request, data_root, awkward_export):
    return str(data_root / "sf0.1") if request.param == "large" else awkward_export


def test_active_customers_are_within_three_percent(spark, folder):
    exact_counts = run_reference_sql(folder, "exact_active_customers")
    for approx_row, exact_row in zip(
        to_sorted_tuples(queries.approx_active_customers(spark, folder)),
        to_sorted_tuples(exact_counts),
        strict=True,
    ):
        assert approx_row[:2] == exact_row[:2]
        assert approx_row[2:] == pytest.approx(exact_row[2:], rel=0.03)


def test_fare_quantiles_are_observed_fares_within_rank_error(spark, folder):
    fares_by_group = {
        (month, vehicle): fares
        for month, vehicle, fares in to_sorted_tuples(
            run_reference_sql(folder, "sorted_fares")
        )
    }
    for month, vehicle, n_rides, *estimates in to_sorted_tuples(
        queries.approx_fare_quantiles(spark, folder)
    ):
        fares = fares_by_group.pop((month, vehicle))
        assert n_rides == len(fares) and estimates == sorted(estimates)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates, strict=True):
            min_rank, max_rank = bisect.bisect_left(
                fares, estimate
            ) + 1, bisect.bisect_right(fares, estimate)
            assert any(
                abs(rank - quantile * n_rides) <= 0.001 * n_rides + 1
                for rank in range(min_rank, max_rank + 1)
            )
    assert not fares_by_group


def test_frequent_routes_match_exact_heavy_hitters(spark, folder):
    assert_rows(
        queries.approx_frequent_routes(spark, folder),
        run_reference_sql(folder, "exact_frequent_routes"),
    )


def test_finds_routes_at_frequency_threshold_despite_long_tail(spark):
    rides_df = spark.range(100_000, numPartitions=7).selectExpr(
        "CASE WHEN id < 200 THEN 'early' WHEN id % 500 = 499 THEN 'spread' ELSE string(id) END AS pickup_location",
        "'Quay' AS drop_location",
    )
    rides_by_pickup = {
        row["pickup_location"]: row["estimated_rides"]
        for row in collect_dicts(places.find_frequent_routes(rides_df))
    }
    assert rides_by_pickup == {"early": 200, "spread": 200}

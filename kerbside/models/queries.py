"""Named queries that run the models, each with the signature (spark, data_dir)."""

import datetime

from pyspark.sql import DataFrame, SparkSession

from kerbside.functions.calendar import DEFAULT_YEAR
from kerbside.models import demand, fares, networks, risk, segments, trips
from kerbside.sources.lake import DataFolder

HOLDOUT_START = datetime.date(DEFAULT_YEAR, 9, 1)
FORECAST_START = datetime.date(DEFAULT_YEAR, 10, 1)


def location_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank locations by PageRank over the observed rides, i.e. by their long-run share of vehicles."""
    return networks.compute_flow_rank(DataFolder(spark, data_dir).facts())


def customer_driver_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of customers and drivers who share unusually many rides, a possible sign of collusion."""
    return networks.find_linked_groups(DataFolder(spark, data_dir).facts())


def fare_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a base fare and price per kilometre for each vehicle type, and evaluate on rides from September on."""
    return fares.evaluate_fare_models(
        DataFolder(spark, data_dir).facts(), HOLDOUT_START
    )


def cancellation_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the cancellation risk of bookings from September on, using a model trained on earlier ones."""
    return risk.score_bookings(DataFolder(spark, data_dir).facts(), HOLDOUT_START)


def trip_time_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict trip durations from September on by route and time of day, using a model trained on earlier trips."""
    return trips.predict_trip_times(DataFolder(spark, data_dir).facts(), HOLDOUT_START)


def demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast daily bookings per pickup location for early October, alongside the actuals."""
    return demand.forecast_pickups(DataFolder(spark, data_dir).facts(), FORECAST_START)


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers into five segments by ride frequency, average distance and average fare."""
    return segments.segment_customers(DataFolder(spark, data_dir).facts())

"""Estimate each vehicle type's base fare and price per kilometre from historical rides."""

import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, covar_pop, sqrt, try_divide, var_pop

from kerbside.functions.calendar import to_date_key
from kerbside.functions.rides import is_completed
from kerbside.sources.storage import materialize

MIN_TRAINING_RIDES = 10


def fit_fare_models(rides: DataFrame, min_rides: int = MIN_TRAINING_RIDES) -> DataFrame:
    """Fit a least-squares regression of fare on distance per vehicle type with enough rides and varying distances."""
    fare_col = "booking_value"
    distance_col = "ride_distance"
    moments = rides.groupBy("vehicle_type").agg(
        count("*").alias("train_rides"),
        avg(fare_col).alias("mean_fare"),
        avg(distance_col).alias("mean_distance"),
        try_divide(covar_pop(fare_col, distance_col), var_pop(distance_col)).alias(
            "per_km"
        ),
        (F.min(distance_col) < F.max(distance_col)).alias("varied"),
    )
    base_fare = col("mean_fare") - col("per_km") * col("mean_distance")
    return moments.filter(col("varied") & (col("train_rides") >= min_rides)).select(
        "vehicle_type", "train_rides", base_fare.alias("base_fare"), "per_km"
    )


def evaluate_fare_models(facts: DataFrame, test_from: datetime.date) -> DataFrame:
    """Fit fare models on completed rides before ``test_from`` and report their RMSE on those from that date on."""
    rides = facts.filter(
        is_completed() & (col("ride_distance") > 0) & col("booking_value").isNotNull()
    )
    rides = rides.dropna(subset="vehicle_type")
    is_test = col("date_key") >= to_date_key(test_from)
    fare_models = materialize(fit_fare_models(rides.filter(~is_test)))

    residual = (
        col("booking_value") - col("base_fare") - col("per_km") * col("ride_distance")
    )
    test_metrics = (
        rides.filter(is_test)
        .join(fare_models, "vehicle_type")
        .groupBy("vehicle_type")
        .agg(
            count("*").alias("test_rides"),
            sqrt(avg(residual * residual)).alias("test_rmse"),
        )
    )
    report = fare_models.join(test_metrics, "vehicle_type", "left").fillna(
        {"test_rides": 0}
    )
    return report.select(
        "vehicle_type", "train_rides", "test_rides", "base_fare", "per_km", "test_rmse"
    )

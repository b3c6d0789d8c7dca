"""Customer segmentation by ride frequency, average distance and average fare."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    lit,
    log,
    stddev_pop,
    struct,
    when,
    zeroifnull,
)

from kerbside.functions.cleaning import finite_or_null
from kerbside.functions.rides import is_completed
from kerbside.sources.storage import materialize

ACCEPTABLE_INERTIA_RATIO = 0.45
_SEEDS = range(5)


def riding_habits(facts: DataFrame) -> DataFrame:
    """Return each customer's ride count, mean fare and mean distance over completed rides with both values."""
    has_required_fields = (
        col("customer_id").isNotNull()
        & col("booking_value").isNotNull()
        & col("ride_distance").isNotNull()
    )
    return (
        facts.filter(is_completed() & has_required_fields)
        .groupBy("customer_id")
        .agg(
            F.count("*").alias("rides"),
            avg("booking_value").alias("avg_value"),
            avg("ride_distance").alias("avg_distance"),
        )
    )


def _standardize_features(customer_stats: DataFrame) -> tuple[Column, float]:
    """Return the three features as a vector scaled to mean 0 and variance 1, and their total sum of squares."""
    features = [
        log("rides"),
        finite_or_null(col("avg_value")),
        finite_or_null(col("avg_distance")),
    ]
    feature_stats = customer_stats.agg(
        *(
            struct(
                F.count(x),
                avg(x),
                when(F.min(x) < F.max(x), finite_or_null(stddev_pop(x))),
            )
            for x in features
        )
    ).first()
    scaled = (
        zeroifnull(finite_or_null((feature - mean) / stddev)) if stddev else lit(0.0)
        for feature, (_, mean, stddev) in zip(features, feature_stats)
    )
    return array_to_vector(array(*scaled)), sum(
        count for count, _, stddev in feature_stats if stddev
    )


def segment_customers(facts: DataFrame, num_segments: int = 5) -> DataFrame:
    """Return each customer's ride statistics and zero-based k-means ``segment``.

    k-means can converge to a poor local optimum. It is restarted with other seeds while the inertia
    exceeds ``ACCEPTABLE_INERTIA_RATIO`` of the total sum of squares, and the best model is kept.
    """
    customer_stats = materialize(riding_habits(facts))
    features, total_sum_of_squares = _standardize_features(customer_stats)
    if not total_sum_of_squares:
        return customer_stats.withColumn("segment", lit(0))

    features_df = customer_stats.withColumn("features", features)
    models = []
    for seed in _SEEDS:
        models.append(
            KMeans(
                k=num_segments,
                predictionCol="segment",
                seed=seed,
                maxIter=100,
                tol=0.01,
            ).fit(features_df)
        )
        if (
            models[-1].summary.trainingCost
            <= ACCEPTABLE_INERTIA_RATIO * total_sum_of_squares
        ):
            break
    return (
        min(models, key=lambda model: model.summary.trainingCost)
        .transform(features_df)
        .drop("features")
    )

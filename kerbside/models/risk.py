"""Cancellation risk model using features available at booking time."""

import datetime
from dataclasses import dataclass
from itertools import pairwise

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, rint, when, zeroifnull

from kerbside.functions.calendar import to_date_key
from kerbside.functions.cleaning import finite_or_null
from kerbside.functions.rides import is_cancelled
from kerbside.sources.storage import materialize

# Wait time knots in minutes. The log-odds of a cancellation are modelled as linear between them.
WAIT_KNOTS = (0, 5, 10, 15, 20, 30)
CATEGORICAL_FEATURES = ("time_of_day", "vehicle_type")

_CATEGORY_HASH_BUCKETS = 128
_L2_PENALTY = 1.0


@dataclass(frozen=True)
class RiskModel:
    """A logistic regression that falls back to the base rate if the training data has only one class."""

    base_rate: float
    regression: PipelineModel | None

    def score(self, rides: DataFrame) -> DataFrame:
        """Add a ``risk`` column between 0 and 1. Rows with null or unseen feature values are scored too."""
        if self.regression is None:
            return rides.withColumn("risk", lit(self.base_rate))
        scored = self.regression.transform(
            rides.withColumns(_wait_features(_rounded_wait()))
        )
        return scored.select(
            *rides.columns, vector_to_array(col("probability"))[1].alias("risk")
        )


def _clamp(value: Column, low: float, high: float) -> Column:
    return when(value < low, low).when(value > high, high).otherwise(value)


def _rounded_wait() -> Column:
    """Return the wait time clamped to the knot range and rounded to the nearest half minute."""
    return (
        rint(_clamp(finite_or_null(col("avg_vtat")), WAIT_KNOTS[0], WAIT_KNOTS[-1]) * 2)
        / 2
    )


def _wait_features(wait: Column) -> dict[str, Column]:
    ramp_features = {
        f"wait_{low}_to_{high}": zeroifnull(
            _clamp((wait - low) / (high - low), 0.0, 1.0)
        )
        for low, high in pairwise(WAIT_KNOTS)
    }
    return {"wait_unknown": wait.isNull().cast("double"), **ramp_features}


def fit_risk_model(rides: DataFrame) -> RiskModel:
    """Fit the model on all rides in a single scan.

    Rides with identical features and label are aggregated into one weighted row, so the optimiser
    iterates over a few thousand rows regardless of the input size.
    """
    label = is_cancelled().cast("double").alias("label")
    training_df = materialize(
        rides.groupBy(
            _rounded_wait().alias("wait"), *CATEGORICAL_FEATURES, label
        ).count()
    )
    total, cancelled = (
        training_df.agg(F.sum("count"), F.sum(col("count") * col("label")))
        .fillna(0)
        .first()
    )
    base_rate = (cancelled + 1) / (total + 2)
    if cancelled in (0, total):
        return RiskModel(base_rate, None)

    wait_features = _wait_features(col("wait"))
    stages = [
        FeatureHasher(
            inputCols=list(CATEGORICAL_FEATURES),
            outputCol="categories",
            numFeatures=_CATEGORY_HASH_BUCKETS,
        ),
        VectorAssembler(inputCols=[*wait_features, "categories"], outputCol="features"),
        LogisticRegression(
            weightCol="count",
            regParam=_L2_PENALTY / total,
            standardization=False,
            tol=1e-4,
        ),
    ]
    return RiskModel(
        base_rate, Pipeline(stages=stages).fit(training_df.withColumns(wait_features))
    )


def score_bookings(facts: DataFrame, holdout_start: datetime.date) -> DataFrame:
    """Train on bookings before ``holdout_start`` and return the outcome and predicted risk of the rest."""
    is_holdout = col("date_key") >= to_date_key(holdout_start)
    scored = fit_risk_model(facts.filter(~is_holdout)).score(facts.filter(is_holdout))
    return scored.select("booking_id", is_cancelled().alias("cancelled"), "risk")

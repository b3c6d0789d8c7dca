"""Trip duration model using features available at booking time: the route and the time of day."""

import datetime
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, lit, sort_array

from kerbside.functions.calendar import to_date_key
from kerbside.functions.cleaning import finite_or_null
from kerbside.functions.rides import is_completed
from kerbside.sources.storage import materialize

# Pseudo-count that shrinks a route's mean towards the global mean, as this many extra rides of average duration.
PRIOR_RIDES = 0.5

_ROUTE_KEY = ["one_end", "other_end"]


def _with_route(rides: DataFrame) -> DataFrame:
    """Add an undirected route key. Pooling both directions doubles the training data per route."""
    endpoints = sort_array(array("pickup_location_key", "drop_location_key"))
    return rides.withColumns(
        {name: endpoints[index] for index, name in enumerate(_ROUTE_KEY)}
    )


@dataclass(frozen=True)
class TripTimeModel:
    """A multiplicative model: the global mean trip time times a route factor and a time-of-day factor."""

    usual_minutes: float | None
    routes: DataFrame
    traffic: DataFrame

    def estimate(self, rides: DataFrame) -> DataFrame:
        """Add ``estimated_minutes``. The factor for an unseen route or time of day defaults to 1."""
        joined = (
            _with_route(rides)
            .join(self.routes, _ROUTE_KEY, "left")
            .join(self.traffic, "time_of_day", "left")
        )
        route_factor, traffic_factor = (
            coalesce(name, lit(1.0)) for name in ("route_factor", "traffic_factor")
        )
        return joined.select(
            *rides.columns,
            (lit(self.usual_minutes) * route_factor * traffic_factor).alias(
                "estimated_minutes"
            )
        )


def _filter_timed_trips(facts: DataFrame) -> DataFrame:
    return facts.filter(is_completed() & (finite_or_null(col("avg_ctat")) > 0))


def fit_trip_time_model(facts: DataFrame) -> TripTimeModel:
    """Fit the model in a single scan of the completed rides, pre-aggregated by route and time of day."""
    aggregations = count("*").alias("rides"), F.sum("avg_ctat").alias("minutes")
    totals = materialize(
        _with_route(_filter_timed_trips(facts))
        .groupBy(*_ROUTE_KEY, "time_of_day")
        .agg(*aggregations)
    )
    (mean_minutes,) = totals.agg(F.sum("minutes") / F.sum("rides")).first()

    def smoothed_factor(ride_count: Column | str) -> Column:
        return (F.sum("minutes") / lit(mean_minutes) + PRIOR_RIDES) / (
            F.sum(ride_count) + PRIOR_RIDES
        )

    traffic = materialize(
        totals.groupBy("time_of_day").agg(
            smoothed_factor("rides").alias("traffic_factor")
        )
    )
    by_route = totals.join(traffic, "time_of_day").groupBy(*_ROUTE_KEY)
    routes = materialize(
        by_route.agg(
            smoothed_factor(col("rides") * col("traffic_factor")).alias("route_factor")
        )
    )
    return TripTimeModel(mean_minutes, routes, traffic)


def predict_trip_times(facts: DataFrame, holdout_start: datetime.date) -> DataFrame:
    """Train on completed rides before ``holdout_start`` and return the actual and predicted duration of the rest."""
    is_holdout = col("date_key") >= to_date_key(holdout_start)
    predictions = fit_trip_time_model(facts.filter(~is_holdout)).estimate(
        _filter_timed_trips(facts.filter(is_holdout))
    )
    return predictions.select(
        "booking_id", col("avg_ctat").alias("trip_minutes"), "estimated_minutes"
    )

"""Forecast daily bookings per pickup location.

Most locations have too few daily rides to estimate their own trend or weekly seasonality. Both are
therefore fitted city-wide, and the forecast is allocated to locations by their recent share of rides.
"""

import datetime
from collections.abc import Mapping

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    date_add,
    date_diff,
    lit,
    map_from_entries,
    posexplode,
    struct,
    try_divide,
    try_element_at,
    when,
    zeroifnull,
)

from kerbside.functions.calendar import DEFAULT_CALENDAR, Calendar
from kerbside.sources.storage import materialize

HALF_LIFE_DAYS = 84
_DAYS_PER_WEEK = 7
_MIN_DAYS_FOR_TREND = 4 * _DAYS_PER_WEEK


def forecast_city_demand(daily_totals: Mapping[int, int], horizon: int) -> list[float]:
    """Forecast days 0 to ``horizon`` - 1 from totals keyed by negative day offset; missing days count as zero.

    The forecast is a linear trend times a day-of-week factor, with exponentially decaying weights on older days.
    """
    if not daily_totals:
        return [0.0] * horizon
    days = np.arange(min(daily_totals), 0)
    future_days = np.arange(horizon)
    rides = np.array([daily_totals.get(day, 0) for day in days], dtype=float)
    weights = 0.5 ** (-days / HALF_LIFE_DAYS)
    trend = np.poly1d(
        np.polyfit(
            days, rides, deg=int(len(days) >= _MIN_DAYS_FOR_TREND), w=np.sqrt(weights)
        )
    )

    def sum_by_weekday(values: np.ndarray) -> np.ndarray:
        # Add-one smoothing shrinks the factor towards 1 for weekdays with little history.
        return 1 + np.bincount(
            days % _DAYS_PER_WEEK, weights * values, minlength=_DAYS_PER_WEEK
        )

    weekday_factors = sum_by_weekday(rides) / sum_by_weekday(trend(days).clip(min=0))
    return (
        trend(future_days).clip(min=0) * weekday_factors[future_days % _DAYS_PER_WEEK]
    ).tolist()


def forecast_pickups(
    facts: DataFrame,
    first_day: datetime.date,
    horizon: int = 14,
    calendar: Calendar = DEFAULT_CALENDAR,
) -> DataFrame:
    """Forecast ``horizon`` days from the rides before ``first_day``, for each location with at least one such ride.

    Each row also includes the actual ride count and a seasonal naive baseline: the count on the
    same weekday in the last week before ``first_day``.
    """
    day, rides = col("day"), col("count")
    pickups = facts.select(
        "pickup_location_key",
        date_diff(calendar.date(col("date_key")), lit(first_day)).alias("day"),
    )
    daily_counts = materialize(
        pickups.dropna()
        .filter(day < horizon)
        .groupBy("pickup_location_key", "day")
        .count()
    )
    # Safe to collect: at most one row per calendar day.
    daily_totals = dict(
        daily_counts.filter(day < 0).groupBy("day").agg(F.sum(rides)).collect()
    )
    city_weight = sum(
        count * 0.5 ** (-past_day / HALF_LIFE_DAYS)
        for past_day, count in daily_totals.items()
    )

    location_weight = F.sum(when(day < 0, rides * F.pow(0.5, -day / HALF_LIFE_DAYS)))
    locations = daily_counts.groupBy("pickup_location_key").agg(
        try_divide(location_weight, lit(city_weight)).alias("share"),
        map_from_entries(
            collect_list(when(day >= -_DAYS_PER_WEEK, struct(day, rides)))
        ).alias("rides_on"),
    )
    city_forecast = posexplode(lit(forecast_city_demand(daily_totals, horizon))).alias(
        "day", "city_rides"
    )
    return (
        locations.dropna(subset="share")
        .select("*", city_forecast)
        .select(
            "pickup_location_key",
            date_add(lit(first_day), day).alias("date"),
            zeroifnull(try_element_at("rides_on", day)).alias("actual_rides"),
            zeroifnull(
                try_element_at("rides_on", day % _DAYS_PER_WEEK - _DAYS_PER_WEEK)
            ).alias("baseline_rides"),
            (col("share") * col("city_rides")).alias("forecast_rides"),
        )
    )

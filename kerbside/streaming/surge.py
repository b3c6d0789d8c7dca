"""Detect surges: booking volume at a pickup location rising far above the previous hour's baseline."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    lit,
    struct,
    timestamp_add,
    try_divide,
    unix_seconds,
    when,
    window,
    zeroifnull,
)
from pyspark.sql.streaming import StreamingQuery

from kerbside.functions.clock import MINUTE, slot, to_instant
from kerbside.functions.rides import completed_measure_or_zero
from kerbside.schema import BIGINT, STRING, UTC_TIME, layout
from kerbside.sources.lake import Lake
from kerbside.sources.log import EventLog
from kerbside.streaming.dedup import parse_distinct_bookings
from kerbside.streaming.rules import RULES, get_required_columns, failure_count
from kerbside.streaming.runtime import StreamConfig
from kerbside.streaming.sinks import WindowTable
from kerbside.streaming.windows import WindowAggregation

MIN_RIDES = 3
SURGE_FACTOR = 3
BACKTEST_FACTORS = (2, 3, 5, 10, 20)

_WINDOW_MINUTES = 5
_BASELINE_MINUTES = 60
_TRIGGER_SCHEMA = layout(
    pickup_location=STRING,
    window_start=UTC_TIME,
    rides=BIGINT,
    previous_hour_rides=BIGINT,
)


def triggers_table(lake: Lake) -> WindowTable:
    """Return the surge trigger table, keyed by pickup location and window."""
    return WindowTable(
        lake.spark,
        f"{lake.root}/surge_triggers",
        _TRIGGER_SCHEMA,
        group=["pickup_location"],
        daily=True,
    )


def pickup_demand(rides: DataFrame) -> DataFrame:
    """Count rides per pickup location in each five-minute window of arrival time and in the preceding hour.

    Both counts come from one sliding window that spans the hour and the five minutes after it.
    """
    sliding_window = window(
        "log_time",
        f"{_BASELINE_MINUTES + _WINDOW_MINUTES} minutes",
        f"{_WINDOW_MINUTES} minutes",
    )
    window_start = timestamp_add("MINUTE", lit(_BASELINE_MINUTES), col("span.start"))
    windowed_df = (
        rides.dropna(subset="pickup_location")
        .withColumn("span", sliding_window)
        .withColumn("window_start", window_start)
    )
    in_current_window = col("log_time") >= col("window_start")
    count_exprs = count_if(in_current_window).alias("rides"), count_if(
        ~in_current_window
    ).alias("previous_hour_rides")
    return windowed_df.groupBy("pickup_location", "window_start").agg(*count_exprs)


def is_surge(min_rides: int = MIN_RIDES, factor: float = SURGE_FACTOR) -> Column:
    """Return whether a window has at least ``min_rides`` rides and exceeds ``factor`` times the previous hour's mean."""
    hourly_rate = col("rides") * (_BASELINE_MINUTES // _WINDOW_MINUTES)
    return (col("rides") >= min_rides) & (
        hourly_rate > factor * col("previous_hour_rides")
    )


def start_surge_triggers(
    log: EventLog,
    lake: Lake,
    run: StreamConfig,
    min_rides: int = MIN_RIDES,
    factor: float = SURGE_FACTOR,
    forget_after: int | None = None,
) -> StreamingQuery:
    """Start a streaming query that updates the surge trigger table from the event log."""

    def upsert_triggers(demand_df: DataFrame, _: int) -> None:
        triggers_table(lake).update(demand_df, keep=is_surge(min_rides, factor))

    aggregation = WindowAggregation(
        ["pickup_location"], pickup_demand, group=["pickup_location"]
    )
    return aggregation.deliver(
        log.read_stream(lake.spark), run, upsert_triggers, forget_after
    )


def backtest_surge_factors(
    messages: DataFrame, factors: Sequence[int] = BACKTEST_FACTORS
) -> DataFrame:
    """For each candidate factor, count the triggers a log would raise and compare surge with non-surge rides.

    A good factor selects the windows in which rides fail more often and cost more per kilometre.
    """
    rides = parse_distinct_bookings(
        messages, ["pickup_location", *get_required_columns(RULES)]
    ).dropna(subset="pickup_location")
    time_bucket = slot(
        unix_seconds(to_instant(col("log_time"))), _WINDOW_MINUTES * MINUTE
    )
    totals_df = rides.groupBy("pickup_location", time_bucket.alias("window")).agg(
        count("*").alias("rides"),
        F.sum(failure_count()).alias("failed"),
        F.sum(completed_measure_or_zero("booking_value")).alias("value"),
        F.sum(completed_measure_or_zero("ride_distance")).alias("distance"),
    )
    # The input is pre-aggregated to one row per location and five minutes, so busy locations don't cause skew.
    location_window = Window.partitionBy("pickup_location").orderBy("window")
    previous_hour_rides = F.sum("rides").over(
        location_window.rangeBetween(-_BASELINE_MINUTES // _WINDOW_MINUTES, -1)
    )

    def build_factor_metrics(factor: int) -> Column:
        def ratio_of_sums(
            numerator: str, denominator: str, condition: Column
        ) -> Column:
            return try_divide(
                F.sum(when(condition, col(numerator))),
                F.sum(when(condition, col(denominator))),
            )

        in_surge = is_surge(factor=factor)
        return struct(
            lit(factor).alias("factor"),
            count_if(in_surge).alias("triggers"),
            F.sum(when(in_surge, col("rides"))).alias("rides"),
            (100 * ratio_of_sums("failed", "rides", in_surge)).alias("cancel_percent"),
            (100 * ratio_of_sums("failed", "rides", ~in_surge)).alias(
                "other_cancel_percent"
            ),
            ratio_of_sums("value", "distance", in_surge).alias("value_per_km"),
            ratio_of_sums("value", "distance", ~in_surge).alias("other_value_per_km"),
        )

    demand_df = totals_df.withColumn(
        "previous_hour_rides", zeroifnull(previous_hour_rides)
    )
    return (
        demand_df.agg(array(*map(build_factor_metrics, factors)).alias("trials"))
        .select(inline("trials"))
        .fillna({"rides": 0})
    )

"""Windowed metrics over the event log.

Each metric accepts log messages as a stream or a batch and produces the same final rows for both.
Late messages are never dropped. Any metric can be maintained incrementally in a ``WindowTable``.
"""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    hll_sketch_estimate,
    try_divide,
    when,
    window,
    zeroifnull,
)

from kerbside.functions.cleaning import real_date
from kerbside.functions.clock import MINUTE, to_epoch_second, from_epoch_second, slot
from kerbside.functions.sketches import build_id_sketch
from kerbside.sources.messages import decode_text
from kerbside.streaming.rules import (
    CANCEL_RATE,
    VALUE_PER_KM,
    AlertRule,
    get_required_columns,
    failure_count,
    build_alert_aggregation,
    with_metric,
)
from kerbside.streaming.windows import WindowAggregation

ALLOWED_LATENESS_SECONDS = 10 * MINUTE


def _build_rule_aggregation(
    rule: AlertRule, **column_renames: str
) -> WindowAggregation:
    def finalize(totals: DataFrame) -> DataFrame:
        return (
            with_metric(totals, [rule])
            .drop("alert_type")
            .withColumnsRenamed(column_renames)
        )

    return replace(build_alert_aggregation([rule]), finish=finalize)


def cancel_rate() -> WindowAggregation:
    """Build the percentage of driver-cancelled or incomplete bookings per one-minute arrival window."""
    return _build_rule_aggregation(
        CANCEL_RATE, rides="total_rides", metric="cancel_percent"
    )


def value_per_km() -> WindowAggregation:
    """Build the ratio of value to distance for completed bookings per five-minute arrival window."""
    return _build_rule_aggregation(
        VALUE_PER_KM, rides="completed_rides", metric="value_per_km"
    )


def cancel_rate_by_booking_time(
    lateness_seconds: int = ALLOWED_LATENESS_SECONDS,
) -> WindowAggregation:
    """Build the cancellation rate per minute of booking time, counting late bookings separately.

    Lateness is based on each booking's arrival time rather than a watermark, so the result does not
    depend on micro-batch boundaries. Bookings without a valid date and time are excluded.
    """

    def aggregate(rides: DataFrame) -> DataFrame:
        booked_at = to_epoch_second(real_date(col("date")), col("time"))
        valid_rides = rides.withColumn("booked", booked_at).dropna(subset="booked")
        is_late = col("log_time") > from_epoch_second(col("booked") + lateness_seconds)
        return valid_rides.groupBy(
            from_epoch_second(slot(col("booked"), MINUTE) * MINUTE).alias(
                "window_start"
            )
        ).agg(
            count_if(~is_late).alias("total_rides"),
            count_if(is_late).alias("late_rides"),
            F.sum(when(is_late, 0).otherwise(failure_count())).alias("failed"),
        )

    def finalize(totals: DataFrame) -> DataFrame:
        return totals.withColumn(
            "cancel_percent",
            zeroifnull(try_divide(100.0 * col("failed"), "total_rides")),
        )

    return WindowAggregation(
        ["date", "time", *get_required_columns([CANCEL_RATE])],
        aggregate,
        finish=finalize,
    )


def active_users(
    messages: DataFrame, span: str = "60 minutes", step: str = "15 minutes"
) -> DataFrame:
    """Count messages and approximate distinct customers and drivers in sliding arrival-time windows.

    Each window's state is two fixed-size HyperLogLog sketches, regardless of user cardinality.
    """
    user_events = decode_text(messages, ["customer_id", "driver_id"])
    windows = user_events.groupBy(window("log_time", span, step)).agg(
        count("*").alias("messages"),
        hll_sketch_estimate(build_id_sketch("customer_id")).alias("active_customers"),
        hll_sketch_estimate(build_id_sketch("driver_id")).alias("active_drivers"),
    )
    bounds = col("window.start").alias("window_start"), col("window.end").alias(
        "window_end"
    )
    return windows.select(*bounds, "messages", "active_customers", "active_drivers")

"""Alert rules: windowed metrics with thresholds, for both streaming and batch DataFrames."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    expr,
    format_string,
    inline,
    lit,
    struct,
    when,
    zeroifnull,
)

from kerbside.functions.rides import COMPLETED
from kerbside.streaming.windows import WindowAggregation


@dataclass(frozen=True)
class AlertRule:
    """Alert on each window in which a metric is strictly above a threshold.

    ``sums`` maps each aggregate's alias to the ride column to sum. ``metric`` is a SQL expression
    over these aggregates and the ``rides`` count. If ``status`` is given, only rides with exactly
    that status are included. ``message`` is a printf format string for the metric.
    """

    name: str
    window: str
    sums: Mapping[str, str]
    metric: str
    threshold: float
    message: str
    status: str | None = None


# The service's two alerts, with their windows, thresholds and messages.
CANCEL_RATE = AlertRule(
    name="cancel_rate",
    window="1 minute",
    sums={
        "driver_cancel": "cancelled_rides_by_driver",
        "incomplete": "incomplete_rides",
    },
    metric="100D * (zeroifnull(driver_cancel) + zeroifnull(incomplete)) / rides",
    threshold=3,
    message="High Cancellation Rate: %.2f%% in last 1 minute",
)
VALUE_PER_KM = AlertRule(
    name="value_per_km",
    window="5 minutes",
    sums={"sum_value": "booking_value", "sum_distance": "ride_distance"},
    metric="if(zeroifnull(sum_distance) = 0, 0D, try_divide(sum_value, sum_distance))",
    threshold=50,
    message="High Value per KM Alert: %.2f",
    status=COMPLETED,
)
RULES = (CANCEL_RATE, VALUE_PER_KM)


def get_required_columns(rules: Sequence[AlertRule]) -> list[str]:
    """Return the ride columns required to evaluate the rules."""
    sum_columns = sorted({column for rule in rules for column in rule.sums.values()})
    return (
        [*sum_columns, "booking_status"]
        if any(rule.status is not None for rule in rules)
        else sum_columns
    )


def _select_by_rule(
    rules: Sequence[AlertRule], build_expr: Callable[[AlertRule], Column]
) -> Column:
    return coalesce(
        *(when(col("alert_type") == rule.name, build_expr(rule)) for rule in rules)
    )


def window_totals(
    rides: DataFrame, rules: Sequence[AlertRule] = RULES, clock: str = "log_time"
) -> DataFrame:
    """Return the ``rides`` count and sums per rule and non-empty window of the ``clock`` timestamp column.

    All rules share one aggregation, so a stream reads and deduplicates the log only once.
    """
    rule_windows = []
    for index, rule in enumerate(rules):
        window_col = f"_window_{index}"
        rides = rides.withColumn(window_col, F.window(clock, rule.window))
        matches_status = (
            lit(True) if rule.status is None else col("booking_status") == rule.status
        )
        rule_windows.append(
            struct(
                lit(rule.name).alias("alert_type"),
                col(window_col)["start"].alias("window_start"),
                col(window_col)["end"].alias("window_end"),
                matches_status.alias("_counts"),
            )
        )
    sums = {name: column for rule in rules for name, column in rule.sums.items()}
    matching_rides = rides.select("*", inline(array(*rule_windows))).filter("_counts")
    return matching_rides.groupBy("alert_type", "window_start", "window_end").agg(
        count("*").alias("rides"),
        *(F.sum(column).alias(name) for name, column in sums.items()),
    )


def with_metric(totals: DataFrame, rules: Sequence[AlertRule] = RULES) -> DataFrame:
    """Add each rule's ``metric`` column to the output of ``window_totals``."""
    return totals.withColumn(
        "metric", _select_by_rule(rules, lambda rule: expr(rule.metric).cast("double"))
    )


def evaluate_rules(
    rides: DataFrame, rules: Sequence[AlertRule] = RULES, clock: str = "log_time"
) -> DataFrame:
    """Return every window in the alert schema, whether or not it satisfies ``is_alerting``."""
    return _to_alert_schema(window_totals(rides, rules, clock), rules)


def build_alert_aggregation(rules: Sequence[AlertRule] = RULES) -> WindowAggregation:
    """Build the aggregation equivalent to ``evaluate_rules`` on a log's deduplicated bookings, by arrival time."""
    aggregate = partial(window_totals, rules=rules)
    finalize = partial(_to_alert_schema, rules=rules)
    return WindowAggregation(
        get_required_columns(rules), aggregate, ("alert_type", "window_end"), finalize
    )


def _to_alert_schema(totals: DataFrame, rules: Sequence[AlertRule]) -> DataFrame:
    return with_metric(totals, rules).select(
        "alert_type",
        "window_start",
        "window_end",
        "rides",
        "metric",
        _select_by_rule(rules, lambda rule: lit(float(rule.threshold))).alias(
            "threshold"
        ),
        _select_by_rule(
            rules, lambda rule: format_string(rule.message, "metric")
        ).alias("message"),
    )


def is_alerting() -> Column:
    """Return whether a window's metric is strictly above its threshold. A null metric yields null (no alert)."""
    return col("metric") > col("threshold")


def failure_count() -> Column:
    """Return a typed ride's contribution to the cancellation rate numerator, excluding customer cancellations."""
    return sum(zeroifnull(column).cast("long") for column in CANCEL_RATE.sums.values())

"""Batch analyses of the alerts raised on a log: incidents, root causes, and parameter backtests."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    col,
    count,
    count_if,
    desc,
    inline,
    lag,
    lit,
    struct,
    unix_micros,
    unix_seconds,
    when,
    window,
    zeroifnull,
)

from kerbside.functions.clock import (
    DAY,
    HOUR,
    MICROS_PER_SECOND,
    MINUTE,
    from_epoch_second,
    to_instant,
)
from kerbside.operators.dedup import to_sortable_struct
from kerbside.operators.ranking import top_k_per_group
from kerbside.operators.timelines import sessionize
from kerbside.schema import ARRIVAL_ORDER
from kerbside.sources.messages import decode_text, decode_typed
from kerbside.sources.storage import materialize
from kerbside.streaming.dedup import parse_distinct_bookings
from kerbside.streaming.rules import (
    CANCEL_RATE,
    RULES,
    VALUE_PER_KM,
    AlertRule,
    get_required_columns,
    failure_count,
    is_alerting,
    evaluate_rules,
)

BACKTEST_THRESHOLDS = {
    CANCEL_RATE.name: (1, 2, 3, 5, 10, 20),
    VALUE_PER_KM.name: (30, 40, 50, 60, 80, 100),
}
BACKTEST_HORIZONS = (MINUTE, 10 * MINUTE, HOUR, 6 * HOUR, DAY)


def replay_alert_windows(
    messages: DataFrame, rules: Sequence[AlertRule] = RULES
) -> DataFrame:
    """Return the final windows, alerting or not, that the alert stream would produce for these messages."""
    return evaluate_rules(
        parse_distinct_bookings(messages, get_required_columns(rules)), rules
    )


def merge_alert_episodes(windows: DataFrame) -> DataFrame:
    """Merge consecutive alerting windows of the same alert type into one episode."""
    start, end = (
        unix_seconds(to_instant(col(bound))) for bound in ("window_start", "window_end")
    )
    alerts = windows.filter(is_alerting()).withColumns(
        {"at": start, "length": end - start, "alert_windows": lit(1)}
    )
    aggregations = {"alert_windows": F.sum, "rides": F.sum, "metric": F.max}
    return sessionize(
        alerts, ["alert_type", "length"], "at", col("length"), aggregations
    ).select(
        "alert_type",
        from_epoch_second(col("first_at")).alias("episode_start"),
        from_epoch_second(col("last_at") + col("length")).alias("episode_end"),
        "alert_windows",
        "rides",
        col("metric").alias("peak_metric"),
    )


def find_top_failure_pickups(
    messages: DataFrame, k: int = 3, threshold: float = CANCEL_RATE.threshold
) -> DataFrame:
    """Return the ``k`` pickup locations with the most failed rides for each cancellation alert."""
    rides = parse_distinct_bookings(
        messages, ["pickup_location", *get_required_columns([CANCEL_RATE])]
    )
    windowed = rides.withColumn(
        "window_start", window("log_time", CANCEL_RATE.window)["start"]
    )
    location_totals = windowed.groupBy("window_start", "pickup_location").agg(
        count("*").alias("rides"), F.sum(failure_count()).alias("failed")
    )
    rates = location_totals.groupBy("window_start").agg(
        (100.0 * F.sum("failed") / F.sum("rides")).alias("cancel_percent")
    )
    order = [desc("failed"), asc_nulls_last("pickup_location")]
    top_locations = top_k_per_group(
        location_totals.filter(col("failed") > 0),
        ["window_start"],
        order,
        k,
        "location_rank",
    )
    return top_locations.join(
        rates.filter(col("cancel_percent") > threshold), "window_start"
    ).select(
        "window_start",
        "location_rank",
        "pickup_location",
        "rides",
        "failed",
        "cancel_percent",
    )


def compute_correction_impact(
    messages: DataFrame, rules: Sequence[AlertRule] = RULES
) -> DataFrame:
    """Return the windows whose alert status would change if each booking's latest values were used.

    The stream uses a booking's first message and ignores corrections. Here each booking stays in the
    window of its first arrival, and ``verdict`` labels the stream's result as false_alarm or missed.
    """
    columns = get_required_columns(rules)
    rides = decode_typed(messages, ["booking_id", *columns])
    message = to_sortable_struct(rides, "booking_id", ARRIVAL_ORDER)
    versions = rides.groupBy("booking_id").agg(
        F.min(message).alias("first"), F.max(message).alias("last")
    )
    bookings = materialize(versions.drop("booking_id"))
    join_keys = ["alert_type", "window_start", "threshold"]

    def compute_metrics(version: str, alias: str) -> DataFrame:
        version_rides = bookings.select(
            "first.log_time", *(f"{version}.{column}" for column in columns)
        )
        return evaluate_rules(version_rides, rules).select(
            *join_keys, col("metric").alias(alias)
        )

    joined = compute_metrics("first", "metric").join(
        compute_metrics("last", "corrected_metric"), join_keys, "full"
    )
    did_alert, should_alert = (
        (col(name) > col("threshold")).eqNullSafe(True)
        for name in ("metric", "corrected_metric")
    )
    return joined.filter(did_alert != should_alert).withColumn(
        "verdict", when(did_alert, "false_alarm").otherwise("missed")
    )


def backtest_thresholds(
    windows: DataFrame, thresholds: Mapping[str, Sequence[float]] = BACKTEST_THRESHOLDS
) -> DataFrame:
    """Count the windows and rides that would have alerted, per alert type and candidate threshold."""
    trials = []
    for alert_type, candidates in thresholds.items():
        matches_type = col("alert_type") == alert_type
        for threshold in candidates:
            would_alert = matches_type & (col("metric") > threshold)
            trials.append(
                struct(
                    lit(alert_type).alias("alert_type"),
                    lit(threshold).alias("threshold"),
                    count_if(matches_type).alias("total_windows"),
                    count_if(would_alert).alias("alert_windows"),
                    zeroifnull(F.sum(when(would_alert, col("rides")))).alias(
                        "alert_rides"
                    ),
                )
            )
    return windows.agg(array(*trials).alias("trials")).select(inline("trials"))


def backtest_dedup_horizons(
    messages: DataFrame, horizons: Sequence[int] = BACKTEST_HORIZONS
) -> DataFrame:
    """Count the duplicates a stream would miss for each state TTL in ``horizons``, in seconds of inactivity."""
    arrivals = decode_text(messages, ["booking_id"]).dropna(subset="booking_id")
    events = arrivals.withColumns(
        {"at": unix_micros(to_instant(col("log_time"))), "messages": lit(1)}
    )
    # Sessions are more than the shortest horizon apart, which bounds their number even for heavily duplicated keys.
    sessions = sessionize(
        events,
        ["booking_id"],
        "at",
        min(horizons) * MICROS_PER_SECOND,
        {"messages": F.sum},
    )
    inactivity_gap = col("first_at") - lag("last_at").over(
        Window.partitionBy("booking_id").orderBy("first_at")
    )
    booking_count = count_if(col("silence").isNull())
    trials = (
        struct(
            lit(horizon).alias("forget_after_seconds"),
            booking_count.alias("bookings"),
            (zeroifnull(F.sum("messages")) - booking_count).alias("repeats"),
            count_if(col("silence") > horizon * MICROS_PER_SECOND).alias(
                "repeats_let_through"
            ),
        )
        for horizon in horizons
    )
    return (
        sessions.withColumn("silence", inactivity_gap)
        .agg(array(*trials).alias("trials"))
        .select(inline("trials"))
    )

"""Jobs that apply the alert rules: maintaining and backfilling the alerts table, and sending live notifications."""

import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col, current_timestamp, lit
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructField, StructType

from kerbside.functions.cleaning import null_unless_match
from kerbside.functions.clock import to_epoch_second, from_epoch_second, from_instant
from kerbside.operators.joins import anti_join
from kerbside.schema import BIGINT, DOUBLE, FLAG_COLUMNS, STRING, UTC_TIME, layout
from kerbside.session import cached
from kerbside.sources.lake import Lake
from kerbside.sources.log import EventLog
from kerbside.sources.tables import Table
from kerbside.streaming.rules import (
    RULES,
    AlertRule,
    is_alerting,
    evaluate_rules,
    build_alert_aggregation,
)
from kerbside.streaming.runtime import StreamConfig
from kerbside.streaming.sinks import WindowTable

logger = logging.getLogger(__name__)

_ALERT_SCHEMA = layout(
    alert_type=STRING,
    window_start=UTC_TIME,
    window_end=UTC_TIME,
    rides=BIGINT,
    metric=DOUBLE,
    threshold=DOUBLE,
    message=STRING,
)
_FLAG_PATTERN = "[0-9]{1,9}"


def alerts_table(lake: Lake) -> WindowTable:
    """Return the alerts table, which has one row per alert type and window."""
    return WindowTable(
        lake.spark, f"{lake.root}/alerts", _ALERT_SCHEMA, group=["alert_type"]
    )


def notifications_table(lake: Lake) -> Table:
    """Return the table of sent notifications, each with its micro-batch ID in ``batch``."""
    schema = StructType([*_ALERT_SCHEMA, StructField("batch", BIGINT)])
    return Table(
        lake.spark,
        f"{lake.root}/notifications",
        schema,
        ("batch", "alert_type", "window_start"),
    )


def start_alerts(
    log: EventLog,
    lake: Lake,
    run: StreamConfig,
    rules: Sequence[AlertRule] = RULES,
    forget_after: int | None = None,
) -> StreamingQuery:
    """Start a query that updates the alerts table from the log, deduplicating bookings and windowing by arrival time.

    A window is upserted as soon as it exceeds the threshold, and deleted if it no longer does. All
    rules run in one query, so they share the scan and the deduplication state, and fail together.
    """

    def upsert_alerts(windows_df: DataFrame, _: int) -> None:
        alerts_table(lake).update(windows_df, keep=is_alerting())

    return build_alert_aggregation(rules).deliver(
        log.read_stream(lake.spark), run, upsert_alerts, forget_after
    )


def backfill_alerts(
    silver_df: DataFrame, table: WindowTable, rules: Sequence[AlertRule] = RULES
) -> None:
    """Backfill the alerts table from stored bookings, windowing by booking time. Idempotent."""
    flags = {
        name: null_unless_match(col(name), _FLAG_PATTERN).try_cast("int")
        for name in FLAG_COLUMNS
    }
    rides_df = silver_df.withColumns(
        {
            **flags,
            "booked_at": from_epoch_second(to_epoch_second(col("date"), col("time"))),
        }
    )
    table.update(evaluate_rules(rides_df, rules, clock="booked_at"), keep=is_alerting())


def log_notification(alert: Row) -> None:
    """Log the alert message as a warning. This is the default notification handler."""
    logger.warning("%s", alert.message)


def start_notifications(
    log: EventLog,
    lake: Lake,
    run: StreamConfig,
    notify: Callable[[Row], None] = log_notification,
    rules: Sequence[AlertRule] = RULES,
    forget_after: int | None = None,
) -> StreamingQuery:
    """Consume only new messages, and call ``notify`` whenever a window exceeds its threshold after an update.

    Windows and the ``forget_after`` inactivity gap use processing time. Delivery is at-least-once: notifications
    are recorded in the lake after sending, and are resent only if the job stops between those two steps.
    """
    sent_table = notifications_table(lake)

    def send_notifications(windows_df: DataFrame, batch_id: int) -> None:
        with cached(
            windows_df.filter(is_alerting()).withColumn("batch", lit(batch_id))
        ) as alerts_df:
            if not alerts_df.count():
                return
            unsent_df = anti_join(
                alerts_df,
                sent_table.read(missing_ok=True).filter(col("batch") == batch_id),
                sent_table.key,
            )
            # Safe to collect: a micro-batch has one processing timestamp, so it updates at most one window per rule.
            for alert in unsent_df.collect():
                notify(alert)
            sent_table.append_if_any(unsent_df.coalesce(1))

    messages = log.follow(lake.spark, run.checkpoint).withColumn(
        "log_time", from_instant(current_timestamp())
    )
    return build_alert_aggregation(rules).deliver(
        messages, run, send_notifications, forget_after
    )

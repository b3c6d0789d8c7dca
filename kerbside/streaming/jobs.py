"""Registry of named streaming jobs, each writing to its own tables in the lake."""

from collections.abc import Callable, Mapping
from contextlib import ExitStack
from functools import partial

from pyspark.sql import Row
from pyspark.sql.streaming import StreamingQuery

from kerbside import schema
from kerbside.functions.calendar import DEFAULT_CALENDAR, Calendar
from kerbside.sources.lake import Lake
from kerbside.sources.log import EventLog
from kerbside.streaming import metrics
from kerbside.streaming.alerts import (
    alerts_table,
    log_notification,
    start_alerts,
    start_notifications,
)
from kerbside.streaming.fares import start_fare_watch
from kerbside.streaming.ingest import (
    start_bronze_ingest,
    start_silver_ingest,
    start_star_ingest,
)
from kerbside.streaming.publish import start_publishing
from kerbside.streaming.runtime import StreamConfig, await_all
from kerbside.streaming.sinks import WindowTable
from kerbside.streaming.surge import start_surge_triggers, triggers_table

StreamJob = Callable[[EventLog, Lake, StreamConfig], StreamingQuery]

_BOOKING_METRICS = {
    "cancel_rate": metrics.cancel_rate(),
    "value_per_km": metrics.value_per_km(),
    "cancel_rate_by_booking_time": metrics.cancel_rate_by_booking_time(),
}
METRICS = {name: agg.of for name, agg in _BOOKING_METRICS.items()} | {
    "active_users": metrics.active_users
}


def metric_table(name: str, lake: Lake) -> WindowTable:
    """Return the output table of the named metric job."""
    output_schema = METRICS[name](lake.spark.createDataFrame([], schema.LOG)).schema
    return WindowTable(lake.spark, f"{lake.root}/metrics/{name}", output_schema)


WINDOW_TABLES = {
    "alerts": alerts_table,
    "surges": triggers_table,
    **{name: partial(metric_table, name) for name in METRICS},
}


def _start_metric_stream(
    name: str, forget_after: int | None, log: EventLog, lake: Lake, run: StreamConfig
) -> StreamingQuery:
    table = metric_table(name, lake)
    messages = log.read_stream(lake.spark)
    if name in _BOOKING_METRICS:
        return _BOOKING_METRICS[name].deliver(
            messages, run, lambda updates, _: table.update(updates), forget_after
        )
    return table.follow(METRICS[name](messages), run)


def build_stream_jobs(
    *names: str,
    calendar: Calendar = DEFAULT_CALENDAR,
    forget_after: int | None = None,
    notify: Callable[[Row], None] = log_notification,
) -> dict[str, StreamJob]:
    """Return the named jobs, or all jobs if no names are given.

    Jobs that deduplicate bookings keep their state indefinitely, unless ``forget_after`` sets a TTL in
    seconds since a booking's last message. A duplicate that arrives after the TTL is counted again.
    """
    jobs = {
        "publish": start_publishing,
        "alerts": partial(start_alerts, forget_after=forget_after),
        "notifications": partial(
            start_notifications, notify=notify, forget_after=forget_after
        ),
        "surges": partial(start_surge_triggers, forget_after=forget_after),
        "fares": partial(start_fare_watch, forget_after=forget_after),
        "bronze": start_bronze_ingest,
        "silver": start_silver_ingest,
        "star": partial(start_star_ingest, calendar=calendar),
        **{name: partial(_start_metric_stream, name, forget_after) for name in METRICS},
    }
    return {name: jobs[name] for name in names or jobs}


def run_jobs(
    jobs: Mapping[str, StreamJob],
    log: EventLog,
    lake: Lake,
    checkpoint_root: str,
    interval: str | None = None,
) -> None:
    """Run jobs concurrently until all terminate. If one fails, stop the others and raise.

    Without an ``interval``, the publish job finishes before the others start so that they read its messages.
    """
    if {"silver", "star"} <= jobs.keys():
        raise ValueError(
            "the jobs silver and star both write the silver layer; run only one of them"
        )
    with ExitStack() as stack:
        queries = []
        for name in sorted(jobs, key=lambda name: name != "publish"):
            queries.append(
                jobs[name](
                    log, lake, StreamConfig(f"{checkpoint_root}/{name}", interval)
                )
            )
            stack.callback(queries[-1].stop)
            if name == "publish" and not interval:
                await_all(*queries)
        await_all(*queries)

"""Streaming jobs exposed as named queries with the signature (spark, data_dir).

Each query starts the production job with scratch output and checkpoint directories, processes the
entire log, and returns the output table.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, lit, unix_micros, xxhash64

from kerbside.audits.layers import profile_keys, count_table_rows
from kerbside.functions.clock import to_instant
from kerbside.plans.chain import Retry, run_batch_pipeline
from kerbside.plans.publish import STATUS_REJECTED, publish_requests
from kerbside.schema import BIGINT, LOG_POSITION, RIDE_COLUMNS, STRING, layout
from kerbside.session import run_concurrently
from kerbside.sources.lake import DataFolder, Lake
from kerbside.sources.log import FileLog
from kerbside.sources.messages import decode_text, decode_typed
from kerbside.sources.storage import create_scratch_dir
from kerbside.sources.tables import Table
from kerbside.streaming import studies
from kerbside.streaming.alerts import (
    alerts_table,
    backfill_alerts,
    notifications_table,
    start_alerts,
    start_notifications,
)
from kerbside.streaming.dedup import INACTIVITY_GAP_SECONDS, start_deduplicated_stream
from kerbside.streaming.fares import overpriced_table, start_fare_watch
from kerbside.streaming.ingest import (
    start_bronze_ingest,
    start_silver_ingest,
    start_star_ingest,
)
from kerbside.streaming.jobs import StreamJob, metric_table, build_stream_jobs
from kerbside.streaming.publish import responses_table, start_publishing
from kerbside.streaming.rules import RULES
from kerbside.streaming.runtime import StreamConfig, await_all
from kerbside.streaming.sinks import BatchTable
from kerbside.streaming.surge import (
    backtest_surge_factors,
    start_surge_triggers,
    triggers_table,
)


def _create_stream_config(
    spark: SparkSession, interval: str | None = None
) -> StreamConfig:
    return StreamConfig(create_scratch_dir(spark, "progress"), interval)


def _run_metric_job(spark: SparkSession, data_dir: str, metric: str) -> DataFrame:
    return metric_table(
        metric, _run_job(spark, data_dir, build_stream_jobs()[metric])
    ).read()


def _collect_deduplicated_rows(
    rides: DataFrame, forget_after: int | None = None
) -> DataFrame:
    spark = rides.sparkSession
    table = BatchTable(spark, create_scratch_dir(spark, "passed"), rides.schema)
    await_all(
        start_deduplicated_stream(
            rides, _create_stream_config(spark), table.write, forget_after
        )
    )
    return table.read().drop("batch")


def _split_log_in_half(messages: DataFrame) -> Sequence[DataFrame]:
    """Split the log at its approximate median in arrival order, estimated from a small hash-based sample."""
    position = array(unix_micros(to_instant(col("log_time"))), *LOG_POSITION)
    sample = sorted(
        row[0]
        for row in messages.orderBy(xxhash64(*LOG_POSITION)).select(position).take(101)
    )
    is_first_half = position <= lit(
        sample[(len(sample) - 1) // 2] if sample else []
    ).cast("array<long>")
    return messages.filter(is_first_half), messages.filter(~is_first_half)


def _run_job(spark: SparkSession, data_dir: str, job: StreamJob) -> Lake:
    lake = Lake.scratch(spark)
    await_all(
        job(DataFolder(spark, data_dir).log(), lake, _create_stream_config(spark))
    )
    return lake


def _run_job_with_restart(spark: SparkSession, data_dir: str, job: StreamJob) -> Lake:
    """Run a job on the first half of the log, append the rest while it is stopped, and resume from its checkpoint."""
    log = FileLog.scratch(spark)
    lake = Lake.scratch(spark)
    config = _create_stream_config(spark)
    for half in _split_log_in_half(DataFolder(spark, data_dir).messages()):
        log.mirror(half)
        await_all(job(log, lake, config))
    return lake


def stream_publish_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the request bodies, publish those that are valid JSON to a log, and return the responses."""
    requests_path = DataFolder(spark, data_dir).requests_path()
    lake = Lake.scratch(spark)
    await_all(
        start_publishing(
            FileLog.scratch(spark), lake, _create_stream_config(spark), requests_path
        )
    )
    return responses_table(lake).read(missing_ok=True).drop("day")


def stream_cancel_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentage of driver-cancelled or incomplete rides per one-minute arrival window."""
    return _run_metric_job(spark, data_dir, "cancel_rate")


def stream_value_per_km(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the booking value per kilometre of completed rides per five-minute arrival window."""
    return _run_metric_job(spark, data_dir, "value_per_km")


def stream_event_time_cancel_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cancellation rate per minute of booking time, counting late bookings separately."""
    return _run_metric_job(spark, data_dir, "cancel_rate_by_booking_time")


def stream_approx_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct active customers and drivers in one-hour windows that slide every 15 minutes."""
    return _run_metric_job(spark, data_dir, "active_users")


def stream_dedup_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate bookings, keeping the first message of each no matter how late its duplicates arrive."""
    messages = DataFolder(spark, data_dir).log().read_stream(spark)
    columns = [
        "booking_id",
        "booking_status",
        "customer_id",
        "booking_value",
        "ride_distance",
    ]
    return _collect_deduplicated_rows(decode_typed(messages, columns))


def stream_dedup_bounded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate retries with bounded state, expiring each booking after ten minutes of inactivity."""
    messages = DataFolder(spark, data_dir).log().read_stream(spark)
    return _collect_deduplicated_rows(
        decode_text(messages, ["booking_id"]).dropna(subset="booking_id"),
        INACTIVITY_GAP_SECONDS,
    )


def stream_alerts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitor the log for high cancellation rates and high value per kilometre, and return the alerts table."""
    return alerts_table(_run_job(spark, data_dir, start_alerts)).read().drop("rides")


def stream_alerts_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exercise checkpoint recovery: restart the alert job halfway through the log and return its alerts."""
    return (
        alerts_table(_run_job_with_restart(spark, data_dir, start_alerts))
        .read()
        .drop("threshold", "message")
    )


def stream_live_notifications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the log to a running notification job in two batches, and return the notifications sent."""
    log = FileLog(create_scratch_dir(spark, "log"))
    lake = Lake.scratch(spark)
    query = start_notifications(
        log, lake, _create_stream_config(spark, "100 milliseconds")
    )
    try:
        for half in _split_log_in_half(DataFolder(spark, data_dir).messages()):
            log.mirror(half)
            query.processAllAvailable()
    finally:
        query.stop()
    return notifications_table(lake).read(missing_ok=True)


def stream_surge_triggers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit a surge trigger when bookings at a pickup location spike above the previous hour's baseline."""
    return triggers_table(_run_job(spark, data_dir, start_surge_triggers)).read()


def stream_fare_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag incoming rides whose fare per kilometre exceeds four times the baseline from the fact table."""
    job = partial(start_fare_watch, history=DataFolder(spark, data_dir).facts())
    return (
        overpriced_table(_run_job(spark, data_dir, job))
        .read(missing_ok=True)
        .drop("day")
    )


def stream_bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the stream into bronze, writing each message exactly once across a restart halfway through."""
    bronze_schema = layout(
        **dict.fromkeys(LOG_POSITION, BIGINT), **dict.fromkeys(RIDE_COLUMNS, STRING)
    )
    return Table(
        spark,
        _run_job_with_restart(spark, data_dir, start_bronze_ingest).bronze.path,
        bronze_schema,
    ).read()


def stream_silver_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the stream into a copy of the existing silver layer, and return the appended bookings."""
    data = DataFolder(spark, data_dir)
    lake = Lake.scratch(spark)
    lake.silver.append(data.silver())
    existing_files = lake.silver.files()
    await_all(start_silver_ingest(data.log(), lake, _create_stream_config(spark)))
    return lake.silver.read_since(existing_files).filter("is_new").drop("is_new")


def stream_star_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the stream into silver and the star schema with one restart, and count each table's rows and keys."""
    lake = _run_job_with_restart(spark, data_dir, start_star_ingest)
    return profile_keys({"silver": lake.silver, **lake.star})


def requests_to_star_and_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run end to end: publish the requests, build alerts and the lake from the log, and count rows per output."""
    log = FileLog.scratch(spark)
    lake = Lake.scratch(spark)
    responses = publish_requests(DataFolder(spark, data_dir).requests(), log)
    alerts_query = start_alerts(log, lake, _create_stream_config(spark))
    run_concurrently(
        spark,
        lambda: await_all(alerts_query),
        lambda: run_batch_pipeline(log, lake, retry=Retry(wait_seconds=0)),
    )

    alerts = alerts_table(lake).read()
    outputs = {
        "refused": responses.filter(col("status_code") == STATUS_REJECTED),
        "log": log.read(spark),
        **{name: table.read() for name, table in lake.tables.items()},
        **{
            f"{rule.name}_alerts": alerts.filter(col("alert_type") == rule.name)
            for rule in RULES
        },
    }
    return count_table_rows(outputs).withColumnRenamed("table_name", "output_name")


def replay_alert_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill both alert rules from silver by booking time, and return the alerts table."""
    alerts = alerts_table(Lake.scratch(spark))
    backfill_alerts(DataFolder(spark, data_dir).silver(), alerts)
    return alerts.read().drop("threshold", "message")


def alert_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge consecutive alerting windows into episodes, so that each incident is reported once."""
    return studies.merge_alert_episodes(
        studies.replay_alert_windows(DataFolder(spark, data_dir).messages())
    )


def alert_drilldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three contributing pickup locations for each cancellation alert."""
    return studies.find_top_failure_pickups(DataFolder(spark, data_dir).messages())


def alert_threshold_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each alert would fire on the log at several thresholds."""
    return studies.backtest_thresholds(
        studies.replay_alert_windows(DataFolder(spark, data_dir).messages())
    )


def dedup_horizon_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the duplicates that deduplication would miss with state TTLs from one minute to one day."""
    return studies.backtest_dedup_horizons(DataFolder(spark, data_dir).messages())


def alert_correction_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the false alarms and missed alerts caused by the stream ignoring later booking corrections."""
    return studies.compute_correction_impact(DataFolder(spark, data_dir).messages())


def surge_factor_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the surges triggered at several factors, and compare their rides' failure rates and fares."""
    return backtest_surge_factors(DataFolder(spark, data_dir).messages())

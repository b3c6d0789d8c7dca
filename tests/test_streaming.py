"""Test the streaming jobs across micro-batches, restarts and redeliveries."""

import datetime
import re
from collections import defaultdict
from itertools import pairwise
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import raise_error

from kerbside import schema
from kerbside.plans.catalog import ride_details
from kerbside.plans.silver import clean_values
from kerbside.sources.lake import DataFolder, Lake
from kerbside.sources.log import FileLog
from kerbside.sources.messages import decode_text, decode_typed
from kerbside.sources.tables import Table, TableError
from kerbside.streaming import queries
from kerbside.streaming.alerts import (
    alerts_table,
    backfill_alerts,
    notifications_table,
    start_alerts,
    start_notifications,
)
from kerbside.streaming.dedup import start_deduplicated_stream
from kerbside.streaming.ingest import (
    append_new_bookings,
    load_new_bookings,
    start_bronze_ingest,
)
from kerbside.streaming.jobs import WINDOW_TABLES, run_jobs, build_stream_jobs
from kerbside.streaming.publish import responses_table, start_publishing
from kerbside.streaming.rules import AlertRule, is_alerting
from kerbside.streaming.runtime import StreamConfig, await_all
from kerbside.streaming.sinks import BatchTable, WindowTable
from kerbside.streaming.studies import merge_alert_episodes, replay_alert_windows
from kerbside.streaming.surge import triggers_table
from tests.support import (
    assert_rows,
    at,
    make_df,
    make_log_df,
    collect_dicts,
    run_reference_sql,
    stopping_after,
    to_sorted_tuples,
)


def ride(booking_id, **fields):
    return {"Booking_ID": booking_id, **fields}


def completed(booking_id, value, distance):
    return ride(
        booking_id,
        Booking_Status="Completed",
        Booking_Value=value,
        Ride_Distance=distance,
    )


@pytest.fixture
def log(tmp_path):
    return FileLog(str(tmp_path / "log"))


@pytest.fixture
def run(tmp_path):
    return StreamConfig(str(tmp_path / "progress"))


@pytest.fixture(scope="module")
def uneven_parts(spark, awkward_export):
    """Split the edge-case log into batches in arrival order, with boundaries inside windows and between tied timestamps."""
    messages = collect_dicts(
        DataFolder(spark, awkward_export).messages().orderBy(*schema.ARRIVAL_ORDER)
    )
    tie_index = next(
        i
        for i in range(200, len(messages))
        if messages[i - 1]["log_time"] == messages[i]["log_time"]
    )
    return [
        make_df(spark, schema.LOG, messages[start:end])
        for start, end in pairwise([0, 1, tie_index, 520, len(messages)])
    ]


@pytest.fixture(scope="module")
def lake_fed_in_parts(spark, awkward_export, uneven_parts, tmp_path_factory):
    """Build a lake by restarting the jobs from their checkpoints for each batch, then once more with no new data."""
    base_dir = tmp_path_factory.mktemp("streams")
    log = FileLog(str(base_dir / "log"))
    lake = Lake(spark, str(base_dir / "lake"))
    lake.silver.append(DataFolder(spark, awkward_export).silver())
    lake.fact_rides.append(DataFolder(spark, awkward_export).facts())
    metric_jobs = [
        "cancel_rate",
        "value_per_km",
        "cancel_rate_by_booking_time",
        "active_users",
    ]
    jobs = build_stream_jobs(
        "alerts", "surges", "fares", "bronze", "silver", *metric_jobs
    )
    for batch_df in [*uneven_parts, None]:
        if batch_df is not None:
            log.mirror(batch_df)
        run_jobs(jobs, log, lake, str(base_dir / "progress"))
    return lake


WINDOW_REFERENCE_QUERIES = {
    "alerts": "stream_alerts_restart",
    "surges": "stream_surge_triggers",
    "cancel_rate": "stream_cancel_rate",
    "value_per_km": "stream_value_per_km",
    "cancel_rate_by_booking_time": "stream_event_time_cancel_rate",
}


@pytest.mark.parametrize(
    ("table", "name"),
    [
        *WINDOW_REFERENCE_QUERIES.items(),
        ("overpriced_rides", "stream_fare_anomalies"),
        ("bronze", "stream_bronze_ingest"),
    ],
)
def test_output_tables_are_independent_of_batch_boundaries(
    spark, awkward_export, lake_fed_in_parts, table, name
):
    lake = lake_fed_in_parts
    expected = run_reference_sql(awkward_export, name)
    result_df = (
        WINDOW_TABLES[table](lake).read()
        if table in WINDOW_TABLES
        else spark.read.parquet(f"{lake.root}/{table}")
    )
    assert expected.num_rows
    assert_rows(result_df.select(*expected.column_names), expected)


def test_state_ttl_covering_whole_log_gives_exact_windows(
    awkward_export, uneven_parts, log, lake, tmp_path
):
    jobs = build_stream_jobs(
        "alerts", "surges", "cancel_rate_by_booking_time", forget_after=86_400
    )
    for batch_df in uneven_parts:
        log.mirror(batch_df)
        run_jobs(jobs, log, lake, str(tmp_path / "progress"))
    for job in jobs:
        expected = run_reference_sql(awkward_export, WINDOW_REFERENCE_QUERIES[job])
        assert_rows(
            WINDOW_TABLES[job](lake).read().select(*expected.column_names), expected
        )


def test_streamed_silver_is_independent_of_batch_boundaries(
    spark, awkward_export, lake_fed_in_parts
):
    existing_df = DataFolder(spark, awkward_export).silver()
    expected = to_sorted_tuples(existing_df) + to_sorted_tuples(
        run_reference_sql(awkward_export, "stream_silver_load")
    )
    assert_rows(lake_fed_in_parts.silver.read(), expected)


@pytest.mark.parametrize("name", ["stream_dedup_bookings", "stream_dedup_bounded"])
def test_deduplication_is_independent_of_batch_boundaries(
    spark, awkward_export, uneven_parts, tmp_path, run, name
):
    log = FileLog(str(tmp_path / "log"), {"maxFilesPerTrigger": "1"})
    for batch_df in uneven_parts:
        log.mirror(batch_df.coalesce(1))
    expected = run_reference_sql(awkward_export, name)
    messages_df = log.read_stream(spark)
    rides_df = decode_typed(messages_df, expected.column_names[3:])
    ttl_seconds = None
    if name == "stream_dedup_bounded":
        rides_df = rides_df.dropna(subset="booking_id")
        ttl_seconds = 600
    table = BatchTable(spark, str(tmp_path / "passed"), rides_df.schema)
    await_all(start_deduplicated_stream(rides_df, run, table.write, ttl_seconds))
    assert table.read().select("batch").distinct().count() >= 3
    assert_rows(table.read().drop("batch"), expected)


def assert_active_users(windows_df, messages_df):
    messages_by_window = defaultdict(list)
    for message in collect_dicts(decode_text(messages_df)):
        log_time = message["log_time"]
        latest_window_start = log_time.replace(
            minute=log_time.minute // 15 * 15, second=0, microsecond=0
        )
        for slides_back in range(4):
            messages_by_window[
                latest_window_start - datetime.timedelta(minutes=15 * slides_back)
            ].append(message)
    assert sorted(row["window_start"] for row in collect_dicts(windows_df)) == sorted(
        messages_by_window
    )
    for row in collect_dicts(windows_df):
        window_messages = messages_by_window[row["window_start"]]
        assert (row["window_end"] - row["window_start"], row["messages"]) == (
            datetime.timedelta(hours=1),
            len(window_messages),
        )
        for estimate_col, id_col in (
            ("active_customers", "customer_id"),
            ("active_drivers", "driver_id"),
        ):
            exact_count = len({message[id_col] for message in window_messages} - {None})
            assert row[estimate_col] == pytest.approx(exact_count, rel=0.03)


def test_active_user_estimates_are_within_tolerance(
    spark, export, awkward_export, lake_fed_in_parts
):
    assert_active_users(
        queries.stream_approx_active_users(spark, export),
        DataFolder(spark, export).messages(),
    )
    incremental_df = WINDOW_TABLES["active_users"](lake_fed_in_parts).read()
    assert_active_users(incremental_df, DataFolder(spark, awkward_export).messages())


def test_alerts_include_threshold_and_message(spark, any_export):
    alerts_df = queries.stream_alerts_job(spark, any_export)
    assert_rows(
        alerts_df.drop("message"), run_reference_sql(any_export, "alerting_windows")
    )
    message_patterns = {
        "cancel_rate": r"High Cancellation Rate: (\d+\.\d\d)% in last 1 minute",
        "value_per_km": r"High Value per KM Alert: (\d+\.\d\d)",
    }
    for alert in collect_dicts(alerts_df):
        formatted_metric = re.fullmatch(
            message_patterns[alert["alert_type"]], alert["message"]
        )[1]
        assert float(formatted_metric) == pytest.approx(alert["metric"], abs=0.005001)


def test_alerts_fire_only_strictly_above_threshold(spark):
    at_threshold = [(0, ride(f"a{n}", Incomplete_Rides=int(n < 3))) for n in range(100)]
    above_threshold = [
        (60, ride(f"b{n}", Cancelled_Rides_by_Driver=int(n < 3))) for n in range(99)
    ]
    customer_cancelled = [(120, ride("c", Cancelled_Rides_by_Customer=1))]
    fares = enumerate([(100, 2), (101, 2), (None, 2), (100, 0), (100, None)], start=1)
    priced_rides = [
        (300 * window, completed(f"d{window}", *fare)) for window, fare in fares
    ]
    alerts_df = replay_alert_windows(
        make_log_df(
            spark, at_threshold + above_threshold + customer_cancelled + priced_rides
        )
    ).filter(is_alerting())
    assert_rows(
        alerts_df.select("window_start", "message"),
        [
            (at(60), "High Cancellation Rate: 3.03% in last 1 minute"),
            (at(600), "High Value per KM Alert: 50.50"),
        ],
    )


def test_alert_episodes_span_midnight_but_not_empty_windows(spark):
    log_df = make_log_df(
        spark,
        [(second, ride(f"r{second}", Incomplete_Rides=1)) for second in (-60, 59, 120)],
    )
    expected = [
        ("cancel_rate", at(-60), at(60), 2, 2, 100.0),
        ("cancel_rate", at(120), at(180), 1, 1, 100.0),
    ]
    assert_rows(merge_alert_episodes(replay_alert_windows(log_df)), expected)


def test_supports_custom_alert_rules(spark, log, lake, run):
    slow_pickup_rule = AlertRule(
        "slow_pickup",
        "10 minutes",
        {"wait": "avg_vtat"},
        "wait / rides",
        12,
        "Mean wait %.1f",
    )
    waits = {0: 10, 599: 15, 600: 12}
    log.mirror(
        make_log_df(
            spark,
            [
                (second, ride(f"r{second}", Avg_VTAT=wait))
                for second, wait in waits.items()
            ],
        )
    )
    await_all(start_alerts(log, lake, run, [slow_pickup_rule]))
    assert_rows(
        alerts_table(lake).read(),
        [("slow_pickup", at(0), at(600), 2, 12.5, 12.0, "Mean wait 12.5")],
    )


def test_alert_fires_immediately_and_is_retracted_when_window_recovers(
    spark, log, lake, run
):
    log.mirror(make_log_df(spark, [(0, completed("dear", 600, 1))]))
    await_all(start_alerts(log, lake, run))
    assert_rows(
        alerts_table(lake).read().select("alert_type", "metric"),
        [("value_per_km", 600.0)],
    )

    log.mirror(
        make_log_df(
            spark,
            [(10, completed("dear", 9000, 1)), (20, completed("cheap", 0, 11))],
            first_offset=1,
        )
    )
    await_all(start_alerts(log, lake, run))
    assert_rows(alerts_table(lake).read(), [])


@pytest.mark.parametrize("forget_after", [None, 600])
def test_redelivered_batch_is_counted_once(
    spark, log, lake, run, monkeypatch, forget_after
):
    original_update = WindowTable.update

    def update_then_crash(*args, **kwargs):
        original_update(*args, **kwargs)
        raise OSError("lost before the progress was saved")

    for batch_index, booking_ids in enumerate(["ab", "bc"]):
        log.mirror(
            make_log_df(
                spark,
                [
                    (batch_index, ride(booking_id, Incomplete_Rides=1))
                    for booking_id in booking_ids
                ],
                2 * batch_index,
            )
        )
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="lost before"
        ):
            patch.setattr(WindowTable, "update", update_then_crash)
            await_all(start_alerts(log, lake, run, forget_after=forget_after))
        await_all(start_alerts(log, lake, run, forget_after=forget_after))
        assert_rows(
            alerts_table(lake).read().select("window_start", "rides"),
            [(at(0), 2 + batch_index)],
        )


@pytest.mark.parametrize("step", ["append", 0, 1, 2, 3])
def test_failure_at_any_write_step_preserves_existing_windows(spark, tmp_path, step):
    def make_windows_df(*rows):
        return make_df(
            spark,
            "window_start timestamp_ntz, rides bigint",
            [(at(start), rides) for start, rides in rows],
        )

    table = WindowTable(
        spark, str(tmp_path / "windows"), make_windows_df().schema, max_versions=2
    )
    table.update(make_windows_df((0, 1), (60, 1)))
    with (
        pytest.raises(Exception, match="disk full")
        if step == "append"
        else stopping_after(step)
    ):
        table.update(
            make_windows_df((60, 2), (120, 1)),
            raise_error("disk full").isNull() if step == "append" else None,
        )
    table.update(make_windows_df((60, 2), (120, 1)))
    assert_rows(table.read(), make_windows_df((0, 1), (60, 2), (120, 1)))
    assert spark.read.parquet(str(tmp_path / "windows")).count() == 3


def test_exact_state_uses_rocksdb_and_session_conf_is_restored(spark, log, lake, run):
    log.mirror(make_log_df(spark, [(0, ride("a"))]))
    await_all(query := start_alerts(log, lake, run))
    assert all(
        "rocksdbSstFileSize" in state.customMetrics
        for state in query.lastProgress.stateOperators
    )
    assert (
        spark.conf.get("spark.sql.streaming.statefulOperator.checkCorrectness.enabled")
        == "true"
    )


def test_expired_ids_are_evicted_without_dropping_late_bookings(
    spark, log, tmp_path, run
):
    table = BatchTable(
        spark, str(tmp_path / "passed"), schema.layout(log_time=schema.UTC_TIME)
    )
    batches = [
        {0: "a", 600: "a"},
        {1200: "a", 1800.001: "a"},
        {50_000: "b"},
        {42_800: "lagging", 49_000: "b"},
    ]
    for batch_index, arrivals in enumerate(batches):
        log.mirror(
            make_log_df(
                spark,
                [(second, ride(booking_id)) for second, booking_id in arrivals.items()],
                first_offset=10 * batch_index,
            )
        )
        await_all(
            start_deduplicated_stream(
                decode_text(log.read_stream(spark), ["booking_id"]),
                run,
                table.write,
                600,
            )
        )
    assert_rows(
        table.read().drop("batch"),
        [(at(second),) for second in (0, 1800.001, 50_000, 42_800)],
    )
    assert_rows(
        spark.read.parquet(f"{run.checkpoint}/recent_bookings/1").select("booking_id"),
        [("b",)],
    )


@pytest.mark.parametrize("forget_after", [None, 600])
def test_messages_with_null_id_count_as_one_booking(
    spark, log, lake, run, forget_after
):
    log.mirror(
        make_log_df(
            spark,
            [(0, ride(None, Incomplete_Rides=1)), (1, ride(None)), (2, ride("a"))],
        )
    )
    await_all(start_alerts(log, lake, run, forget_after=forget_after))
    assert_rows(alerts_table(lake).read().select("rides", "metric"), [(2, 50.0)])


def test_log_with_identical_timestamps_is_split_in_half(spark):
    halves = queries._split_log_in_half(
        make_log_df(spark, [(0, ride(booking_id)) for booking_id in "abcde"])
    )
    assert [sorted(row.log_offset for row in half.collect()) for half in halves] == [
        [0, 1, 2],
        [3, 4],
    ]


def test_bounded_state_alerts_recount_booking_only_after_ttl_expires(
    spark, log, lake, tmp_path
):
    for batch_index, seconds in enumerate([[0, 30], [70, 400], [410]]):
        log.mirror(
            make_log_df(
                spark,
                [(second, ride("a", Incomplete_Rides=1)) for second in seconds],
                2 * batch_index,
            )
        )
        run_jobs(
            build_stream_jobs("alerts", forget_after=60),
            log,
            lake,
            str(tmp_path / "progress"),
        )
    assert_rows(
        alerts_table(lake).read().select("window_start", "rides"),
        [(at(0), 1), (at(360), 1)],
    )


@pytest.mark.parametrize("job", ["alerts", "surges"])
def test_bounded_state_counts_late_rides_without_state_operators(
    spark, log, lake, run, job
):
    start_job = build_stream_jobs(job, forget_after=600)[job]
    for batch_index, second in enumerate([0, 90_000, 30]):
        rides = [
            (second, ride(f"r{second}-{n}", Pickup_Location="Quay", Incomplete_Rides=1))
            for n in range(3)
        ]
        log.mirror(make_log_df(spark, rides, 3 * batch_index))
        await_all(query := start_job(log, lake, run))
    assert_rows(
        WINDOW_TABLES[job](lake).read().select("window_start", "rides"),
        [(at(0), 6), (at(90_000), 3)],
    )
    assert not query.lastProgress.stateOperators


def test_request_with_recorded_response_is_not_republished(
    spark, log, lake, run, tmp_path, monkeypatch
):
    original_append = Table.append

    def append_then_crash(*args):
        original_append(*args)
        raise OSError("lost before the progress was saved")

    for requests in (
        [("a", at(0), "1"), ("b", at(1), "not JSON")],
        [("c", at(2), '{"Booking_ID":"B1"}')],
    ):
        make_df(spark, schema.REQUESTS, requests).write.mode("append").parquet(
            lake.requests_path
        )
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="lost before"
        ):
            patch.setattr(Table, "append", append_then_crash)
            await_all(start_publishing(log, lake, run))
        await_all(start_publishing(log, lake, run))
    make_df(spark, schema.REQUESTS, [("d", at(90_000), None)]).write.mode(
        "append"
    ).parquet(lake.requests_path)
    await_all(
        start_publishing(log, lake, StreamConfig(str(tmp_path / "progress begun anew")))
    )

    expected_responses = [
        ("a", 200, None),
        ("b", 500, None),
        ("c", 200, "B1"),
        ("d", 200, None),
    ]
    assert_rows(responses_table(lake).read().drop("day"), expected_responses)
    expected_messages = [
        (at(0), b"1"),
        (at(2), b'{"Booking_ID":"B1"}'),
        (at(90_000), b"{}"),
    ]
    assert_rows(log.read(spark).select("log_time", "value"), expected_messages)


def test_surge_requires_three_rides_and_triple_the_previous_hour_rate(
    spark, log, lake, tmp_path
):
    bursts = {
        ("Quay", 0): 12,
        ("Quay", 3600): 3,
        ("Mall", 0): 12,
        ("Mall", 3900): 3,
        ("Park", 0): 2,
        (None, 0): 5,
    }
    rides = [
        (second, ride(f"{location}{second}-{n}", Pickup_Location=location))
        for (location, second), count in bursts.items()
        for n in range(count)
    ]
    log.mirror(make_log_df(spark, rides))
    run_jobs(build_stream_jobs("surges"), log, lake, str(tmp_path / "progress"))
    assert_rows(
        triggers_table(lake).read(),
        [("Quay", at(0), 12, 0), ("Mall", at(0), 12, 0), ("Mall", at(3900), 3, 0)],
    )


def test_notifications_skip_history_but_catch_up_after_downtime(spark, log, lake, run):
    sent = []
    log.mirror(make_log_df(spark, [(0, completed("history", 9000, 1))]))
    await_all(start_notifications(log, lake, run, sent.append))
    assert sent == []

    started_at = datetime.datetime.now(datetime.timezone.utc).replace(tzinfo=None)
    new_messages = [
        (1, completed("new", 120, 2)),
        (2, completed("new", 5000, 2)),
        (3, ride("failed", Incomplete_Rides=1)),
    ]
    log.mirror(make_log_df(spark, new_messages, first_offset=1))
    await_all(start_notifications(log, lake, run, sent.append))
    expected = [
        "High Cancellation Rate: 50.00% in last 1 minute",
        "High Value per KM Alert: 60.00",
    ]
    assert sorted(alert.message for alert in sent) == expected
    assert all(alert.window_end > started_at for alert in sent)
    assert_rows(notifications_table(lake).read(), sent)


def test_notifications_are_not_resent_for_recorded_batch_or_duplicate_booking(
    spark, log, lake, run, monkeypatch
):
    def append_then_crash(*args, original_append=Table.append):
        original_append(*args)
        raise OSError("lost before the progress was saved")

    sent = []
    log.prepare(spark)
    await_all(start_notifications(log, lake, run, sent.append))
    log.mirror(make_log_df(spark, [(0, completed("dear", 120, 2))]))
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="lost before"
    ):
        patch.setattr(Table, "append", append_then_crash)
        await_all(start_notifications(log, lake, run, sent.append))
    log.mirror(
        make_log_df(spark, [(90_000, completed("dear", 120, 2))], first_offset=1)
    )
    await_all(start_notifications(log, lake, run, sent.append))
    assert len(sent) == notifications_table(lake).read().count() == 1


def test_following_file_log_skips_history_at_scan_time(spark, log, run):
    log.mirror(make_log_df(spark, [(second, ride("old")) for second in range(50)]))
    stream_df = log.follow(spark, run.checkpoint)
    log.mirror(make_log_df(spark, [(50, ride("new"))], first_offset=50))
    await_all(query := run.deliver(stream_df, lambda batch_df, _: batch_df.collect()))
    assert sum(progress.numInputRows for progress in query.recentProgress) == 1


def test_log_replay_sends_notifications_only_for_alerts(spark, awkward_export):
    sent = collect_dicts(queries.stream_live_notifications(spark, awkward_export))
    assert sent and all(alert["metric"] > alert["threshold"] for alert in sent)
    assert len({(alert["alert_type"], alert["batch"]) for alert in sent}) == len(sent)


def test_alert_backfill_is_idempotent(spark, awkward_export, lake):
    silver_df = DataFolder(spark, awkward_export).silver()
    for history_df in (silver_df.filter("booking_id < 'B3'"), silver_df, silver_df):
        backfill_alerts(history_df, alerts_table(lake))
    alerts_df = alerts_table(lake).read().drop("threshold", "message")
    assert_rows(alerts_df, run_reference_sql(awkward_export, "replay_alert_backfill"))


@pytest.mark.parametrize("broadcast_bytes", [0, 1 << 20])
def test_silver_append_is_idempotent_for_any_batch_size(spark, lake, broadcast_bytes):
    for booking_ids in (["a"], ["b", " b", "a"], ["b", " b", "a"], []):
        messages_df = make_log_df(
            spark,
            [
                (0, ride(booking_id, Driver_ID=str(n)))
                for n, booking_id in enumerate(booking_ids)
            ],
        )
        append_new_bookings(
            clean_values(decode_text(messages_df)), lake.silver, broadcast_bytes
        )
    assert_rows(
        lake.silver.read().select("booking_id", "driver_id"), [("a", "0"), ("b", "0")]
    )


@pytest.mark.parametrize("failing", ["dim_location", "silver"])
def test_partially_failed_star_schema_load_completes_on_retry(
    spark, lake, monkeypatch, failing
):
    def make_batch_df(**payment_methods):
        rides = [
            (0, ride(booking_id, Payment_Method=method, Pickup_Location=booking_id))
            for booking_id, method in payment_methods.items()
        ]
        return clean_values(decode_text(make_log_df(spark, rides)))

    def append_or_fail(table, df, original_append=Table.append):
        if table.path == lake.tables[failing].path:
            raise OSError("disk full")
        original_append(table, df)

    load_new_bookings(make_batch_df(a="Cash"), lake)
    with monkeypatch.context() as patch, pytest.raises(OSError, match="disk full"):
        patch.setattr(Table, "append", append_or_fail)
        load_new_bookings(make_batch_df(a="Voucher", b="Card"), lake)
    for _ in range(2):
        load_new_bookings(make_batch_df(a="Voucher", b="Card"), lake)

    for rides_df in (
        lake.silver.read(),
        ride_details(DataFolder(spark, lake.root).star()),
    ):
        result_df = rides_df.select("booking_id", "pickup_location", "payment_method")
        assert_rows(result_df, [("a", "a", "Cash"), ("b", "b", "Card")])
    assert lake.dim_payment.read().count() == 2


def test_rejects_concurrent_silver_writers(log, lake, tmp_path):
    with pytest.raises(ValueError, match="only one of them"):
        run_jobs(build_stream_jobs("silver", "star"), log, lake, str(tmp_path))


def test_rejects_mixed_streaming_and_batch_writes_to_bronze(
    spark, log, lake, run, tmp_path
):
    log.mirror(make_log_df(spark, [(0, ride("a"))]))
    await_all(start_bronze_ingest(log, lake, run))
    with pytest.raises(TableError, match="fed by a stream"):
        lake.bronze.append(lake.bronze.read())

    batch_lake = Lake(spark, str(tmp_path / "replayed"))
    batch_lake.bronze.append(lake.bronze.read())
    with pytest.raises(TableError, match="rows from batch jobs"):
        start_bronze_ingest(log, batch_lake, run)


def test_all_queries_stop_when_one_fails(spark, log, tmp_path):
    log.mirror(make_log_df(spark, [(0, ride("a"))]))
    streams = {
        "sound": log.read_stream(spark),
        "broken": log.read_stream(spark).select(raise_error("broken metric")),
    }
    active_queries = [
        StreamConfig(str(Path(tmp_path, name)), "1 second").deliver(
            stream_df, lambda batch_df, _: batch_df.collect()
        )
        for name, stream_df in streams.items()
    ]
    with pytest.raises(StreamingQueryException, match="broken metric"):
        await_all(*active_queries)
    assert not spark.streams.active

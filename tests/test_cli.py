"""End-to-end CLI tests covering a typical daily workflow. All hosts and credentials are fake."""

import json
from pathlib import Path

import pytest

from kerbside import cli, schema
from kerbside.sources.lake import BY_DATE_KEY, BY_YEAR_MONTH_AND_DAY, Lake
from kerbside.sources.log import KafkaLog
from kerbside.streaming.alerts import alerts_table
from tests.support import assert_rows, at, make_df

SENT_NOTIFICATIONS = []


def send(alert):
    SENT_NOTIFICATIONS.append(alert.message)


def booking(booking_id, value):
    fields = {
        "Booking_ID": booking_id,
        "Date": "02-01-2025",
        "Time": "08:00:00",
        "Booking_Status": "Completed",
    }
    fields |= {
        "Customer_ID": "C1",
        "Driver_ID": "D1",
        "Vehicle_Type": "Van",
        "Pickup_Location": "Quay",
    }
    return json.dumps(fields | {"Booking_Value": value, "Ride_Distance": 2})


@pytest.fixture
def kerbside(spark, tmp_path):
    """Return a function that runs a CLI command, replacing @ with the test's temporary directory."""
    return lambda command, *extra_args: cli.main(
        [*command.replace("@", str(tmp_path)).split(), *extra_args], spark
    )


@pytest.fixture
def post(spark, tmp_path, kerbside):
    def publish(minute, *bodies):
        requests = [
            (f"r{minute}-{index}", at(60 * minute), body)
            for index, body in enumerate(bodies)
        ]
        make_df(spark, schema.REQUESTS, requests).write.parquet(
            f"{tmp_path}/requests{minute}"
        )
        kerbside(
            f"publish --requests @/requests{minute} --log @/log --out @/answers{minute}"
        )
        return sorted(
            row.status_code
            for row in spark.read.parquet(f"{tmp_path}/answers{minute}").collect()
        )

    return publish


def test_batch_jobs_propagate_correction_from_request_to_report(
    spark, tmp_path, kerbside, post, capsys
):
    lake = Lake(spark, f"{tmp_path}/lake", BY_YEAR_MONTH_AND_DAY, BY_DATE_KEY)
    lake_args = "--lake @/lake --silver-by-year --facts-by-day"
    gold_args = f"{lake_args} --first-day 2025-01-01 --last-day 2025-12-31"

    assert post(0, booking("a", 30), "{not json", "[]") == [200, 200, 500]
    kerbside(f"chain --log @/log {gold_args} --retries 0")
    post(1, booking("a", 300), booking("b", 10))
    for job in (
        "bronze --log @/log",
        "compact",
        "silver",
        "correct --log @/log",
        "backfill",
        "quarantine --log @/log",
    ):
        kerbside(f"{job} {lake_args}")
    kerbside(f"summarize {gold_args}")
    kerbside(f"gold {gold_args}")
    assert_rows(
        lake.fact_rides.read().select("booking_id", "booking_value"),
        [("a", 30.0), ("b", 10.0)],
    )
    for job in (
        f"revise {gold_args}",
        f"repair {lake_args}",
        f"pack {lake_args}",
        f"history {gold_args}",
    ):
        kerbside(job)

    def read_output(table, *columns):
        return spark.read.parquet(f"{tmp_path}/{table}").select(*columns)

    assert lake.bronze.read().count() == 4
    assert_rows(read_output("lake/quarantine", "reason"), [("not_object",)])
    kerbside(f"windows alerts {lake_args} --out @/alerts")
    assert_rows(read_output("alerts", "metric"), [(77.5,)])
    assert_rows(
        read_output("lake/gold/daily_summary", "date_key", "rides", "new_rides"),
        [(20250102, 2, 1)],
    )
    assert_rows(
        read_output("lake/gold/dim_driver_history", "driver_id", "rides"), [("D1", 2)]
    )

    kerbside("query driver_scorecard --data @/lake --out @/scores")
    assert_rows(
        read_output("scores", "driver_id", "vehicle_type", "revenue"),
        [("D1", "Van", 310.0)],
    )
    kerbside("query driver_shifts --data @/lake --year 2025 --out @/shifts")
    assert_rows(read_output("shifts", "driver_id", "rides"), [("D1", 2)])
    kerbside(f"summarize {gold_args}")
    assert_rows(
        read_output("lake/gold/daily_summary", "rides", "new_rides", "revenue"),
        [(2, 0, 310.0)],
    )
    kerbside(f"recover {lake_args}")
    for keep_days, is_listed in ((1, False), (0, True)):
        kerbside(f"expired {lake_args} --keep-days {keep_days}")
        assert ("bronze.retired/" in capsys.readouterr().out) == is_listed
    kerbside(
        "sql --data @/lake",
        "SELECT day_name, pickup_location, sum(booking_value) FROM ride_details GROUP BY ALL",
    )
    assert "Thursday|Quay|310.0" in capsys.readouterr().out.replace(" ", "")

    for _ in range(2):
        kerbside(f"register {lake_args} --database rides")
    joined_df = spark.table("rides.fact_rides").join(
        spark.table("rides.dim_date"), "date_key"
    )
    assert_rows(joined_df.groupBy("year").sum("booking_value"), [(2025, 310.0)])

    kerbside(f"republish {lake_args} --log @/second_log")
    kerbside(f"relayout {lake_args} --target @/second_silver")
    assert (
        read_output("second_log", "value").count()
        == read_output("second_silver", "booking_id").count()
        == 2
    )


def test_streams_process_backlog_and_invoke_notify_callback(
    spark, tmp_path, kerbside, post
):
    command = "stream star alerts notifications --log @/log --lake @/lake --checkpoints @/progress --forget-after 600"
    SENT_NOTIFICATIONS.clear()
    for minute, body in enumerate([booking("history", 400), booking("news", 200)]):
        post(minute, body)
        kerbside(command, "--notify", f"{__name__}:send")
    assert SENT_NOTIFICATIONS == ["High Value per KM Alert: 100.00"]
    assert_rows(
        alerts_table(Lake(spark, f"{tmp_path}/lake")).read().select("rides", "metric"),
        [(2, 150.0)],
    )
    assert Lake(spark, f"{tmp_path}/lake").fact_rides.read().count() == 2


def test_single_stream_command_publishes_requests_and_writes_alerts(
    spark, tmp_path, kerbside
):
    make_df(spark, schema.REQUESTS, [("r", at(0), booking("dear", 400))]).write.parquet(
        f"{tmp_path}/lake/requests"
    )
    kerbside("stream alerts publish --log @/log --lake @/lake --checkpoints @/progress")
    assert_rows(
        alerts_table(Lake(spark, f"{tmp_path}/lake")).read().select("metric"),
        [(200.0,)],
    )


def test_loads_credentials_from_file_and_applies_option_overrides(
    tmp_path, kerbside, monkeypatch
):
    opened_logs = []
    monkeypatch.setattr(cli, "replay_log", lambda log, _: opened_logs.append(log))
    Path(tmp_path, "secret.json").write_text(
        json.dumps({"username": "rides", "password": "made-up"})
    )
    kerbside(
        "bronze --lake @/lake --log kafka://broker:9096/rides --log-secret @/secret.json",
        "--log-option=kafka.sasl.mechanism=SCRAM-SHA-256",
    )
    (log,) = opened_logs
    assert (
        isinstance(log, KafkaLog)
        and log.options["kafka.sasl.mechanism"] == "SCRAM-SHA-256"
    )
    assert 'password="made-up"' in log.options["kafka.sasl.jaas.config"]


@pytest.mark.parametrize(
    "line",
    ["", "query no_such_query --data @", "bronze --lake @ --log @ --log-option bad"],
)
def test_exits_on_invalid_arguments(kerbside, line):
    with pytest.raises(SystemExit):
        kerbside(line)

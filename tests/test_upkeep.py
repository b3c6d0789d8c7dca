"""Tests for field backfills, customer erasure and quarantine redrive. All IDs and payloads are synthetic."""

import json
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from kerbside import schema
from kerbside.audits.log import get_quarantine_table, get_rejected_messages
from kerbside.plans import queries
from kerbside.plans.bronze import compact_bronze, replay_log
from kerbside.plans.chain import Retry, run_batch_pipeline
from kerbside.plans.erasure import erase_customers
from kerbside.plans.redrive import redrive_quarantine, redriven_table
from kerbside.plans.silver import apply_corrections, backfill_fields, update_silver
from kerbside.sources.lake import Lake
from kerbside.sources.log import FileLog
from tests.support import (
    assert_rows,
    get_input_files,
    make_df,
    make_log_df,
    collect_dicts,
    run_reference_sql,
    stopping_after,
)


@pytest.fixture
def log(tmp_path):
    return FileLog(str(tmp_path / "log"))


def ride(booking_id, day=1, **fields):
    return {"Booking_ID": booking_id, "Date": f"0{day}-01-2024", **fields}


def test_backfill_is_idempotent_and_later_jobs_preserve_new_fields(spark, log, lake):
    messages = [
        ride("a", App=" 2.0 ", Stops=["x", "y"]),
        ride(" a", App="10.1"),
        ride("b", 2, app="wrong case"),
    ]
    log.mirror(make_log_df(spark, enumerate(messages)))
    replay_log(log, lake)
    update_silver(lake)
    backfill_fields(log, lake, ["App", "Stops"])
    backfilled_files = get_input_files(lake.silver)
    backfill_fields(log, lake, ["Stops", "App"])
    assert get_input_files(lake.silver) == backfilled_files
    assert lake.bronze.read().dropna(subset="app").count() == 4

    reopened_lake = Lake(spark, lake.root)
    log.mirror(make_log_df(spark, [(9, ride("c", App="3 "))], first_offset=9))
    replay_log(log, reopened_lake)
    compact_bronze(reopened_lake.bronze)
    update_silver(reopened_lake)
    expected = [("a", "10.1", '["x","y"]'), ("b", None, None), ("c", "3", None)]
    assert_rows(
        reopened_lake.silver.read().select("booking_id", "app", "stops"), expected
    )


@pytest.mark.parametrize("fields", [["booking_ID"], ["Year"], ["a.b"], ["App", "app"]])
def test_add_fields_rejects_invalid_or_conflicting_names(lake, fields):
    with pytest.raises(ValueError, match="plain names"):
        lake.add_fields(fields)


def read_customer_ids_on_disk(lake):
    """Return the customer IDs in all of the lake's Parquet files, excluding the erased_customers table."""
    files = (
        file
        for file in Path(lake.root).rglob("*.parquet")
        if file.parent.name != "erased_customers"
    )
    return {
        row.get("customer_id")
        for file in files
        for row in pq.ParquetFile(file).read().to_pylist()
    }


def test_erased_customers_are_purged_from_disk_and_not_restored_by_replay(
    spark, log, lake
):
    customer_by_booking = {"a": " C7 ", "b": "c7", "c": "C8"}
    log.mirror(
        make_log_df(
            spark,
            [
                (0, ride(booking, Customer_ID=customer))
                for booking, customer in customer_by_booking.items()
            ],
        )
    )
    run_batch_pipeline(log, lake, retry=Retry(times=0))
    compact_bronze(lake.bronze)
    log.mirror(make_log_df(spark, [(1, ride("d", Customer_ID="C7"))], first_offset=3))
    apply_corrections(log.read(spark), lake)

    erase_customers(
        make_df(spark, "customer_id string", [("C7 ",), ("C7",), (None,)]), lake
    )
    assert read_customer_ids_on_disk(lake) == {None, "c7", "C8"}
    files_by_table = {
        name: get_input_files(table) for name, table in lake.tables.items()
    }
    erase_customers(make_df(spark, "customer_id string", [("C7",)]), lake)
    assert {
        name: get_input_files(table) for name, table in lake.tables.items()
    } == files_by_table

    run_batch_pipeline(log, lake, retry=Retry(times=0))
    assert_rows(apply_corrections(log.read(spark), lake), [])
    assert read_customer_ids_on_disk(lake) == {None, "c7", "C8"}
    expected = [("a", None), ("b", "c7"), ("c", "C8"), ("d", None)]
    assert_rows(lake.fact_rides.read().select("booking_id", "customer_id"), expected)


@pytest.mark.parametrize("moves_done", [0, 1])
def test_interrupted_erasure_is_completed_by_next_run(spark, lake, moves_done):
    day_by_booking = {"a": 7, "b": 7, "c": 8}
    rides = [
        {"booking_id": booking, "customer_id": f"C{day}", "month": 1, "day": day}
        for booking, day in day_by_booking.items()
    ]
    lake.silver.append(make_df(spark, schema.SILVER, rides))
    with stopping_after(moves_done):
        erase_customers(make_df(spark, "customer_id string", [("C7",)]), lake)
    erase_customers(make_df(spark, "customer_id string", []), lake)
    assert_rows(
        lake.silver.read().select("booking_id", "customer_id"),
        [("a", None), ("b", None), ("c", "C8")],
    )
    assert read_customer_ids_on_disk(lake) == {None, "C8"}


def test_redrive_publishes_array_wrapped_and_miscased_rides_once_with_original_values(
    spark, log, lake
):
    miscased = '{"booking_id": "x", "BOOKING_id": "b\\"1", "date": "1.0", "TIME": 1.0,'
    miscased += '"driver_id": {"a": [2.50, true]}}'
    wrapped = [
        json.dumps({"Booking_ID": "text"}),
        {"Date": "no id"},
        None,
        {"Booking_ID": 12, "Extra": 1},
    ]
    unrecoverable = [None, "[{bad", "7", "[]", {"booking_id": "x", "Booking_id": None}]
    get_quarantine_table(lake).append(
        get_rejected_messages(
            make_log_df(spark, enumerate([miscased, wrapped, *unrecoverable]))
        )
    )
    for _ in range(2):
        redrive_quarantine(lake, log)

    recovered_df = redriven_table(lake).read()
    assert_rows(
        recovered_df.select("log_offset", "record_index", "booking_id"),
        [(0, 0, 'b"1'), (1, 3, "12")],
    )
    first, second = (
        row["value"].decode()
        for row in collect_dicts(log.read(spark).orderBy(*schema.ARRIVAL_ORDER))
    )
    assert first.startswith('{"Date":"1.0","Time":1.0,') and first.endswith(
        '"Driver_ID":{"a":[2.50,true]}}'
    )
    assert json.loads(second) == dict.fromkeys(schema.MESSAGE_FIELDS) | {
        "Booking_ID": 12
    }
    assert get_quarantine_table(lake).read().count() == 7


def test_full_quarantine_redrive_matches_python_json_parser(spark, any_export):
    expected = []
    for row in run_reference_sql(any_export, "log_quarantine").to_pylist():
        payload = (
            json.loads(row["payload"])
            if row["reason"] in ("not_object", "no_booking_id")
            else None
        )
        recovered = []
        for index, record in enumerate(
            payload if isinstance(payload, list) else [payload]
        ):
            fields = (
                {name.lower(): value for name, value in record.items()}
                if isinstance(record, dict)
                else {}
            )
            if fields.get("booking_id") is not None:
                recovered.append(
                    (
                        index,
                        repr(
                            {
                                field: fields.get(field.lower())
                                for field in schema.MESSAGE_FIELDS
                            }
                        ),
                    )
                )
        expected += [
            (row["log_partition"], row["log_offset"], *outcome)
            for outcome in recovered or [(None, None)]
        ]
    redriven_rows = (
        queries.quarantine_redrive(spark, any_export)
        .drop("reason", "booking_id")
        .collect()
    )
    assert any(message for *_, message in redriven_rows)
    assert_rows(
        [
            (*key, message and repr(json.loads(message)))
            for *key, message in redriven_rows
        ],
        expected,
    )

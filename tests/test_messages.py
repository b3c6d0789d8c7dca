"""Test decoding and publishing of ride messages. The malformed payloads are synthetic."""

import datetime
import json

import pytest

from kerbside import schema
from kerbside.plans import queries
from kerbside.plans.publish import publish_requests, republish_rides
from kerbside.plans.silver import clean_bookings, filter_valid_rides
from kerbside.sources.lake import DataFolder
from kerbside.sources.log import FileLog
from kerbside.sources.messages import decode_text, decode_typed
from tests.support import assert_rows, at, make_df, make_log_df, collect_dicts


def decoded(spark, decode, column, payloads):
    decoded_df = decode(make_log_df(spark, enumerate(payloads))).orderBy("log_offset")
    return [row[column] for row in collect_dicts(decoded_df)]


def test_decode_text_preserves_raw_values(spark):
    cases = {
        '" a\\u00e9 "': " aé ",
        "12": "12",
        "12.0": "12.0",
        "-0.5": "-0.5",
        "true": "true",
        "null": None,
    }
    cases["250.50"] = "250.50"
    cases['{"zone": [1, "a b"]}'] = '{"zone":[1,"a b"]}'
    payloads = [f'{{"Booking_Value": {raw_value}}}' for raw_value in cases]
    assert decoded(spark, decode_text, "booking_value", payloads) == list(
        cases.values()
    )


@pytest.mark.parametrize("decode", [decode_text, decode_typed])
def test_string_columns_preserve_number_formatting(spark, decode):
    cases = [
        "250.50",
        "12345678.5",
        "0.0001",
        "1e400",
        "-0",
        "0.12345678901234567890",
        '{"a":[1.10,"2.20"],"b":3}',
    ]
    payloads = [
        f'{{"Date": "x: 1.50,", "Booking_ID": {raw_value} }}' for raw_value in cases
    ]
    assert decoded(spark, decode, "booking_id", payloads) == cases
    assert decoded(spark, decode, "date", payloads) == ["x: 1.50,"] * len(cases)


@pytest.mark.parametrize("field", ["Booking_Value", "Incomplete_Rides"])
def test_duplicate_json_key_uses_last_value_even_on_type_mismatch(spark, field):
    cases = {
        ("-5", '"7"'): None,
        ('"7"', "-5"): -5,
        ("1", "null"): None,
        ("1", "[2]"): None,
        ("1", "2"): 2,
    }
    cases["1", "1.0"] = 1.0 if field == "Booking_Value" else None
    payloads = [f'{{"{field}": {first}, "{field}": {last}}}' for first, last in cases]
    assert decoded(spark, decode_typed, field.lower(), payloads) == list(cases.values())


def test_very_large_and_small_measures_reach_silver_unless_quoted_with_an_exponent(
    spark,
):
    cases = {
        "12345678.5": 12345678.5,
        "0.0001": 0.0001,
        "10000000.0": 1e7,
        "1.25E-300": 1.25e-300,
    }
    cases |= {'"1.0E7"': None, "-12345678.5": None, "1e999": None, '"\\\\E("': None}
    payloads = [
        f'{{"Booking_ID": {json.dumps(raw_value)}, "Booking_Value": {raw_value}}}'
        for raw_value in cases
    ]
    assert decoded(spark, decode_text, "booking_value", payloads[:3]) == list(cases)[:3]
    silver_df = clean_bookings(decode_text(make_log_df(spark, enumerate(payloads))))
    assert {
        row["booking_id"]: row["booking_value"] for row in collect_dicts(silver_df)
    } == cases


@pytest.mark.parametrize("decode", [decode_text, decode_typed])
def test_malformed_messages_decode_to_all_null_rows(spark, decode):
    payloads = [
        None,
        "",
        "null",
        '{"Booking_ID": "B1", "Date"',
        [{"Booking_ID": "B1"}],
        {"booking_id": "B1"},
    ]
    payloads += [
        '{"Booking_ID": "B1"} junk',
        b'{"Booking_ID": "B\xff"}',
        {"Previous": {"Booking_ID": "B1"}},
    ]
    decoded_df = decode(make_log_df(spark, enumerate(payloads))).select(
        *schema.RIDE_COLUMNS
    )
    assert_rows(decoded_df, [(None,) * 22] * len(payloads))


@pytest.mark.parametrize(
    ("field", "cases"),
    [
        (
            "Incomplete_Rides",
            {
                "1": 1,
                "-2": -2,
                '"1"': None,
                "1.0": None,
                "false": None,
                "2147483648": None,
            },
        ),
        (
            "Booking_Value",
            {
                "3": 3.0,
                "-1e2": -100.0,
                '"2.5"': None,
                '"NaN"': None,
                '""': None,
                '{"a": [1]}': None,
            },
        ),
    ],
)
def test_type_mismatch_nulls_only_the_affected_field(spark, field, cases):
    payloads = [f'{{"{field}": {raw_value}, "Driver_ID": "D1"}}' for raw_value in cases]
    assert decoded(spark, decode_typed, field.lower(), payloads) == list(cases.values())
    assert decoded(spark, decode_typed, "driver_id", payloads) == ["D1"] * len(cases)


def test_validation_drops_only_missing_ids_and_negative_fares_or_distances(spark):
    valid_rows = [("", None, None), ("zero", 0.0, -0.0), ("half", None, 2.0)]
    invalid_rows = [(None, 1.0, 1.0), ("fare", -0.01, None), ("distance", 5.0, -1.0)]
    rides_df = make_df(
        spark,
        "booking_id string, booking_value double, ride_distance double",
        valid_rows + invalid_rows,
    )
    assert_rows(filter_valid_rides(rides_df), valid_rows)


def test_publish_responses_match_reference_json_parser(spark, any_export):
    bodies = {
        row["request_id"]: row["body"]
        for row in collect_dicts(DataFolder(spark, any_export).requests())
    }
    responses = collect_dicts(queries.publish_ride_requests(spark, any_export))
    assert sorted(response["request_id"] for response in responses) == sorted(bodies)
    for response in responses:
        body = bodies[response["request_id"]]
        try:
            payload = json.loads("{}" if body is None else body)
        except ValueError:
            assert (
                response["status_code"],
                response["message"],
                response["booking_id"],
            ) == (500, None, None)
            continue
        booking_id = payload.get("Booking_ID") if isinstance(payload, dict) else None
        assert (response["status_code"], response["booking_id"]) == (200, booking_id)
        assert repr(json.loads(response["message"])) == repr(payload)
        assert len(response["message"].splitlines()) == 1


def test_accepted_requests_are_appended_to_log_in_arrival_order(spark, tmp_path):
    requests = [
        ("b", at(1), '{"Booking_ID": 7}'),
        ("a", at(1), '{"Booking_ID": " 7"}'),
        ("c", at(0), None),
    ]
    requests += [("d", at(2), "[1]"), ("e", at(2), "[1]"), ("f", at(0), " ")]
    log = FileLog(str(tmp_path / "log"))
    responses_df = publish_requests(make_df(spark, schema.REQUESTS, requests), log)

    expected = [
        ("a", 200, " 7"),
        *((request_id, 200, None) for request_id in "bcde"),
        ("f", 500, None),
    ]
    assert_rows(responses_df.drop("message"), expected)
    written_messages = [
        (row["log_time"], row["value"])
        for row in collect_dicts(log.read(spark).orderBy(*schema.ARRIVAL_ORDER))
    ]
    tied_messages = [(at(1), b'{"Booking_ID": " 7"}'), (at(1), b'{"Booking_ID": 7}')]
    assert written_messages == [
        (at(0), b"{}"),
        *tied_messages,
        (at(2), b"[1]"),
        (at(2), b"[1]"),
    ]


def test_republished_messages_include_all_fields(spark, any_export):
    rides_by_id = {
        row["booking_id"]: row
        for row in collect_dicts(DataFolder(spark, any_export).silver())
    }
    messages = collect_dicts(queries.republish_silver_rides(spark, any_export))
    assert sorted(row["booking_id"] for row in messages) == sorted(rides_by_id)
    for row in messages:
        ride = rides_by_id[row["booking_id"]]
        expected = {field: ride[field.lower()] for field in schema.MESSAGE_FIELDS}
        expected["Date"] = ride["date"] and ride["date"].strftime("%d-%m-%Y")
        assert json.loads(row["message"]) == expected
        assert len(row["message"].splitlines()) == 1
        assert (row["sent_date"], row["booking_value"]) == (
            expected["Date"],
            ride["booking_value"],
        )
        assert (row["field_count"], row["null_fields"]) == (
            22,
            list(expected.values()).count(None),
        )


def test_republished_rides_round_trip_to_the_same_silver_rows(
    spark, any_export, tmp_path
):
    silver_df = clean_bookings(DataFolder(spark, any_export).bronze())
    log = FileLog(str(tmp_path / "log"))
    republish_rides(silver_df, log)
    assert_rows(clean_bookings(decode_text(log.read(spark))), silver_df)


def test_non_finite_measures_are_serialized_as_null(spark, tmp_path):
    ride = {
        "booking_id": "B1",
        "date": datetime.date(2024, 2, 9),
        "avg_vtat": float("nan"),
        "avg_ctat": float("-inf"),
    }
    log = FileLog(str(tmp_path / "log"))
    republish_rides(make_df(spark, schema.SILVER, [ride]), log)
    payload = json.loads(log.read(spark).first().value)
    assert payload == dict.fromkeys(schema.MESSAGE_FIELDS) | {
        "Booking_ID": "B1",
        "Date": "09-02-2024",
    }

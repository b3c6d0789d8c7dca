"""Generate a small export full of edge cases: ties, nulls, hot keys and boundary values.

All data is synthetic, including the deliberately corrupted payloads.
"""

import datetime
import json
import random
from pathlib import Path

import pyarrow.parquet as pq

from kerbside import schema
from tests.support import EXPORT_TABLES, make_arrow_table, payload

# The log covers the DST transition in which the test session's time zone skips from 02:00 to 03:00.
LOG_START = datetime.datetime(2024, 3, 10, 1, 40)

NAMES = [
    None,
    "",
    "null",
    "Quay",
    "Quay",
    "Quay",
    "quay",
    "Quay\t",
    "Café",
    "Cafe\u0301",
    "\uffee",
    "\U0001f695",
]
STATUSES = ["Completed"] * 6 + ["completed", "Completed\t", "Incomplete", None]
FLAGS = [None, None, None, "0", "1", "1", "1.0", "2", "", "007", "1234567890"]
REASONS = [None, "", "Late", "late", 'said "no",\nthen left \\ \u2028']
HOURS = (0, 1, 2, 4, 11, 12, 16, 20, 23)
TIMES = [
    f"{hour:02}:{minute_second}"
    for hour in HOURS
    for minute_second in ("00:00", "00:01", "30:00", "59:59")
]
BAD_TIMES = [None, "", "24:00:00", "9:05:00", "12:60:00", "12:00:00\n", "noon"]
DATES = [
    datetime.date(*day)
    for day in (
        (2024, 3, 9),
        (2024, 3, 10),
        (2024, 3, 10),
        (2023, 3, 10),
        (2024, 2, 29),
    )
]
DATE_KEYS = [
    20240309,
    20240310,
    20240310,
    20240316,
    20240317,
    20240323,
    20240101,
    20240229,
    20240901,
    20241231,
]
BAD_DATE_KEYS = [None, 20240230, 20241301, 20240400, 20231231, 20250101, 0, -1]
NUMBERS = [None, 0.0, 0.125, 0.5, 1.0, 5.0, 5.5, 30.0, 30.0, 120.0, 4000.0, -2.0]
NUMBER_TEXTS = [
    None,
    "",
    "5",
    "5.0",
    "005",
    "0.5",
    "120",
    ".5",
    "5.",
    "-2",
    "1e3",
    "NaN",
    "1,250",
    "5\n",
    "٥",
]
DATE_TEXTS = ["10-03-2024"] * 6 + [
    "09-03-2024",
    "10-03-2023",
    "30-02-2024",
    "1-03-2024",
    "2024-03-10",
    "",
    None,
]
NON_RIDE_PAYLOADS = [None, "", " \n", "{bad", "[]", "42", '"ping"', "null", "{}"]
NON_RIDE_PAYLOADS += ['{"Booking_ID": "B1"} x', '[{"Booking_ID": "B1"}]']


def _random_stored_ride(rng: random.Random, booking_id: str) -> dict:
    ride = {
        name: rng.choice(REASONS if "reason" in name else NAMES)
        for name in schema.RIDE_COLUMNS
    }
    ride |= {name: rng.choice(NUMBERS) for name in schema.MEASURE_COLUMNS}
    ride |= {name: rng.choice(FLAGS) for name in schema.FLAG_COLUMNS}
    ride |= {
        "time": rng.choice(TIMES + BAD_TIMES),
        "vehicle_type": rng.choice([None, "Van", "Van", "Van", "van"]),
    }
    return ride | {"booking_id": booking_id, "booking_status": rng.choice(STATUSES)}


def _random_silver_row(rng: random.Random, booking_id: str) -> dict:
    date = rng.choice([*DATES, None])
    date_parts = (
        {"year": date.year, "month": date.month, "day": date.day} if date else {}
    )
    return _random_stored_ride(rng, booking_id) | {"date": date} | date_parts


def _random_fact_row(rng: random.Random, booking_id: str) -> dict:
    foreign_keys = ("pickup_location_key", "drop_location_key", "payment_key")
    return _random_stored_ride(rng, booking_id) | {
        **{name: rng.choice([None, 1, 1, 2, 3, 7, -5, 2**40]) for name in foreign_keys},
        "date_key": rng.choice(DATE_KEYS * 3 + BAD_DATE_KEYS),
        "time_of_day": rng.choice(["Morning", "Night", "night"]),
        "fare_per_distance": rng.choice(NUMBERS),
    }


def _random_bronze_row(rng: random.Random) -> dict:
    ride = _random_stored_ride(
        rng, rng.choice([None, "", "B1", *(f"B{rng.randrange(400)}" for _ in range(7))])
    )
    ride |= {name: rng.choice(NUMBER_TEXTS) for name in schema.MEASURE_COLUMNS} | {
        "date": rng.choice(DATE_TEXTS)
    }
    return {
        name: f" {text}  " if text is not None and rng.random() < 0.1 else text
        for name, text in ride.items()
    }


def _random_message(rng: random.Random) -> str | None:
    if rng.random() < 0.1:
        return rng.choice(NON_RIDE_PAYLOADS)
    ride = _random_bronze_row(rng)
    ride |= {
        name: rng.choice([*NUMBERS, 7, ride[name], True])
        for name in schema.MEASURE_COLUMNS
    }
    ride |= {
        name: rng.choice([None] * 20 + [0, 1, 1, 2, -1, 1.0, "1", False, 2**31])
        for name in schema.FLAG_COLUMNS
    }
    ride["drop_location"] = rng.choice(
        [ride["drop_location"], {"zone": [4, "a b"]}, 12]
    )
    fields = [
        (rng.choice([schema.COLUMN_TO_FIELD[name]] * 30 + [name]), value)
        for name, value in ride.items()
    ]
    rng.shuffle(fields)
    return json.dumps(
        dict(fields), indent=rng.choice([None, 1]), ensure_ascii=rng.random() < 0.5
    )


def _random_arrival_time(rng: random.Random) -> datetime.datetime:
    return LOG_START + datetime.timedelta(
        minutes=rng.randrange(100), milliseconds=rng.choice([0, 0, 1, 59_999])
    )


def generate_edge_case_tables(seed: int = 7) -> dict[str, list]:
    rng = random.Random(seed)
    bronze_rows = [_random_bronze_row(rng) for _ in range(300)]
    offsets = rng.sample(range(2**31 - 400, 2**31 + 400), 700)
    return {
        "ride_requests": [
            (f"r{rng.random()}", _random_arrival_time(rng), _random_message(rng))
            for _ in range(300)
        ],
        "ride_log": [
            (
                rng.choice([0, 0, 0, 1, 9]),
                offset,
                _random_arrival_time(rng),
                payload(_random_message(rng)),
            )
            for offset in offsets
        ],
        "bronze_rides": [
            *bronze_rows,
            *bronze_rows[:100],
            *(row | {"driver_id": None} for row in bronze_rows[-50:]),
            {},
            {},
        ],
        "silver_rides": [
            _random_silver_row(rng, f"B{number}") for number in range(200, 600)
        ],
        "gold_rides": [
            _random_fact_row(rng, f"B{number}") for number in range(500, 1700)
        ],
        "gold_customers": [
            (None, "Ann"),
            (None, "Ann"),
            ("Quay", "Zoe"),
            ("Quay", "Ben"),
            ("", "Cy"),
            ("gone", "Di"),
        ],
        "gold_drivers": [
            (None, "Van"),
            ("Quay", None),
            ("Quay", "Van"),
            ("quay", "Van"),
            ("", None),
            ("null", "van"),
        ],
        "gold_locations": [
            (7, None),
            (7, None),
            (1, "Quay"),
            (1, "Café"),
            (2, ""),
            (2, ""),
            (2**40, "null"),
        ],
        "gold_payments": [
            (7, None),
            (1, "Quay"),
            (1, "quay"),
            (2, "unused"),
            (3, "null"),
        ],
    }


def write_export(output_dir: Path, tables: dict[str, list]) -> str:
    """Write an export as Parquet files. Tables missing from ``tables`` are written empty."""
    for name, columns in EXPORT_TABLES.items():
        pq.write_table(
            make_arrow_table(columns, tables.get(name, [])),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)

"""Serialization and deserialization of ride messages."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, date_format, struct, to_json
from pyspark.sql.types import StructField

from kerbside.functions.cleaning import DATE_FORMAT, finite_or_null
from kerbside.functions.json_text import on_one_line, with_json_fields
from kerbside.schema import (
    COLUMN_TO_FIELD,
    MEASURE_COLUMNS,
    MESSAGE_FIELDS,
    RIDE_COLUMNS,
    STRING,
)


def decode_payload() -> Column:
    """Return the message payload as a string."""
    return col("value").cast("string")


def with_ride_fields(
    messages: DataFrame, columns: Sequence[str] = RIDE_COLUMNS, *, typed: bool = False
) -> DataFrame:
    """Add the given ride columns by parsing the payload in ``value``.

    Fields outside the ride schema must be named as producers send them, and become lowercase columns.
    A payload that is not exactly one UTF-8 JSON object yields nulls.
    """
    field_names = {name.lower(): COLUMN_TO_FIELD.get(name, name) for name in columns}
    fields = {
        name: StructField(field, MESSAGE_FIELDS[field] if typed else STRING)
        for name, field in field_names.items()
    }
    return with_json_fields(
        messages, decode_payload(), fields, in_decimals=MEASURE_COLUMNS
    )


def decode_text(
    messages: DataFrame, columns: Sequence[str] = RIDE_COLUMNS
) -> DataFrame:
    """Replace the payload with string ride columns. Strings are kept as sent; other values become compact JSON."""
    return with_ride_fields(messages, columns).drop("value")


def decode_typed(
    messages: DataFrame, columns: Sequence[str] = RIDE_COLUMNS
) -> DataFrame:
    """Replace the payload with ride columns, parsing measures and flags as numbers.

    Parsing is strict: a quoted number is not a valid measure, and 1.0 is not a valid flag. Both yield null.
    """
    return with_ride_fields(messages, columns, typed=True).drop("value")


def encode_rides(silver_df: DataFrame) -> DataFrame:
    """Serialize each silver row to a single-line JSON ``value`` with all 22 fields, including explicit nulls."""
    values = {
        name: finite_or_null(col(name)) if name in MEASURE_COLUMNS else col(name)
        for name in RIDE_COLUMNS
    }
    values["date"] = date_format("date", DATE_FORMAT)
    record = struct(
        *(value.alias(COLUMN_TO_FIELD[name]) for name, value in values.items())
    )
    json_df = silver_df.select(
        to_json(record, {"ignoreNullFields": "false"}).alias("json")
    )
    return json_df.select(on_one_line(col("json")).alias("value"))

"""Publishing rides to the event log, from request bodies or from stored bookings."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, schema_of_variant, when
from pyspark.sql.types import VariantType

from kerbside.functions.json_text import is_valid_json, on_one_line, with_json_struct
from kerbside.schema import layout
from kerbside.sources.log import EventLog
from kerbside.sources.messages import encode_rides
from kerbside.sources.storage import materialize

STATUS_ACCEPTED = 200
STATUS_REJECTED = 500


def build_responses(requests: DataFrame) -> DataFrame:
    """Validate each request body and return its status code, the message to publish, and its booking id.

    Any single JSON value is accepted, and a null body defaults to an empty object. Ride fields
    are not validated here, so the log retains everything that producers sent.
    """
    body = col("body")
    raw_booking_id = col("ride.Booking_ID")
    normalized = requests.select(
        "request_id", "received_at", coalesce(body, lit("{}")).alias("body")
    )
    parsed = with_json_struct(
        normalized, "ride", body, layout(Booking_ID=VariantType())
    )
    # Only the few bodies that are not JSON objects are parsed a second time.
    validated = parsed.withColumn(
        "accepted", col("ride").isNotNull() | is_valid_json(body)
    )
    return validated.select(
        "request_id",
        "received_at",
        when(col("accepted"), STATUS_ACCEPTED)
        .otherwise(STATUS_REJECTED)
        .alias("status_code"),
        when(col("accepted"), on_one_line(body)).alias("message"),
        when(
            schema_of_variant(raw_booking_id) == "STRING", raw_booking_id.cast("string")
        ).alias("booking_id"),
    )


def publish_accepted(responses: DataFrame, log: EventLog) -> None:
    """Append the message of each accepted request to the log, in the order received."""
    messages = responses.filter(col("status_code") == STATUS_ACCEPTED).select(
        "request_id",
        col("received_at").alias("log_time"),
        col("message").alias("value"),
    )
    log.append(messages, order=("log_time", "request_id"))


def publish_requests(requests: DataFrame, log: EventLog) -> DataFrame:
    """Validate the request bodies, publish the accepted ones, and return the responses."""
    responses = materialize(build_responses(requests))
    publish_accepted(responses, log)
    return responses.drop("received_at")


def republish_rides(silver: DataFrame, log: EventLog) -> None:
    """Append one message per stored booking, so the batch and streaming paths can reprocess historical data."""
    log.append(encode_rides(silver))

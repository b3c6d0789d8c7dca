"""Recovery of quarantined rides that were sent in a JSON array or with differently cased field names."""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    get,
    lit,
    lower,
    posexplode_outer,
    reverse,
    transform,
    translate,
    when,
)

from kerbside.audits.log import get_quarantine_table
from kerbside.functions.json_text import (
    split_json_array,
    members,
    on_one_line,
    starts_with_json_object,
)
from kerbside.schema import (
    ARRIVAL_ORDER,
    BIGINT,
    INT,
    LOG_POSITION,
    MESSAGE_FIELDS,
    STRING,
    layout,
)
from kerbside.sources.lake import Lake
from kerbside.sources.log import EventLog
from kerbside.sources.messages import with_ride_fields
from kerbside.sources.storage import materialize, temporary_scratch
from kerbside.sources.tables import Table

_REDRIVEN_SCHEMA = layout(
    log_partition=BIGINT,
    log_offset=BIGINT,
    record_index=INT,
    booking_id=STRING,
    message=STRING,
)


def redriven_table(lake: Lake) -> Table:
    """Return the table of republished records, keyed by the source message's log position and the record index."""
    return Table(
        lake.spark,
        f"{lake.root}/redriven",
        _REDRIVEN_SCHEMA,
        (*LOG_POSITION, "record_index"),
        key_has_nulls=False,
    )


def redrive_quarantine(lake: Lake, log: EventLog) -> None:
    """Append the quarantine's recoverable records to a log, skipping those that an earlier run published.

    The quarantine table is not modified. Delivery is at-least-once: if the job stops between publishing
    the records and marking them as redriven, the next run republishes them. Silver and the alerts deduplicate them.
    """
    redriven = redriven_table(lake)
    with temporary_scratch():
        records = materialize(
            redriven.unseen(recover_records(get_quarantine_table(lake).read()))
        )
        if not records.isEmpty():
            sort_columns = ("quarantined_at", *LOG_POSITION, "record_index")
            log.append(
                records.withColumnsRenamed(
                    {"log_time": "quarantined_at", "message": "value"}
                ),
                sort_columns,
            )
        redriven.append_if_any(records)


def recover_records(quarantine: DataFrame) -> DataFrame:
    """Return a normalized ``message`` for each quarantined JSON object that has a booking id.

    An object is either the whole payload or an element of an array payload; ``record_index`` is zero-based.
    Field names are matched case-insensitively.
    """
    payload = col("payload")
    reason = col("reason")
    candidates = when(reason == "no_booking_id", array(payload)).when(
        reason == "not_object", split_json_array(payload)
    )
    records = quarantine.select(
        *ARRIVAL_ORDER, posexplode_outer(candidates).alias("record_index", "record")
    )
    json_objects = records.filter(starts_with_json_object(col("record")))
    normalized = json_objects.withColumn(
        "members", reverse(members(col("record")))
    ).withColumn("value", _build_message_json())
    recovered = with_ride_fields(
        normalized.drop("record", "members"), ["booking_id"]
    ).dropna(subset="booking_id")
    return recovered.withColumnRenamed("value", "message")


def _build_message_json() -> Column:
    """Build a single-line JSON object with exactly the ride fields, each taken from its first match in ``members``."""

    def build_entry(field: Column) -> Column:
        def matches_field(member: Column) -> Column:
            return translate(
                member["name"], string.ascii_uppercase, string.ascii_lowercase
            ) == lower(field)

        json_value = get(F.filter("members", matches_field), 0)["json"]
        return concat(lit('"'), field, lit('":'), coalesce(json_value, lit("null")))

    entries = array_join(transform(lit(list(MESSAGE_FIELDS)), build_entry), ",")
    return transform(array(concat(lit("{"), entries, lit("}"))), on_one_line)[0]

"""Event log audits: rejected messages, schema drift, offset gaps, arrival delay and stream/batch parity."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    btrim,
    col,
    count,
    count_if,
    inline,
    lag,
    lit,
    make_valid_utf8,
    max_by,
    min_by,
    struct,
    trim,
    unix_seconds,
    when,
    zeroifnull,
)

from kerbside.functions.cleaning import plain_number, real_date
from kerbside.functions.clock import (
    HOUR,
    to_epoch_second,
    from_epoch_second,
    slot,
    to_instant,
)
from kerbside.functions.json_text import (
    WHITESPACE,
    is_valid_json,
    starts_with_json_object,
    parse_shape_fields,
    with_json_shape,
)
from kerbside.operators.ranking import exact_percentiles
from kerbside.schema import (
    BIGINT,
    LOG_POSITION,
    MEASURE_COLUMNS,
    MESSAGE_FIELDS,
    STRING,
    UTC_TIME,
    layout,
)
from kerbside.sources.lake import Lake
from kerbside.sources.messages import (
    decode_text,
    decode_typed,
    decode_payload,
    with_ride_fields,
)
from kerbside.sources.storage import materialize
from kerbside.sources.tables import Table
from kerbside.streaming.metrics import ALLOWED_LATENESS_SECONDS

OFFSETS_PER_BLOCK = 1 << 16
_QUARANTINE_SCHEMA = layout(
    log_partition=BIGINT,
    log_offset=BIGINT,
    log_time=UTC_TIME,
    reason=STRING,
    payload=STRING,
)


def get_quarantine_table(lake: Lake) -> Table:
    """Return the table of rejected messages, keyed by log partition and offset."""
    return Table(
        lake.spark,
        f"{lake.root}/quarantine",
        _QUARANTINE_SCHEMA,
        LOG_POSITION,
        key_has_nulls=False,
    )


def get_rejected_messages(messages: DataFrame) -> DataFrame:
    """Return messages that have no parseable booking id and so never reach silver, with the rejection reason."""
    rejected = with_ride_fields(messages, ["booking_id"]).filter(
        col("booking_id").isNull()
    )
    payload = make_valid_utf8(decode_payload())
    trimmed_payload = btrim(payload, lit(WHITESPACE))
    reason = (
        when(trimmed_payload.isNull() | (trimmed_payload == ""), "no_payload")
        .when(~is_valid_json(decode_payload()), "malformed")
        .when(~starts_with_json_object(payload), "not_object")
        .otherwise("no_booking_id")
    )
    return rejected.select(
        *LOG_POSITION, "log_time", reason.alias("reason"), payload.alias("payload")
    )


def detect_schema_drift(messages: DataFrame) -> DataFrame:
    """Return each observed top-level field name and JSON type, with its count and first and last seen times."""
    # There are few distinct JSON shapes, so aggregate by shape before exploding into fields.
    with_shape = with_json_shape(messages, "shape", decode_payload())
    shape_counts = with_shape.groupBy("shape").agg(
        count("*").alias("messages"),
        F.min("log_time").alias("first_seen"),
        F.max("log_time").alias("last_seen"),
    )
    fields = shape_counts.select("*", inline(parse_shape_fields(col("shape"))))
    in_schema = col("field_name").isin(list(MESSAGE_FIELDS))
    return fields.groupBy("field_name", "json_type", in_schema.alias("in_schema")).agg(
        F.sum("messages").alias("messages"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
    )


def audit_offsets(
    messages: DataFrame, offsets_per_block: int = OFFSETS_PER_BLOCK
) -> DataFrame:
    """Report the offset range, offset gaps and timestamp regressions of each log partition.

    A log has few partitions, each far too large for a single task. Adjacent messages are therefore
    compared within blocks of offsets first, and then only across block boundaries.
    """
    ranges = messages.select(
        "log_partition",
        slot(col("log_offset"), offsets_per_block).alias("block"),
        lit(1).alias("messages"),
        *(col("log_offset").alias(name) for name in ("first_offset", "last_offset")),
        *(col("log_time").alias(name) for name in ("first_time", "last_time")),
        *(lit(0).alias(name) for name in ("gaps", "clock_steps_back")),
    )
    partitions = _merge_offset_ranges(
        _merge_offset_ranges(ranges, "log_partition", "block"), "log_partition"
    )
    missing_offsets = col("last_offset") - col("first_offset") + 1 - col("messages")
    return partitions.select(
        "log_partition",
        "messages",
        "first_offset",
        "last_offset",
        "gaps",
        missing_offsets.alias("missing_offsets"),
        "clock_steps_back",
    )


def _merge_offset_ranges(ranges: DataFrame, *group: str) -> DataFrame:
    """Merge each group's offset ranges into one, adding the gaps and timestamp regressions at their boundaries."""
    offset_window = Window.partitionBy(*group).orderBy("first_offset")
    boundary_checks = {
        "skips": col("first_offset") - lag("last_offset").over(offset_window) > 1,
        "steps_back": col("first_time") < lag("last_time").over(offset_window),
    }
    return (
        ranges.withColumns(boundary_checks)
        .groupBy(*group)
        .agg(
            F.sum("messages").alias("messages"),
            F.min("first_offset").alias("first_offset"),
            F.max("last_offset").alias("last_offset"),
            min_by("first_time", "first_offset").alias("first_time"),
            max_by("last_time", "last_offset").alias("last_time"),
            (F.sum("gaps") + count_if("skips")).alias("gaps"),
            (F.sum("clock_steps_back") + count_if("steps_back")).alias(
                "clock_steps_back"
            ),
        )
    )


def compute_arrival_delay(
    messages: DataFrame, lateness_seconds: int = ALLOWED_LATENESS_SECONDS
) -> DataFrame:
    """Summarize the delay in seconds between booking time and message arrival, per arrival hour."""
    arrived_at = unix_seconds(to_instant(col("log_time")))
    booked_at = to_epoch_second(real_date(col("date")), col("time"))
    delays = decode_text(messages, ["date", "time"]).select(
        from_epoch_second(slot(arrived_at, HOUR) * HOUR).alias("arrival_hour"),
        (arrived_at - booked_at).alias("delay"),
    )
    delay_counts = materialize(delays.groupBy("arrival_hour", "delay").count())

    def count_messages_if(condition: Column) -> Column:
        return F.sum(when(condition, col("count")).otherwise(0))

    delay = col("delay")
    hourly_counts = delay_counts.groupBy("arrival_hour").agg(
        F.sum("count").alias("messages"),
        count_messages_if(delay.isNull()).alias("undated"),
        count_messages_if(delay < 0).alias("early"),
        count_messages_if(delay > lateness_seconds).alias("late"),
    )
    percentiles = {"median_delay": 50, "p95_delay": 95, "max_delay": 100}
    hourly_percentiles = exact_percentiles(
        delay_counts, ["arrival_hour"], "delay", percentiles, weight="count"
    )
    return hourly_counts.join(hourly_percentiles.drop("values"), "arrival_hour", "left")


def check_parsing_parity(messages: DataFrame) -> DataFrame:
    """Compare typed (streaming) parsing with text-based (batch) parsing for each measure.

    Streaming accepts negative numbers that batch rejects; batch accepts quoted numbers that
    streaming rejects.
    """
    as_text = with_ride_fields(messages, MEASURE_COLUMNS)
    batch_df = as_text.select(
        "value",
        *(plain_number(trim(name)).alias(f"batch_{name}") for name in MEASURE_COLUMNS),
    )

    def compare_measure(name: str) -> Column:
        stream = col(name)
        batch = col(f"batch_{name}")
        return struct(
            lit(name).alias("column_name"),
            count_if(stream.isNotNull() & batch.isNotNull()).alias("in_both"),
            count_if(stream.isNotNull() & batch.isNull()).alias("stream_only"),
            count_if(stream.isNull() & batch.isNotNull()).alias("batch_only"),
            count_if(stream.isNull() & batch.isNull()).alias("in_neither"),
            zeroifnull(F.sum(stream)).alias("stream_sum"),
            zeroifnull(F.sum(batch)).alias("batch_sum"),
        )

    totals = decode_typed(batch_df, MEASURE_COLUMNS).agg(
        array(*map(compare_measure, MEASURE_COLUMNS)).alias("measures")
    )
    return totals.select(inline("measures"))

"""The silver layer: one validated, typed row per booking."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    dayofmonth,
    expr,
    least,
    lit,
    month,
    struct,
    trim,
    year,
)

from kerbside.functions.cleaning import FIELD_RULES
from kerbside.operators.dedup import keep_last_per_key, keep_min_per_key
from kerbside.plans.bronze import to_lake_records, replay_log
from kerbside.schema import ARRIVAL_ORDER, RIDE_COLUMNS, SILVER
from kerbside.sources.lake import Lake
from kerbside.sources.log import EventLog
from kerbside.sources.storage import materialize, temporary_scratch
from kerbside.sources.tables import Table

NON_NEGATIVE_COLUMNS = ("booking_value", "ride_distance")


def filter_valid_rides(rides: DataFrame) -> DataFrame:
    """Return the typed rides that have a booking id and no negative fare or distance."""
    min_measure = least(lit(0.0), *NON_NEGATIVE_COLUMNS)
    return rides.filter(col("booking_id").isNotNull() & (min_measure >= 0))


def _get_added_columns(records: DataFrame) -> list[str]:
    return [
        name for name in records.columns if name not in (*SILVER.names, *ARRIVAL_ORDER)
    ]


def clean_values(records: DataFrame) -> DataFrame:
    """Trim and cast the string records that have a booking id. Log position columns pass through unchanged.

    An invalid date, time or measure becomes null and the row is kept. Negative numbers are treated as
    invalid, so the result always passes ``filter_valid_rides``.
    """
    records_with_id = records.filter(col("booking_id").isNotNull())
    trimmed = records_with_id.withColumns(
        {name: trim(name) for name in (*RIDE_COLUMNS, *_get_added_columns(records))}
    )
    return trimmed.withColumns(
        {name: rule(col(name)) for name, rule in FIELD_RULES.items()}
    )


def to_silver_schema(rides: DataFrame) -> DataFrame:
    """Project cleaned rides onto the silver schema, deriving year, month and day from the date."""
    date_parts = {
        "year": year("date"),
        "month": month("date"),
        "day": dayofmonth("date"),
    }
    return rides.withColumns(date_parts).select(
        *SILVER.names, *_get_added_columns(rides)
    )


def clean_bookings(bronze: DataFrame) -> DataFrame:
    """Clean and deduplicate bronze to one silver row per booking id. Input order and duplicates have no effect."""
    records = bronze.select(*RIDE_COLUMNS, *_get_added_columns(bronze))
    return to_silver_schema(keep_min_per_key(clean_values(records), "booking_id"))


def load_silver(bronze: DataFrame, silver: Table) -> None:
    """Append the bookings missing from silver. Existing rows are never updated, and the load is idempotent."""
    silver.append_new(clean_bookings(bronze))


def update_silver(lake: Lake) -> None:
    """Load the lake's bronze table into silver, skipping bronze files that are already loaded."""
    load_silver(
        lake.silver.skip_loaded_files(
            lake.bronze.recovered().read(), trim("booking_id")
        ),
        lake.silver,
    )


def apply_corrections(messages: DataFrame, lake: Lake) -> DataFrame:
    """Upsert each booking's latest message into silver. Unlike ``load_silver``, this updates existing rows.

    Returns ``booking_id`` and ``merge_action`` (inserted or updated) for the rows that changed.
    """
    latest = to_silver_schema(
        keep_last_per_key(
            clean_values(to_lake_records(messages, lake)), "booking_id", ARRIVAL_ORDER
        )
    )
    changes = materialize(lake.silver.differences(latest))
    lake.silver.merge(changes)
    return changes.select("booking_id", "merge_action")


def backfill_fields(log: EventLog, lake: Lake, fields: Sequence[str]) -> None:
    """Add new message fields to the lake's schema, and backfill them for the stored bookings.

    The log is replayed into bronze with the evolved schema. Each new column of a silver booking is
    then set to the minimum value across that booking's bronze records. No other column changes, and
    only partitions with a changed row are rewritten, so rerunning the job leaves silver unchanged.
    """
    lake.add_fields(fields)
    replay_log(log, lake)
    if (stored := lake.silver.stored()) is None or not fields:
        return
    columns = list(dict.fromkeys(map(str.lower, fields)))
    by_booking = (
        lake.bronze.read()
        .dropna("all", subset=columns)
        .groupBy(trim("booking_id").alias("booking_id"))
    )
    min_values = by_booking.agg(
        struct(*(F.min(trim(name)).alias(name) for name in columns)).alias("_sent")
    )
    stale_rows = stored.join(min_values, "booking_id").filter(
        col("_sent") != struct(*columns)
    )
    with temporary_scratch():
        lake.silver.merge(
            materialize(
                stale_rows.withColumns({name: col("_sent")[name] for name in columns})
            )
        )


def repartition_silver(source: Table, target: Table) -> None:
    """Copy silver, unchanged, to a table with different partitioning. A rerun copies only the missing rows."""
    target.append_new(source.recovered().read())


def summarize_yearly_partitions(silver: DataFrame) -> DataFrame:
    """Return ride count and total value per year, month and day, flagging days that occur in more than one year."""
    partitions = silver.groupBy("year", "month", "day").agg(
        count("*").alias("rides"), F.sum("booking_value").alias("total_value")
    )
    return partitions.withColumn(
        "shared_before", expr("count(*) OVER (PARTITION BY month, day) > 1")
    )

"""Incremental streaming ingestion into the lake, so load cost scales with new messages rather than log size."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from kerbside.functions.calendar import DEFAULT_CALENDAR, Calendar
from kerbside.operators.dedup import keep_first_per_key
from kerbside.plans.bronze import to_lake_records
from kerbside.plans.gold import append_to_gold
from kerbside.plans.silver import to_silver_schema, clean_values
from kerbside.schema import ARRIVAL_ORDER
from kerbside.session import cached
from kerbside.sources.lake import Lake
from kerbside.sources.log import EventLog
from kerbside.sources.storage import materialize, temporary_scratch
from kerbside.sources.tables import BROADCAST_KEY_BYTES, Table, TableError
from kerbside.streaming.runtime import StreamConfig


def start_bronze_ingest(log: EventLog, lake: Lake, run: StreamConfig) -> StreamingQuery:
    """Write each message to bronze exactly once, with its position in the log.

    Spark's file sink tracks committed files in a metadata log, and readers see only those files. The
    output directory is therefore exclusive to this job and cannot also receive batch replays.
    """
    bronze = lake.bronze
    if not bronze.is_fed_by_stream() and bronze.stored() is not None:
        raise TableError(
            f"{bronze.path} holds rows from batch jobs, which a stream's file list would hide"
        )
    records = to_lake_records(log.read_stream(lake.spark), lake).drop("log_time")
    return run.start(
        lake.spark, records.writeStream.format("parquet").option("path", bronze.path)
    )


def start_silver_ingest(log: EventLog, lake: Lake, run: StreamConfig) -> StreamingQuery:
    """Clean each booking's first message and append it to silver, skipping existing bookings.

    Deduplication is against the silver table itself, so the job is stateless and batch retries are idempotent.
    """
    rides = clean_values(to_lake_records(log.read_stream(lake.spark), lake))
    return run.deliver(rides, lambda batch, _: append_new_bookings(batch, lake.silver))


def start_star_ingest(
    log: EventLog, lake: Lake, run: StreamConfig, calendar: Calendar = DEFAULT_CALENDAR
) -> StreamingQuery:
    """Ingest into silver like ``start_silver_ingest``, and also load new bookings into the star schema."""
    rides = clean_values(to_lake_records(log.read_stream(lake.spark), lake))
    return run.deliver(rides, lambda batch, _: load_new_bookings(batch, lake, calendar))


def _deduplicate_to_silver(rides: DataFrame) -> DataFrame:
    return to_silver_schema(keep_first_per_key(rides, "booking_id", ARRIVAL_ORDER))


def append_new_bookings(
    rides: DataFrame, silver: Table, broadcast_bytes: int = BROADCAST_KEY_BYTES
) -> None:
    """Append the new bookings from a micro-batch of cleaned messages to silver."""
    with cached(_deduplicate_to_silver(rides)) as bookings:
        silver.append(silver.unseen_in_batch(bookings, broadcast_bytes))


def load_new_bookings(
    rides: DataFrame, lake: Lake, calendar: Calendar = DEFAULT_CALENDAR
) -> None:
    """Load the new bookings from a micro-batch of cleaned messages into the star schema and silver.

    Silver determines which bookings are new, so it is written last: if a batch fails partway, the
    retry finds the same bookings and finishes loading them.
    """
    with temporary_scratch():
        with cached(_deduplicate_to_silver(rides)) as bookings:
            new_bookings = materialize(lake.silver.unseen_in_batch(bookings))
        if not new_bookings.isEmpty():
            append_to_gold(new_bookings, lake, calendar)
            lake.silver.append(new_bookings)

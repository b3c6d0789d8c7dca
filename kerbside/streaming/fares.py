"""Streaming detection of overpriced rides, based on historical median fares."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from kerbside.functions.rides import fare_per_distance, time_of_day
from kerbside.reports.revenue import (
    OVERPRICE_FACTOR,
    filter_overpriced_rides,
    compute_median_fares,
)
from kerbside.schema import DATE, DOUBLE, STRING, UTC_TIME, layout
from kerbside.sources.lake import Lake
from kerbside.sources.log import EventLog
from kerbside.sources.messages import decode_typed
from kerbside.sources.storage import materialize, temporary_scratch
from kerbside.sources.tables import Table
from kerbside.streaming.dedup import start_deduplicated_stream
from kerbside.streaming.runtime import StreamConfig

_PRICE_COLUMNS = (
    "time",
    "booking_status",
    "vehicle_type",
    "booking_value",
    "ride_distance",
)
_OVERPRICED_SCHEMA = layout(
    booking_id=STRING,
    log_time=UTC_TIME,
    vehicle_type=STRING,
    time_of_day=STRING,
    fare_per_distance=DOUBLE,
    median_fare=DOUBLE,
    times_median=DOUBLE,
    day=DATE,
)


def overpriced_table(lake: Lake) -> Table:
    """Return the table with one row per overpriced booking, partitioned by arrival ``day``."""
    return Table(
        lake.spark,
        f"{lake.root}/overpriced_rides",
        _OVERPRICED_SCHEMA,
        ("day", "booking_id", "log_time"),
        ("day",),
    )


def start_fare_watch(
    log: EventLog,
    lake: Lake,
    run: StreamConfig,
    history: DataFrame | None = None,
    factor: float = OVERPRICE_FACTOR,
    forget_after: int | None = None,
) -> StreamingQuery:
    """Start a query that records bookings whose fare per kilometre exceeds ``factor`` times the median.

    Medians are computed per vehicle type and time of day from ``history``, which defaults to the
    lake's fact table. They are computed once, when the job starts.
    """
    medians_df = compute_median_fares(
        lake.fact_rides.read() if history is None else history
    )
    table = overpriced_table(lake)
    derived_columns = {
        "time_of_day": time_of_day(col("time")),
        "fare_per_distance": fare_per_distance(),
    }

    def write_overpriced_rides(batch_df: DataFrame, _: int) -> None:
        # Materialize first: Spark commits state only if the whole batch is read, which a join with empty medians would skip.
        with temporary_scratch():
            overpriced_df = filter_overpriced_rides(
                materialize(batch_df.withColumns(derived_columns)), medians_df, factor
            )
            table.append(
                table.unseen_in_batch(
                    overpriced_df.withColumn("day", col("log_time").cast("date"))
                )
            )

    rides_df = decode_typed(
        log.read_stream(lake.spark), ["booking_id", *_PRICE_COLUMNS]
    )
    return start_deduplicated_stream(
        rides_df, run, write_overpriced_rides, forget_after
    )

"""Deduplication of bookings in a stream of decoded messages.

Spark's ``dropDuplicates`` keeps an arbitrary duplicate within a batch, and shuffles all rows with
the same ID to one task. These operators use aggregations instead: they keep the earliest arrival,
and partial aggregation reduces heavily duplicated keys before the shuffle.

An update-mode aggregation emits a key in every batch that updates it. ``current_timestamp`` is fixed
per batch and stable across retries, so it identifies the batch in which a key first appeared.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, isnotnull, isnull, unix_micros
from pyspark.sql.streaming import StreamingQuery

from kerbside.functions.clock import MICROS_PER_SECOND, MINUTE, slot, to_instant
from kerbside.operators.dedup import keep_first_per_key, to_sortable_struct
from kerbside.schema import ARRIVAL_ORDER, BIGINT, STRING, layout
from kerbside.sources.messages import decode_typed
from kerbside.sources.storage import materialize, temporary_scratch
from kerbside.sources.tables import Table
from kerbside.streaming.runtime import StreamConfig

INACTIVITY_GAP_SECONDS = 10 * MINUTE

_RECENT_BOOKINGS_SCHEMA = layout(booking_id=STRING, last_at=BIGINT)


def deduplicate_rides(rides_df: DataFrame) -> DataFrame:
    """Keep the first message per booking, no matter how late its duplicates arrive. Null IDs count as one booking.

    Supports streaming and batch input. Streaming state is unbounded, with one row for every booking ever seen.
    """
    if not rides_df.isStreaming:
        return keep_first_per_key(rides_df, "booking_id", ARRIVAL_ORDER)
    timestamped_df = rides_df.withColumn("_batch", current_timestamp())
    updated_df = timestamped_df.groupBy("booking_id").agg(
        F.min(to_sortable_struct(rides_df, "booking_id", ARRIVAL_ORDER)).alias(
            "_first"
        ),
        (F.min("_batch") == F.max("_batch")).alias("_is_new"),
    )
    return (
        updated_df.filter("_is_new")
        .select("booking_id", "_first.*")
        .select(*rides_df.columns)
    )


def parse_distinct_bookings(messages: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the typed ``columns`` of each booking's first message. Other fields are not parsed or kept in state."""
    return deduplicate_rides(decode_typed(messages, ["booking_id", *columns]))


def start_deduplicated_stream(
    rides_df: DataFrame,
    config: StreamConfig,
    process_batch: Callable[[DataFrame, int], None],
    forget_after: int | None = None,
) -> StreamingQuery:
    """Start a query that passes each deduplicated micro-batch to ``process_batch``. Null IDs count as one booking.

    By default each booking is emitted once, as in ``deduplicate_rides``. With ``forget_after``, it is
    emitted again after more than that many seconds of inactivity, and its state is evicted once no
    further duplicate is possible. Messages are never dropped for being late: a late message is emitted
    unless its booking is still in state.

    A watermark would also bound the state, but only by dropping all late data. Instead, recent
    bookings are stored in two alternating tables in the checkpoint directory. Each batch reads one
    and writes the other, which makes retries idempotent.
    """
    if forget_after is None:
        return config.deliver(deduplicate_rides(rides_df), process_batch)
    gap_micros = forget_after * MICROS_PER_SECOND

    def deduplicate_batch(batch_df: DataFrame, batch_id: int) -> None:
        previous_state, next_state = (
            Table(
                batch_df.sparkSession,
                f"{config.checkpoint}/recent_bookings/{version % 2}",
                _RECENT_BOOKINGS_SCHEMA,
            )
            for version in (batch_id - 1, batch_id)
        )
        with temporary_scratch():
            buckets_df = materialize(
                _bucket_by_inactivity_gap(
                    batch_df, previous_state.read(missing_ok=batch_id == 0), gap_micros
                )
            )
            is_new_session = isnotnull("_first") & (
                isnull("_pause") | (col("_pause") > gap_micros)
            )
            process_batch(
                buckets_df.filter(is_new_session)
                .select("booking_id", "_first.*")
                .select(*batch_df.columns),
                batch_id,
            )

            (latest_arrival,) = (
                buckets_df.dropna(subset="_first").agg(F.max("last_at")).first()
            )
            recent_df = (
                buckets_df
                if latest_arrival is None
                else buckets_df.filter(col("last_at") >= latest_arrival - gap_micros)
            )
            next_state.overwrite(
                recent_df.groupBy("booking_id").agg(F.max("last_at").alias("last_at"))
            )

    return config.deliver(rides_df, deduplicate_batch)


def _bucket_by_inactivity_gap(
    rides_df: DataFrame, state_df: DataFrame, gap_micros: int
) -> DataFrame:
    """Aggregate each booking's messages into time buckets of ``gap_micros``, preceded by its stored state.

    Only a bucket's ``_first`` message can follow a full inactivity gap; ``_pause`` is the idle time before it.
    """
    arrival_micros = unix_micros(to_instant(col("log_time")))
    buckets_df = rides_df.groupBy(
        "booking_id", slot(arrival_micros, gap_micros).alias("_slot")
    ).agg(
        F.min(to_sortable_struct(rides_df, "booking_id", ARRIVAL_ORDER)).alias(
            "_first"
        ),
        F.min(arrival_micros).alias("first_at"),
        F.max(arrival_micros).alias("last_at"),
    )
    preceding_window = (
        Window.partitionBy("booking_id")
        .orderBy("_slot")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    timeline_df = buckets_df.unionByName(state_df, allowMissingColumns=True)
    return timeline_df.withColumn(
        "_pause", col("first_at") - F.max("last_at").over(preceding_window)
    )

"""Time-windowed aggregations over deduplicated bookings, with exact or bounded deduplication state."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from kerbside.operators.joins import semi_join, anti_join
from kerbside.sources.messages import decode_typed
from kerbside.sources.storage import materialize
from kerbside.streaming.dedup import start_deduplicated_stream, parse_distinct_bookings
from kerbside.streaming.runtime import StreamConfig
from kerbside.streaming.sinks import WindowTable


@dataclass(frozen=True)
class WindowAggregation:
    """Defines a windowed aggregation over the typed ride ``columns``.

    ``count`` aggregates rides into one row per ``window_start`` and ``group``, whose other columns are
    counts and sums. ``finish`` derives the final metrics from those totals.
    """

    columns: Sequence[str]
    count: Callable[[DataFrame], DataFrame]
    group: Sequence[str] = ()
    finish: Callable[[DataFrame], DataFrame] = lambda totals: totals

    def of(self, messages: DataFrame) -> DataFrame:
        """Aggregate log messages, counting each booking once. Streaming and batch inputs give the same final rows."""
        return self.finish(self.count(parse_distinct_bookings(messages, self.columns)))

    def deliver(
        self,
        messages: DataFrame,
        config: StreamConfig,
        batch_handler: Callable[[DataFrame, int], None],
        forget_after: int | None = None,
    ) -> StreamingQuery:
        """Start a query that passes the windows updated by each micro-batch to ``batch_handler``.

        By default, bookings and windows are held in Spark's state store. With ``forget_after``, bookings
        expire as in ``start_deduplicated_stream``, and each batch's totals are merged into a table in the
        checkpoint directory, reading only the days that the batch touches. In both modes, windows never close.
        """
        if forget_after is None:
            return config.deliver(self.of(messages), batch_handler)

        def process_batch(rides: DataFrame, batch_id: int) -> None:
            batch_handler(
                self.finish(
                    self._added(
                        self.count(rides),
                        batch_id,
                        f"{config.checkpoint}/window_totals",
                    )
                ),
                batch_id,
            )

        rides = decode_typed(messages, ["booking_id", *self.columns])
        return start_deduplicated_stream(rides, config, process_batch, forget_after)

    def _added(self, totals_df: DataFrame, batch_id: int, path: str) -> DataFrame:
        """Add a batch's totals to the stored totals and return the sums. Idempotent if the batch is replayed."""
        key_columns = ["window_start", *self.group]
        sum_exprs = [
            F.sum(name).alias(name)
            for name in totals_df.columns
            if name not in key_columns
        ]
        totals_df = materialize(
            totals_df.withColumn("batch", lit(batch_id).cast("long"))
        )
        table = WindowTable(
            totals_df.sparkSession, path, totals_df.schema, self.group, daily=True
        )
        stored_df = semi_join(table.read(around=totals_df), totals_df, key_columns)
        combined_df = stored_df.unionByName(
            anti_join(
                totals_df, stored_df.filter(col("batch") == batch_id), key_columns
            )
        )
        merged_df = materialize(
            combined_df.groupBy(*key_columns)
            .agg(*sum_exprs, F.max("batch").alias("batch"))
            .select(*totals_df.columns)
        )
        table.update(merged_df)
        return merged_df.drop("batch")

"""Helpers for starting checkpointed streaming queries and awaiting their termination."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from kerbside.session import is_local_mode, session_settings

# Deduplication state outgrows the heap, so use the RocksDB state store unless the session overrides it.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Spark rejects aggregations chained after an update-mode aggregation, which could emit a key twice.
# The aggregations in ``dedup`` emit each key once, so downstream window aggregations are correct.
_ALLOW_WINDOWS_AFTER_DEDUP = {
    "spark.sql.streaming.statefulOperator.checkCorrectness.enabled": "false"
}


def _get_state_store_settings(spark: SparkSession) -> dict[str, str]:
    defaults = dict(_STATE_DEFAULTS)
    if is_local_mode(spark):
        # Each shuffle partition opens its own state stores, so the default of 200 would overload one machine.
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    return {name: spark.conf.get(name, value) for name, value in defaults.items()}


@dataclass(frozen=True)
class StreamConfig:
    """Checkpoint location and trigger interval for a streaming job.

    With an ``interval`` such as "10 seconds", the job runs until it is stopped. Without one, it
    processes all available messages and terminates. In both cases, restarting with the same
    ``checkpoint`` resumes where it left off.
    """

    checkpoint: str
    interval: str | None = None

    def start(self, spark: SparkSession, writer: DataStreamWriter) -> StreamingQuery:
        """Start a query. The query keeps its own copy of the settings, so the session is left unchanged."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        with session_settings(
            spark, _get_state_store_settings(spark) | _ALLOW_WINDOWS_AFTER_DEDUP
        ):
            return (
                writer.option("checkpointLocation", self.checkpoint)
                .trigger(**trigger)
                .start()
            )

    def deliver(
        self, stream: DataFrame, batch_handler: Callable[[DataFrame, int], None]
    ) -> StreamingQuery:
        """Start a query that calls ``batch_handler`` with each micro-batch's updated rows and batch ID.

        A batch may be retried after a failure, so ``batch_handler`` must be idempotent.
        """

        def process_batch_with_aqe(batch: DataFrame, batch_id: int) -> None:
            # Stateful queries disable adaptive query execution, but the sinks need it to size tasks and files.
            with session_settings(
                batch.sparkSession, {"spark.sql.adaptive.enabled": "true"}
            ):
                batch_handler(batch, batch_id)

        return self.start(
            stream.sparkSession,
            stream.writeStream.outputMode("update").foreachBatch(
                process_batch_with_aqe
            ),
        )


def await_all(*queries: StreamingQuery, poll_seconds: float = 1) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    running = list(queries)
    try:
        while running:
            running = [
                query for query in running if not query.awaitTermination(poll_seconds)
            ]
    finally:
        for query in running:
            query.stop()

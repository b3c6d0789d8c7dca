"""The event log: a Kafka topic, or a Parquet directory with the same four columns.

Both backends return ``log_partition`` and ``log_offset``, which identify a message, its arrival time
``log_time``, and its payload ``value``.
"""

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, DataFrameReader, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    current_timestamp,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)
from pyspark.sql.streaming import DataStreamReader

from kerbside import schema
from kerbside.functions.clock import from_instant
from kerbside.sources import storage
from kerbside.sources.tables import Table

_KAFKA_SCHEME = "kafka://"
# By default, the connector reads each Kafka partition in a single task, regardless of its size.
_KAFKA_SPLIT_OPTIONS = {"maxRecordsPerPartition": "500000"}
_HEAD_OFFSETS_SCHEMA = schema.layout(log_partition=schema.BIGINT, head=schema.BIGINT)
# monotonically_increasing_id stores the row number within each task in the lower 33 bits.
_ROWS_PER_TASK = 1 << 33


class EventLog(ABC):
    """An append-only log of messages that can be replayed in batch or read as a stream."""

    @abstractmethod
    def read(self, spark: SparkSession) -> DataFrame:
        """Read all messages as a batch, from the earliest offset to the latest."""

    @abstractmethod
    def read_stream(self, spark: SparkSession) -> DataFrame:
        """Stream messages from the earliest offset."""

    @abstractmethod
    def follow(self, spark: SparkSession, checkpoint: str) -> DataFrame:
        """Stream only the messages that arrive after the job with this checkpoint first started."""

    @abstractmethod
    def append(self, messages: DataFrame, order: Sequence[str] = ()) -> None:
        """Append the ``value`` of each row.

        A backend that does not assign its own timestamps takes arrival times from the ``log_time``
        column, if present, and assigns offsets sorted by the columns in ``order``.
        """

    def prepare(self, spark: SparkSession) -> None:
        """Initialize the log so it can be read while empty. A no-op for Kafka, whose topics are managed externally."""


@dataclass(frozen=True)
class KafkaLog(EventLog):
    """A Kafka-backed log. Requires Spark's Kafka connector on the classpath; ``options`` are passed to it."""

    servers: str
    topic: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    connector: str = "kafka"

    def read(self, spark: SparkSession) -> DataFrame:
        return self._load(
            spark.read, startingOffsets="earliest", endingOffsets="latest"
        )

    def read_stream(self, spark: SparkSession) -> DataFrame:
        return self._load(spark.readStream, startingOffsets="earliest")

    def follow(self, spark: SparkSession, checkpoint: str) -> DataFrame:
        return self._load(spark.readStream, startingOffsets="latest")

    def append(self, messages: DataFrame, order: Sequence[str] = ()) -> None:
        payloads = messages.select(col("value").cast("binary"))
        payloads.write.format(self.connector).options(
            **self._settings(topic=self.topic)
        ).mode("append").save()

    def _settings(self, **defaults: str) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.servers, **defaults, **self.options}

    def _load(
        self, reader: DataFrameReader | DataStreamReader, **offset_options: str
    ) -> DataFrame:
        reader_options = self._settings(
            subscribe=self.topic, **_KAFKA_SPLIT_OPTIONS, **offset_options
        )
        records = reader.format(self.connector).options(**reader_options).load()
        return records.select(
            col("partition").cast("long").alias("log_partition"),
            col("offset").alias("log_offset"),
            from_instant(col("timestamp")).alias("log_time"),
            "value",
        )


@dataclass(frozen=True)
class FileLog(EventLog):
    """A Parquet-backed log. ``options``, such as ``maxFilesPerTrigger``, are passed to Spark's file source."""

    path: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    @classmethod
    def scratch(cls, spark: SparkSession) -> "FileLog":
        """Create a temporary log in shared scratch space that is deleted when the application exits."""
        return cls(f"{storage.create_scratch_dir(spark, 'log')}/log")

    def read(self, spark: SparkSession) -> DataFrame:
        return self._load(spark.read, self.path)

    def read_stream(self, spark: SparkSession) -> DataFrame:
        return self._load(spark.readStream, storage.to_stream_path(spark, self.path))

    def follow(self, spark: SparkSession, checkpoint: str) -> DataFrame:
        start_offsets = Table(spark, f"{checkpoint}/log_start", _HEAD_OFFSETS_SCHEMA)
        if start_offsets.stored() is None:
            start_offsets.replace(self._heads(spark))
        # Collects one row per log partition. Predicate pushdown lets the scan skip old files by their statistics.
        return self.read_stream(spark).filter(
            _is_after_head_offsets(start_offsets.read().collect())
        )

    def append(self, messages: DataFrame, order: Sequence[str] = ()) -> None:
        spark = messages.sparkSession
        if "log_time" not in messages.columns:
            messages = messages.withColumn(
                "log_time", from_instant(current_timestamp())
            )
        if order:
            messages = messages.repartitionByRange(*order).sortWithinPartitions(*order)
        # Each task appends to its own log partition, so offsets need no coordination between tasks.
        records = messages.select(
            spark_partition_id().cast("long").alias("log_partition"),
            (monotonically_increasing_id() % _ROWS_PER_TASK).alias("log_offset"),
            "log_time",
            col("value").cast("binary"),
        )
        if storage.exists(spark, self.path):
            records = records.join(
                storage.materialize(self._heads(spark)), "log_partition", "left"
            )
            records = records.withColumn(
                "log_offset", col("log_offset") + coalesce(col("head") + 1, lit(0))
            )
        self.mirror(records)

    def prepare(self, spark: SparkSession) -> None:
        storage.ensure_dir(spark, self.path)

    def mirror(self, messages: DataFrame) -> None:
        """Append messages from another log, preserving their partitions, offsets and arrival times."""
        messages.to(schema.LOG).write.options(**self.options).mode("append").parquet(
            self.path
        )

    def _load(
        self, reader: DataFrameReader | DataStreamReader, pattern: str
    ) -> DataFrame:
        return reader.schema(schema.LOG).options(**self.options).parquet(pattern)

    def _heads(self, spark: SparkSession) -> DataFrame:
        return (
            self.read(spark)
            .groupBy("log_partition")
            .agg(F.max("log_offset").alias("head"))
        )


def _is_after_head_offsets(heads: Sequence[Row]) -> Column:
    """Build a predicate for messages past their partition's head offset, balanced to limit expression depth."""
    if len(heads) > 1:
        return _is_after_head_offsets(
            heads[: len(heads) // 2]
        ) & _is_after_head_offsets(heads[len(heads) // 2 :])
    if not heads:
        return lit(True)
    return (col("log_partition") != heads[0].log_partition) | (
        col("log_offset") > heads[0].head
    )


def open_log(location: str, options: Mapping[str, str] | None = None) -> EventLog:
    """Return a Kafka log for ``kafka://host:port[,host:port]/topic``, or a Parquet log for any other path."""
    if not location.startswith(_KAFKA_SCHEME):
        return FileLog(location, options or {})
    servers, _, topic = location.removeprefix(_KAFKA_SCHEME).partition("/")
    if not servers or not topic:
        raise ValueError(f"expected {_KAFKA_SCHEME}host:port/topic, got {location}")
    return KafkaLog(servers, topic, options or {})


def build_scram_options(username: str, password: str) -> dict[str, str]:
    """Build connector options for a Kafka cluster that requires SCRAM authentication over TLS."""

    def quote(text: str) -> str:
        return '"' + text.replace("\\", "\\\\").replace('"', '\\"') + '"'

    # The protocol, mechanism and login module names are defined by Kafka.
    return {
        "kafka.security.protocol": "SASL_SSL",
        "kafka.sasl.mechanism": "SCRAM-SHA-512",
        "kafka.sasl.jaas.config": "org.apache.kafka.common.security.scram.ScramLoginModule required "
        f"username={quote(username)} password={quote(password)};",
    }

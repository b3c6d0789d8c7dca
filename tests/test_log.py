"""Test the file and Kafka event logs. All hosts and credentials are dummy values."""

import datetime

import pytest
from pyspark.sql import DataFrameReader, DataFrameWriter
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamReader

from kerbside import schema
from kerbside.audits.log import audit_offsets
from kerbside.session import session_settings
from kerbside.sources.log import FileLog, KafkaLog, open_log, build_scram_options
from tests.support import assert_rows, make_df


def test_open_log_selects_backend_by_uri_scheme():
    assert open_log("kafka://a:1,b:2/rides", {"x": "y"}) == KafkaLog(
        "a:1,b:2", "rides", {"x": "y"}
    )
    assert open_log("hdfs:///rides") == FileLog("hdfs:///rides")
    with pytest.raises(ValueError, match="host:port/topic"):
        open_log("kafka://a:1")


def test_credentials_are_escaped_and_omitted_from_repr():
    options = build_scram_options("rides", 'made"up\\')
    assert options["kafka.sasl.jaas.config"].endswith(
        'username="rides" password="made\\"up\\\\";'
    )
    assert "made" not in repr(KafkaLog("a:1", "rides", options))


def test_appends_assign_contiguous_offsets_per_partition(spark, tmp_path):
    log = FileLog(str(tmp_path / "log"))
    for start, num_partitions in ((0, 2), (100, 3), (200, 1)):
        batch_df = spark.range(start, start + 100, numPartitions=num_partitions)
        log.append(batch_df.select(col("id").cast("string").alias("value")))
    messages_df = log.read(spark)
    assert sorted(int(row.value) for row in messages_df.collect()) == list(range(300))
    audit_df = audit_offsets(messages_df).select(
        "log_partition", "first_offset", "missing_offsets", "clock_steps_back"
    )
    assert_rows(audit_df, [(partition, 0, 0, 0) for partition in range(3)])


@pytest.fixture
def connector_options(monkeypatch):
    """Capture the options passed to each reader and writer, in call order."""
    captured_options = []
    for io_class in (DataFrameReader, DataStreamReader, DataFrameWriter):

        def capture_options(self, original=io_class.options, **options):
            if options:
                captured_options.append(options)
            return original(self, **options)

        monkeypatch.setattr(io_class, "options", capture_options)
    return captured_options


def test_kafka_records_are_mapped_to_log_schema(spark, tmp_path, connector_options):
    # Simulate a broker with Parquet files that use the Kafka connector's schema.
    arrival_time = datetime.datetime(2024, 3, 10, 2, 30)
    record = (
        None,
        b"{}",
        "rides",
        3,
        2**31,
        arrival_time.replace(tzinfo=datetime.timezone.utc),
    )
    kafka_schema = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp"
    make_df(spark, kafka_schema, [record]).write.parquet(
        path := str(tmp_path / "topic")
    )
    log = KafkaLog("a:1", "rides", {"path": path}, connector="parquet")

    assert_rows(log.read(spark), [(3, 2**31, arrival_time, b"{}")])
    with session_settings(spark, {"spark.sql.streaming.schemaInference": "true"}):
        assert (
            log.read_stream(spark).schema
            == log.follow(spark, "unused").schema
            == schema.LOG
        )
    common_options = {
        "kafka.bootstrap.servers": "a:1",
        "subscribe": "rides",
        "path": path,
    }
    common_options |= {"maxRecordsPerPartition": "500000"}
    assert connector_options == [
        common_options | {"startingOffsets": "earliest", "endingOffsets": "latest"},
        common_options | {"startingOffsets": "earliest"},
        common_options | {"startingOffsets": "latest"},
    ]


def test_kafka_append_writes_only_the_value_column(spark, tmp_path, connector_options):
    log = KafkaLog("a:1", "rides", {"path": str(tmp_path)}, connector="parquet")
    log.append(make_df(spark, "key string, value string", [("ignored", "é")]))
    assert connector_options == [
        {"kafka.bootstrap.servers": "a:1", "topic": "rides", "path": str(tmp_path)}
    ]
    assert_rows(spark.read.parquet(str(tmp_path)), [("é".encode(),)])

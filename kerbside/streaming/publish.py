"""Publish request bodies as they arrive, so that alerts do not have to wait for a batch run."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from kerbside.plans.publish import build_responses, publish_accepted
from kerbside.schema import DATE, INT, REQUESTS, STRING, layout
from kerbside.sources.lake import Lake
from kerbside.sources.log import EventLog
from kerbside.sources.storage import materialize, to_stream_path, temporary_scratch
from kerbside.sources.tables import Table
from kerbside.streaming.runtime import StreamConfig

_RESPONSE_SCHEMA = layout(
    request_id=STRING, status_code=INT, booking_id=STRING, day=DATE
)


def responses_table(lake: Lake) -> Table:
    """Return the table with one status per request, partitioned by the ``day`` it was received."""
    return Table(
        lake.spark,
        f"{lake.root}/answers",
        _RESPONSE_SCHEMA,
        ("day", "request_id"),
        ("day",),
        key_has_nulls=False,
    )


def start_publishing(
    log: EventLog, lake: Lake, run: StreamConfig, requests_path: str | None = None
) -> StreamingQuery:
    """Publish requests from new Parquet files in ``requests_path`` (default: the lake's) and record responses.

    Delivery is at-least-once. A response is recorded after the message is in the log, and the request
    is then never republished. If the job stops between the two writes, the request is published
    twice; silver and the alerts deduplicate it.
    """
    spark = lake.spark
    table = responses_table(lake)
    day = col("received_at").cast("date")
    requests = spark.readStream.schema(REQUESTS).parquet(
        to_stream_path(spark, requests_path or lake.requests_path)
    )

    def publish_batch(batch: DataFrame, _: int) -> None:
        with temporary_scratch():
            responses = materialize(
                build_responses(table.unseen_in_batch(batch.withColumn("day", day)))
            )
            publish_accepted(responses, log)
            table.append(responses.withColumn("day", day))

    log.prepare(spark)
    return run.deliver(requests, publish_batch)

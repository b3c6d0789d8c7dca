"""The bronze layer: every raw log message as 22 string columns, including duplicates."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count

from kerbside.plans.erasure import mask_erased_customers
from kerbside.schema import RIDE_COLUMNS
from kerbside.sources.lake import Lake
from kerbside.sources.log import EventLog
from kerbside.sources.messages import decode_text
from kerbside.sources.storage import materialize
from kerbside.sources.tables import Table, TableError


def to_lake_records(messages: DataFrame, lake: Lake) -> DataFrame:
    """Decode log messages to string columns, including the lake's added fields, and mask erased customers."""
    return mask_erased_customers(
        decode_text(messages, [*RIDE_COLUMNS, *lake.added_fields]), lake
    )


def replay_log(log: EventLog, lake: Lake) -> None:
    """Append the whole log to bronze. A malformed message produces a row of nulls."""
    lake.bronze.append(to_lake_records(log.read(lake.spark), lake))


def compact_bronze(bronze: Table, *, report_repeats: bool = False) -> DataFrame | None:
    """Rewrite bronze with exact duplicates removed.

    If the job is interrupted, either bronze is unchanged or the next run completes the rewrite.

    With ``report_repeats``, returns the duplicated rows with their occurrence count in ``_copies``.
    This requires a scratch copy of the compacted rows, but no extra shuffle.
    """
    bronze_df = bronze.stored()
    if bronze_df is None:
        raise TableError(f"there is no bronze layer at {bronze.path}")
    if not report_repeats:
        bronze.replace(bronze_df.distinct())
        return None
    row_counts = materialize(
        bronze_df.groupBy(*bronze_df.columns).agg(count("*").alias("_copies"))
    )
    bronze.replace(row_counts.drop("_copies"))
    return row_counts.filter(col("_copies") > 1)

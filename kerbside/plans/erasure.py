"""Permanent erasure of customers from the lake. Their rides are retained with a null customer id.

The event log is not modified, so the lake stores the list of erased ids, and every load from the log
masks them before writing. Ids are compared exactly, after trimming leading and trailing spaces.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, trim, when

from kerbside.sources.lake import Lake


def erase_customers(customers: DataFrame, lake: Lake) -> None:
    """Erase each given ``customer_id`` from bronze, silver and gold, including superseded table versions.

    Only partitions that contain an erased id are rewritten. The erasure list is written first, so an
    interrupted run loses no rides and is completed by the next run, whichever ids that run is given.
    A bronze table written by a stream can't be rewritten: the job then fails after redacting the other tables.
    """
    erasure_table = lake.erased_customers
    erasure_table.append(
        erasure_table.unseen_keys(
            customers.select(trim("customer_id").alias("customer_id")).dropna()
        )
    )

    def filter_affected_rows(df: DataFrame) -> DataFrame:
        return _join_erased_ids(df, erasure_table.read(), "left_semi")

    lake.dim_customer.redact(
        filter_affected_rows,
        lambda members: _join_erased_ids(members, erasure_table.read(), "left_anti"),
    )
    for table in (lake.fact_rides, lake.silver, lake.bronze):
        table.redact(
            filter_affected_rows, lambda rides: mask_erased_customers(rides, lake)
        )


def mask_erased_customers(rides: DataFrame, lake: Lake) -> DataFrame:
    """Set ``customer_id`` to null for erased customers. A streaming query reads the erasure list at startup."""
    erased_ids = lake.erased_customers.stored()
    if erased_ids is None:
        return rides
    masked_id = when(isnull("_erased"), col("customer_id"))
    return (
        _join_erased_ids(rides, erased_ids, "left")
        .withColumn("customer_id", masked_id)
        .drop("_erased")
    )


def _join_erased_ids(df: DataFrame, erased_ids: DataFrame, how: str) -> DataFrame:
    return df.join(
        erased_ids.toDF("_erased"), trim("customer_id") == col("_erased"), how
    )

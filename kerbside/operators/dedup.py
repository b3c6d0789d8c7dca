"""Deterministic deduplication that keeps one complete row per key.

Each task emits one candidate row per key, so a hot key with a third of all rows adds no more
shuffle data than any other key.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, row_number, struct


def to_sortable_struct(df: DataFrame, key: str, order_by: Sequence[str]) -> Column:
    """Pack all non-key columns into a struct that sorts by the ``order_by`` columns, which must be non-null."""
    return struct(
        *order_by,
        *(name for name in df.columns if name != key and name not in order_by)
    )


def _deduplicate_by_key(
    df: DataFrame,
    key: str,
    order_by: Sequence[str],
    agg_func: Callable[[Column], Column],
) -> DataFrame:
    deduplicated = df.groupBy(key).agg(
        agg_func(to_sortable_struct(df, key, order_by)).alias("_row")
    )
    return deduplicated.select(key, "_row.*").select(*df.columns)


def keep_first_per_key(df: DataFrame, key: str, order_by: Sequence[str]) -> DataFrame:
    """Return the first row for each key, ordered by the ``order_by`` columns."""
    return _deduplicate_by_key(df, key, order_by, F.min)


def keep_last_per_key(df: DataFrame, key: str, order_by: Sequence[str]) -> DataFrame:
    """Return the last row for each key, ordered by the ``order_by`` columns."""
    return _deduplicate_by_key(df, key, order_by, F.max)


def keep_min_per_key(df: DataFrame, key: str) -> DataFrame:
    """Return the smallest row for each key, comparing columns from left to right with nulls last."""
    # Spark keeps only the first row per key before the shuffle, and sorts wide rows faster than it aggregates them.
    window = Window.partitionBy(key).orderBy(
        *(asc_nulls_last(name) for name in df.columns if name != key)
    )
    return (
        df.withColumn("_position", row_number().over(window))
        .filter("_position = 1")
        .drop("_position")
    )

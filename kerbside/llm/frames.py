"""DataFrame helpers shared by the corpus operators. None of them run Python on the executors."""

import functools
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    call_function,
    coalesce,
    lit,
    spark_partition_id,
    struct,
    transform,
    xxhash64,
)

from kerbside.session import session_settings
from kerbside.sources.storage import create_scratch_dir, temporary_scratch

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_STAGE_SETTINGS = {
    "spark.sql.parquet.compression.codec": "zstd",
    # Upstream shuffle files are no longer needed once the table has been written.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}


def stage(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame as compressed Parquet in the shared scratch directory and read it back.

    This truncates lineage, frees shuffle files, and lets downstream joins use accurate size
    statistics and split skewed keys.
    """
    return _written(df, create_scratch_dir(df.sparkSession, "corpus"))


def staged(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a DataFrame transformation to stage its result and then delete its intermediate staged tables."""

    @functools.wraps(operator)
    def wrapper(*args, **kwargs) -> DataFrame:
        df = next(
            arg for arg in (*args, *kwargs.values()) if isinstance(arg, DataFrame)
        )
        output_dir = create_scratch_dir(df.sparkSession, "corpus")
        with temporary_scratch():
            return _written(operator(*args, **kwargs), output_dir)

    return wrapper


def _written(df: DataFrame, output_dir: str) -> DataFrame:
    spark = df.sparkSession
    path = f"{output_dir}/rows"
    with session_settings(spark, _STAGE_SETTINGS):
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def document_key(*extra_cols: str) -> Column:
    """Build a non-null join key that distinguishes documents even when their ids are duplicated or null."""
    return struct("doc_id", xxhash64("text").alias("text_hash"), *extra_cols).alias(
        "key"
    )


def to_keyed_rows(docs: DataFrame, *extra_key_cols: str) -> DataFrame:
    """Return each document's ``key``, with its columns nested in a ``row`` struct to avoid name collisions."""
    return docs.select(document_key(*extra_key_cols), struct("*").alias("row"))


def add_column_suffix(df: DataFrame, suffix: str) -> DataFrame:
    """Append a suffix to every column name to disambiguate one side of a self-join."""
    return df.toDF(*(f"{name}_{suffix}" for name in df.columns))


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once. Inside a lambda, Spark would re-evaluate it per element."""
    return transform(array(value), lambda x: func(x))[0]


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Divide as integers, avoiding the precision loss of double division."""
    return call_function("div", dividend, lit(divisor))


def with_exclusive_prefix_sum(
    df: DataFrame, order_by: Sequence[Column | str], value: Column, output_col: str
) -> DataFrame:
    """Add ``output_col``, the sum of ``value`` over all preceding rows in ``order_by`` order.

    The rows are range-partitioned and summed in parallel. Only the per-partition totals pass through
    a single task, and the resulting offsets are broadcast.
    """
    partitioned_df = stage(
        df.repartitionByRange(*order_by).withColumn("_range", spark_partition_id())
    )

    def sum_preceding(col: Column, window) -> Column:
        return coalesce(
            F.sum(col).over(window.rowsBetween(Window.unboundedPreceding, -1)), lit(0)
        )

    totals = partitioned_df.groupBy("_range").agg(F.sum(value).alias("_total"))
    offsets = totals.select(
        "_range",
        sum_preceding(F.col("_total"), Window.orderBy("_range")).alias("_start"),
    )
    local_sum = sum_preceding(value, Window.partitionBy("_range").orderBy(*order_by))
    result_df = partitioned_df.join(broadcast(offsets), "_range").withColumn(
        output_col, F.col("_start") + local_sum
    )
    return result_df.drop("_range", "_start")


def bounded_sample(df: DataFrame, max_rows: int, seed: int) -> DataFrame:
    """Sample up to ``max_rows`` distinct rows by hash and add a broadcast hint. The rows should be narrow."""
    sample_df = (
        df.distinct()
        .orderBy(xxhash64(lit(seed), *df.columns), *df.columns)
        .limit(max_rows)
    )
    return broadcast(stage(sample_df))

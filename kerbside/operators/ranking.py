"""Ranks and exact percentiles that never sort a whole group in one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    expr,
    floor,
    lit,
    log1p,
    rint,
    signum,
    try_divide,
    when,
)

from kerbside.operators.joins import join_on_key
from kerbside.sources.storage import materialize

MAX_SORT_ROWS = 1_000_000
_BINS_PER_LOG_UNIT = 256
_BINS_PER_SPLIT = 4096


def top_k_per_group(
    df: DataFrame,
    group: Sequence[str],
    order_by: Sequence[Column],
    k: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``k`` rows of each group, numbered from 1 in ``rank_col``.

    Spark applies the limit in every task before the shuffle, so a group's size doesn't matter.
    """
    row_number = F.row_number().over(Window.partitionBy(*group).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(col(rank_col) <= k)


def rank_by_count(
    df: DataFrame, group: Sequence[str], count_col: str, rank_col: str
) -> DataFrame:
    """Add ``rank_col``, the SQL ``RANK`` within the group by descending ``count_col``, and ``group_total``.

    Only the distinct counts are sorted. Counts that sum to n have fewer than sqrt(2n) + 1
    distinct values, regardless of the number of rows.
    """
    # The input is read twice, and would otherwise be aggregated twice from its source.
    df = materialize(df)
    distinct_counts = df.groupBy(*group, count_col).agg(count("*").alias("_tied"))
    group_window = Window.partitionBy(*group)
    rows_at_or_above = F.sum("_tied").over(group_window.orderBy(desc(count_col)))
    ranks = distinct_counts.select(
        *group,
        count_col,
        (rows_at_or_above - col("_tied") + 1).alias(rank_col),
        F.sum(col("_tied") * col(count_col)).over(group_window).alias("group_total"),
    )
    return join_on_key(df, materialize(ranks), [*group, count_col], "inner")


def exact_percentiles(
    df: DataFrame,
    group: Sequence[str],
    value_col: str,
    percentiles: Mapping[str, int],
    weight: str | None = None,
    max_sort_rows: int = MAX_SORT_ROWS,
) -> DataFrame:
    """Return each group's non-null count as ``values``, and one column for each named percentile.

    Uses the nearest-rank method: percentile p is the value at position ceil(n * p / 100) among the
    n values in ascending order. ``weight`` names an optional column of frequency weights.

    A log-scale histogram locates the bin that holds each position. Bins with more than
    ``max_sort_rows`` rows are split again, and only the values in the final bins are sorted.
    """
    value = col("_value")
    values = df.select(
        *group,
        col(value_col).alias("_value"),
        (col(weight) if weight else lit(1)).alias("_weight"),
    )
    values = values.filter(value.isNotNull())

    target_bins = materialize(_find_initial_bins(values, group, percentiles))
    needs_split = (col("_rows") > max_sort_rows) & (col("_low") < col("_high"))
    while not target_bins.filter(needs_split).isEmpty():
        sub_bin_index = floor(
            try_divide(value - col("_low"), col("_high") - col("_low"))
            * _BINS_PER_SPLIT
        )
        target_bins = materialize(
            _refine_bins(values, group, target_bins, sub_bin_index)
        )

    exact_bins = _refine_bins(values, group, target_bins, value)
    percentile_cols = (
        F.max(when(col("_percent") == p, col("_low"))).alias(name)
        for name, p in percentiles.items()
    )
    return exact_bins.groupBy(*group, "values").agg(*percentile_cols)


def _find_initial_bins(
    values: DataFrame, group: Sequence[str], percentiles: Mapping[str, int]
) -> DataFrame:
    value = col("_value").cast("double")
    bins = _build_histogram(
        values, group, rint(signum(value) * log1p(F.abs(value)) * _BINS_PER_LOG_UNIT)
    )
    bins_with_total = bins.withColumn(
        "values", F.sum("_weight").over(Window.partitionBy(*group))
    )
    candidate_bins = bins_with_total.withColumn(
        "_percent", explode(lit(sorted(set(percentiles.values()))))
    )
    return _select_target_bins(
        candidate_bins.withColumn(
            "_position", expr("greatest((values * _percent + 99) div 100, 1)")
        )
    )


def _refine_bins(
    values: DataFrame,
    group: Sequence[str],
    target_bins: DataFrame,
    sub_bin_index: Column,
) -> DataFrame:
    in_range = join_on_key(values, target_bins, group, "inner").filter(
        col("_value").between(col("_low"), col("_high"))
    )
    return _select_target_bins(
        _build_histogram(
            in_range, [*group, "values", "_percent", "_position"], sub_bin_index
        )
    )


def _build_histogram(
    values: DataFrame, group: Sequence[str], bin_index: Column
) -> DataFrame:
    bins = values.groupBy(*group, bin_index.alias("_bin")).agg(
        count("*").alias("_rows"),
        F.sum("_weight").alias("_weight"),
        F.min("_value").alias("_low"),
        F.max("_value").alias("_high"),
    )
    cumulative_weight = F.sum("_weight").over(
        Window.partitionBy(*group).orderBy("_bin")
    )
    return bins.withColumn("_before", cumulative_weight - col("_weight"))


def _select_target_bins(bins: DataFrame) -> DataFrame:
    """Return the bins that hold the target positions, with each position made relative to its bin's start."""
    rebased = bins.withColumn("_position", col("_position") - col("_before"))
    return rebased.filter(col("_position").between(1, col("_weight"))).drop(
        "_bin", "_before", "_weight"
    )

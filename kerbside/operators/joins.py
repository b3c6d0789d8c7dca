"""Join helpers that guard against accidentally dropping or duplicating rows.

None of them forces a broadcast: Spark broadcasts a side only if its size is under the session's
threshold, and otherwise shuffles and splits skewed partitions adaptively.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lit


def _right_column_name(name: str) -> str:
    return f"_other_{name}"


def _build_join_conditions(
    join_keys: Sequence[str], null_is_value: bool
) -> list[Column]:
    pairs = ((col(name), col(_right_column_name(name))) for name in join_keys)
    return [
        left.eqNullSafe(right) if null_is_value else left == right
        for left, right in pairs
    ]


def join_on_key(
    df: DataFrame,
    other: DataFrame,
    join_keys: Sequence[str],
    how: str,
    null_is_value: bool = True,
) -> DataFrame:
    """Join on columns of the same name. Unlike in SQL, the comparison is null-safe by default."""
    renames = {name: _right_column_name(name) for name in join_keys}
    joined = df.join(
        other.withColumnsRenamed(renames),
        _build_join_conditions(join_keys, null_is_value),
        how,
    )
    return joined.drop(*renames.values())


def semi_join(
    df: DataFrame,
    other: DataFrame,
    join_keys: Sequence[str],
    null_is_value: bool = True,
) -> DataFrame:
    """Return the rows whose join key exists in ``other``."""
    return join_on_key(
        df, other.select(*join_keys), join_keys, "left_semi", null_is_value
    )


def anti_join(
    df: DataFrame,
    other: DataFrame,
    join_keys: Sequence[str],
    null_is_value: bool = True,
) -> DataFrame:
    """Return the rows whose join key does not exist in ``other``."""
    return join_on_key(
        df, other.select(*join_keys), join_keys, "left_anti", null_is_value
    )


def aggregate_new_keys(
    df: DataFrame, other: DataFrame, key_cols: Sequence[str], *aggregations: Column
) -> DataFrame:
    """Aggregate ``df`` to one row per key that does not exist in ``other``. Null counts as a key value.

    Both sides are unioned and grouped instead of joined. This takes one shuffle, and partial
    aggregation collapses duplicates on either side before it.
    """
    existing_keys = other.select(*key_cols, lit(True).alias("_known"))
    combined = df.unionByName(existing_keys, allowMissingColumns=True)
    aggregated = combined.groupBy(*key_cols).agg(
        count("_known").alias("_known"), *aggregations
    )
    return aggregated.filter(col("_known") == 0).drop("_known")


def with_lookup_value(
    df: DataFrame, foreign_key: str, lookup_df: DataFrame, output_col: str
) -> DataFrame:
    """Add ``output_col`` by looking up ``foreign_key`` in ``lookup_df``, a DataFrame of (key, value).

    A null or unmatched key gives null. Duplicate lookup keys resolve to their smallest non-null
    value, so duplicates in a dimension cannot cause join fan-out.
    """
    key, value = lookup_df.columns
    # Spark splits a skewed key only if both sides of the join come directly from a shuffle. Passing
    # the key through an aggregate stops the join from reusing the groupBy's partitioning instead.
    unique_lookup = (
        lookup_df.groupBy(key)
        .agg(F.min(key).alias("_member"), F.min(value).alias(output_col))
        .drop(key)
    )
    return df.join(unique_lookup, col(foreign_key) == col("_member"), "left").drop(
        "_member"
    )


def fill_missing_labels(
    totals: DataFrame, column: str, labels: Sequence[str]
) -> DataFrame:
    """Return one row of totals per label, filling missing totals with zero."""
    labels_df = totals.sparkSession.range(0, 1, numPartitions=1).select(
        explode(lit(list(labels))).alias(column)
    )
    return labels_df.join(totals, column, "left").fillna(0)

"""Unique, deterministic, hash-based surrogate keys that need no central sequence."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    shiftrightunsigned,
    when,
    xxhash64,
)

from kerbside.sources.storage import materialize

KEY_BITS = 63
_MAX_HASH_ATTEMPTS = 50


def hash_surrogate_key(
    natural_key: Column, attempt: Column | int = 0, bits: int = KEY_BITS
) -> Column:
    """Hash a natural key, which may be null, to a non-negative integer. Each ``attempt`` gives a new hash."""
    return shiftrightunsigned(xxhash64(natural_key, lit(attempt)), 64 - bits)


def assign_surrogate_keys(
    natural_keys: DataFrame,
    key_col: str,
    taken: DataFrame | None = None,
    bits: int = KEY_BITS,
) -> DataFrame:
    """Add a unique surrogate key ``key_col`` to ``natural_keys``, a single column of distinct values.

    The surrogate key is the hash of the natural key. Values that collide, with each other or with
    a key in ``taken``, are rehashed, so the same input always gives the same keys.
    """
    (natural_key_col,) = natural_keys.columns
    candidates = natural_keys.withColumn("_draw", lit(0))
    for _ in range(_MAX_HASH_ATTEMPTS):
        candidates = materialize(
            candidates.withColumn(
                key_col, hash_surrogate_key(col(natural_key_col), col("_draw"), bits)
            )
        )
        all_keys = (
            candidates
            if taken is None
            else candidates.unionByName(taken.select(key_col), allowMissingColumns=True)
        )
        is_collision = (count("_draw") > 0) & (count("*") > 1)
        collisions = (
            all_keys.groupBy(key_col)
            .agg(is_collision.alias("_contested"))
            .filter("_contested")
        )
        if collisions.isEmpty():
            return candidates.select(key_col, natural_key_col)
        next_attempt = col("_draw") + col("_contested").isNotNull().cast("int")
        candidates = candidates.join(collisions, key_col, "left").select(
            natural_key_col, next_attempt.alias("_draw")
        )
    raise RuntimeError(f"{bits} bits leave too few free values for {key_col}")


def find_key_overrides(dimension: DataFrame) -> DataFrame | None:
    """Return the members whose surrogate key is not the hash of their natural key, or None if there are none.

    ``dimension`` has the columns (surrogate key, natural key). Overrides are legacy keys from before
    this library loaded the dimension, plus rare hash collisions. Their number stays the same as
    the dimension grows.
    """
    members = dimension.toDF("_key", "_name").filter(col("_name").isNotNull())
    overrides = members.filter(col("_key") != hash_surrogate_key(col("_name")))
    return (
        None
        if overrides.isEmpty()
        else materialize(overrides.groupBy("_name").agg(F.min("_key").alias("_key")))
    )


def with_surrogate_key(
    df: DataFrame, natural_key_col: str, key_col: str, overrides: DataFrame | None
) -> DataFrame:
    """Add ``key_col``, the surrogate key for ``natural_key_col``. A null natural key gives null.

    Hash keys are computed inline, so the rows are joined only with the result of
    ``find_key_overrides`` rather than with the whole dimension.
    """
    hashed_key = when(
        col(natural_key_col).isNotNull(), hash_surrogate_key(col(natural_key_col))
    )
    if overrides is None:
        return df.withColumn(key_col, hashed_key)
    joined = df.join(overrides, col(natural_key_col) == col("_name"), "left")
    return joined.withColumn(key_col, coalesce("_key", hashed_key)).drop(
        "_name", "_key"
    )

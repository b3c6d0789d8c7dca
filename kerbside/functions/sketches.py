"""Approximate distinct counts of ids in fixed memory."""

from pyspark.sql import Column
from pyspark.sql.functions import col, hll_sketch_agg, when, xxhash64

# 2 ** 14 registers take 16 kB and give a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14


def build_id_sketch(column: str) -> Column:
    """Aggregate the non-null ids into a mergeable HyperLogLog sketch."""
    # Hash the ids first because the sketch skips empty strings, which are valid ids here.
    return hll_sketch_agg(
        when(col(column).isNotNull(), xxhash64(column)), _HLL_LG_CONFIG_K
    )

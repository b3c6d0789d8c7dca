"""Referential integrity checks for the star schema."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    count_if,
    explode,
    lit,
    when,
)

from kerbside.operators.joins import fill_missing_labels
from kerbside.schema import FOREIGN_KEYS


def check_referential_integrity(star: Mapping[str, DataFrame]) -> DataFrame:
    """For each foreign key, count the facts where it is null or matches zero, one or multiple dimension rows.

    Inner joins drop orphaned facts from reports, and ambiguous keys double-count rides. Both sides
    are aggregated by key before the join, so a hot key is reduced to a single row.
    """
    foreign_keys = star["fact_rides"].select(
        *(col(name).cast("string") for name in FOREIGN_KEYS)
    )
    fact_keys = foreign_keys.unpivot([], list(FOREIGN_KEYS), "column_name", "key")
    dim_keys = (
        star[dimension].select(
            lit(name).alias("column_name"), col(key).cast("string").alias("key")
        )
        for name, (dimension, key) in FOREIGN_KEYS.items()
    )
    join_keys = ["column_name", "key"]
    fact_counts = fact_keys.groupBy(*join_keys).agg(count("*").alias("facts"))
    dim_counts = (
        reduce(DataFrame.union, dim_keys)
        .groupBy(*join_keys)
        .agg(count("*").alias("members"))
    )

    def count_facts_if(condition: Column) -> Column:
        return F.sum(when(condition, col("facts")))

    is_orphan = col("key").isNotNull() & col("members").isNull()
    summary = (
        fact_counts.join(dim_counts, join_keys, "left")
        .groupBy("column_name")
        .agg(
            count_facts_if(col("key").isNull()).alias("null_refs"),
            count_facts_if(is_orphan).alias("orphan_refs"),
            count_facts_if(col("members") == 1).alias("matched_refs"),
            count_facts_if(col("members") > 1).alias("ambiguous_refs"),
            count_if(is_orphan).alias("orphan_keys"),
        )
    )
    return fill_missing_labels(summary, "column_name", list(FOREIGN_KEYS))


def dangling_facts(star: Mapping[str, DataFrame]) -> DataFrame:
    """For each dimension (``table_name``), count the facts that reference a missing dimension row."""
    counts = []
    for dimension, key in dict(FOREIGN_KEYS.values()).items():
        fk_columns = [
            name for name, (target, _) in FOREIGN_KEYS.items() if target == dimension
        ]
        key_counts = (
            star["fact_rides"].groupBy(array(*fk_columns).alias("keys")).count()
        )
        orphans = key_counts.withColumn(key, explode(array_compact("keys"))).join(
            star[dimension], key, "left_anti"
        )
        counts.append(
            orphans.select(lit(dimension).alias("table_name"), "keys", "count")
            .distinct()
            .drop("keys")
        )
    totals = (
        reduce(DataFrame.union, counts)
        .groupBy("table_name")
        .agg(F.sum("count").alias("dangling_facts"))
    )
    return fill_missing_labels(totals, "table_name", list(dict(FOREIGN_KEYS.values())))

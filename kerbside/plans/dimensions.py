"""The star schema's dimensions, built from silver. Null is treated as a regular member and stored once."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, isnull, struct, when

from kerbside.functions.rides import placeholder_name
from kerbside.operators.joins import semi_join, aggregate_new_keys
from kerbside.operators.keys import assign_surrogate_keys
from kerbside.session import run_concurrently
from kerbside.sources.lake import Lake
from kerbside.sources.storage import exists, materialize, materialize_partitioned
from kerbside.sources.tables import Table

_LOCATION_ROLES = ("pickup_location", "drop_location")


class KeyedMembers(NamedTuple):
    """A dimension's (surrogate key, name) rows: new members, members used in silver, and all stored or new members."""

    new: DataFrame
    used: DataFrame
    all: DataFrame


class DimensionUsage(NamedTuple):
    """Silver aggregated for three dimensions: by driver and vehicle type, by location, and by payment method."""

    drivers: DataFrame
    locations: DataFrame
    payments: DataFrame


def count_usage(silver: DataFrame) -> DimensionUsage:
    """Aggregate drivers, locations and payment methods in one scan, with silver's column names and a ``count``.

    Customers are excluded: few of them repeat within a task, so including them would only shuffle them twice.
    """
    source_columns = {
        "drivers": ["driver_id"],
        "locations": _LOCATION_ROLES,
        "payments": ["payment_method"],
    }
    value_columns = [
        col(column).alias(dimension)
        for dimension, columns in source_columns.items()
        for column in columns
    ]
    unpivoted = silver.unpivot("vehicle_type", value_columns, "dimension", "member")
    driver_vehicle_type = when(
        col("dimension") == "drivers", col("vehicle_type")
    ).alias("vehicle_type")
    counts = materialize_partitioned(
        unpivoted.groupBy("dimension", "member", driver_vehicle_type).count(),
        "dimension",
    )

    def select_members(dimension: str) -> DataFrame:
        member_columns = (
            col("member").alias(column) for column in source_columns[dimension]
        )
        return counts.filter(col("dimension") == dimension).select(
            *member_columns, "vehicle_type", "count"
        )

    return DimensionUsage(
        select_members("drivers"),
        select_members("locations"),
        select_members("payments"),
    )


def find_new_customers(rides: DataFrame, dimension: Table) -> DataFrame:
    """Return the customers missing from the dimension, each with a placeholder name."""
    return dimension.unseen_keys(rides).withColumn(
        "customer_name", placeholder_name(col("customer_id"))
    )


def find_new_drivers(
    rides: DataFrame, dimension: Table, *, counted: bool = False
) -> DataFrame:
    """Return the drivers missing from the dimension, each with their most frequent non-null vehicle type.

    Set ``counted`` if the rows are already aggregated by ``count_usage``.
    """
    usage = rides if counted else rides.groupBy("driver_id", "vehicle_type").count()
    sort_key = struct(isnull("vehicle_type"), -col("count"), "vehicle_type")
    return dimension.unseen_keys(
        usage, F.min(sort_key)["vehicle_type"].alias("vehicle_type")
    )


def build_location_members(silver: DataFrame, dimension: Table) -> KeyedMembers:
    """Build keyed members from both pickup and drop locations, since they share one role-playing dimension."""
    locations = silver.select(explode(array(*_LOCATION_ROLES)).alias("location"))
    return _assign_surrogate_keys(locations, "location_key", dimension)


def build_payment_members(
    silver: DataFrame, dimension: Table, *, counted: bool = False
) -> KeyedMembers:
    """Build keyed members for the payment methods in use.

    If the dimension exists, the methods are read twice, so they are deduplicated and materialized first.
    Set ``counted`` if the rows come from ``count_usage``, which has already done that.
    """
    methods = silver.select("payment_method")
    if not counted and exists(dimension.spark, dimension.path):
        methods = materialize(methods.distinct())
    return _assign_surrogate_keys(methods, "payment_key", dimension)


def _assign_surrogate_keys(
    members: DataFrame, key_column: str, dimension: Table
) -> KeyedMembers:
    """Assign unused keys to new members. Existing members keep their keys, so stored facts still join to them."""
    stored = dimension.stored()
    if stored is None:
        new_members = assign_surrogate_keys(members.distinct(), key_column)
        return KeyedMembers(new_members, used=new_members, all=new_members)
    new_members = assign_surrogate_keys(
        aggregate_new_keys(members, stored, dimension.key), key_column, taken=stored
    )
    existing_members = (
        semi_join(stored, members.distinct(), dimension.key)
        .groupBy(*dimension.key)
        .agg(F.min(key_column).alias(key_column))
    )
    return KeyedMembers(
        new_members,
        used=new_members.unionByName(existing_members),
        all=new_members.unionByName(stored),
    )


def repair_dimensions(lake: Lake) -> None:
    """Rewrite the dimensions so that joins on customer or driver neither duplicate nor drop fact rows.

    Customers and drivers are deduplicated by key, keeping the minimum non-null attribute, and those
    found only in the facts are added. Locations and payment methods have exact duplicates removed. A key
    with no name, or with two, can't be repaired from the star schema and is left for the audit to report.
    """
    facts = lake.recovered().fact_rides.read()

    def repair_person_dimension(dimension: Table, missing_members: DataFrame) -> None:
        key, attribute = dimension.schema.names
        deduplicated = (
            dimension.read().groupBy(key).agg(F.min(attribute).alias(attribute))
        )
        dimension.replace(deduplicated.unionByName(missing_members.dropna(subset=key)))

    run_concurrently(
        lake.spark,
        lambda: repair_person_dimension(
            lake.dim_customer, find_new_customers(facts, lake.dim_customer)
        ),
        lambda: repair_person_dimension(
            lake.dim_driver, find_new_drivers(facts, lake.dim_driver)
        ),
        lambda: lake.dim_location.replace(lake.dim_location.read().distinct()),
        lambda: lake.dim_payment.replace(lake.dim_payment.read().distinct()),
    )

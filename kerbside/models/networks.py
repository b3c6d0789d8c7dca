"""Graph models on rides: location PageRank and suspiciously frequent customer-driver pairs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    lit,
    when,
)

from kerbside.functions.rides import is_completed
from kerbside.operators.graphs import connected_components, page_rank
from kerbside.operators.joins import with_lookup_value
from kerbside.sources.storage import materialize


def compute_flow_rank(facts: DataFrame, damping: float = 0.85) -> DataFrame:
    """Compute each location's long-run share of vehicles as PageRank over the completed rides."""
    location_cols = ["pickup_location_key", "drop_location_key"]
    routes = (
        facts.filter(is_completed())
        .dropna(subset=location_cols)
        .groupBy(*location_cols)
        .count()
    )
    return page_rank(routes, damping).toDF("location_key", "departures", "score")


def find_frequent_pairs(
    facts: DataFrame, min_rides: int = 3, share_divisor: int = 5
) -> DataFrame:
    """Return the customer-driver pairs with at least ``min_rides`` completed rides together.

    A pair must also account for at least ``1 / share_divisor`` of the customer's completed rides.
    """
    pair_cols = ["customer_id", "driver_id"]
    has_ids = col("customer_id").isNotNull() & col("driver_id").isNotNull()
    pairs = facts.filter(is_completed() & has_ids).groupBy(*pair_cols).count()
    totals = pairs.groupBy("customer_id").sum("count").toDF("customer_id", "rides")
    candidates = with_lookup_value(
        pairs.filter(col("count") >= min_rides), "customer_id", totals, "all_rides"
    )
    return candidates.filter(col("count") * share_divisor >= col("all_rides")).select(
        *pair_cols
    )


def find_linked_groups(
    facts: DataFrame, min_rides: int = 3, share_divisor: int = 5
) -> DataFrame:
    """Return one row per member of each connected component of ``find_frequent_pairs``.

    The group id is the component's smallest customer id. A customer has at most ``share_divisor``
    edges, so customers are collapsed into edges between their drivers, and connected components
    run only on the much smaller driver graph.
    """
    by_customer = find_frequent_pairs(facts, min_rides, share_divisor).groupBy(
        "customer_id"
    )
    customers = materialize(
        by_customer.agg(
            F.min("driver_id").alias("anchor"),
            collect_list("driver_id").alias("drivers"),
        )
    )
    edges = customers.select("anchor", explode("drivers").alias("driver_id"))
    members = customers.select(lit("customer"), "customer_id", "anchor").union(
        edges.select("driver_id")
        .distinct()
        .select(lit("driver"), "driver_id", "driver_id")
    )
    labeled = with_lookup_value(
        members.toDF("member_type", "member_id", "anchor"),
        "anchor",
        connected_components(edges),
        "found",
    )
    labeled = materialize(
        labeled.select(
            "member_type", "member_id", coalesce("found", "anchor").alias("component")
        )
    )

    is_customer = col("member_type") == "customer"
    groups = labeled.groupBy("component").agg(
        F.min(when(is_customer, col("member_id"))).alias("group_id"),
        count_if(is_customer).alias("group_customers"),
        count_if(~is_customer).alias("group_drivers"),
    )
    return labeled.join(materialize(groups), "component").drop("component")

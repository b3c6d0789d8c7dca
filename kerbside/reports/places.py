"""Route and location reports. Location names are joined after aggregation, when few rows remain."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    avg,
    broadcast,
    col,
    count,
    count_if,
    desc,
    explode,
    lit,
    month,
    try_divide,
    xxhash64,
)

from kerbside.functions.calendar import DEFAULT_YEAR
from kerbside.functions.rides import is_completed, ride_date
from kerbside.operators.joins import with_lookup_value
from kerbside.operators.ranking import top_k_per_group

ROUTE_KEYS = ("pickup_location_key", "drop_location_key")
ROUTE_NAMES = ("pickup_location", "drop_location")


def find_busiest_routes(
    facts: DataFrame, locations: DataFrame, k: int = 10, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Return the top ``k`` routes by completed rides for each month."""
    rides = facts.filter(is_completed()).withColumn("month", month(ride_date(year)))
    routes = (
        rides.dropna(subset=["month", *ROUTE_KEYS])
        .groupBy("month", *ROUTE_KEYS)
        .agg(
            count("*").alias("rides"),
            F.sum("booking_value").alias("revenue"),
            avg("avg_ctat").alias("avg_trip"),
        )
    )
    top_routes = top_k_per_group(
        routes, ["month"], [desc("rides"), *map(asc, ROUTE_KEYS)], k, "route_rank"
    )
    for key_col, name_col in zip(ROUTE_KEYS, ROUTE_NAMES):
        top_routes = with_lookup_value(
            top_routes, key_col, locations.select("location_key", "location"), name_col
        )
    return top_routes.select(
        "month", "route_rank", *ROUTE_KEYS, *ROUTE_NAMES, "rides", "revenue", "avg_trip"
    )


def compute_flow_balance(facts: DataFrame, locations: DataFrame) -> DataFrame:
    """Compute arrivals, departures and net inflow per location and time of day, to show vehicle surpluses and shortages."""
    endpoints = facts.filter(is_completed()).unpivot(
        "time_of_day", list(ROUTE_KEYS), "role", "location_key"
    )
    is_departure = col("role") == "pickup_location_key"
    flows = (
        endpoints.dropna(subset="location_key")
        .groupBy("location_key", "time_of_day")
        .agg(
            count_if(is_departure).alias("departures"),
            count_if(~is_departure).alias("arrivals"),
        )
    )
    return with_lookup_value(
        flows, "location_key", locations.select("location_key", "location"), "location"
    ).select(
        "location_key",
        "time_of_day",
        "location",
        "departures",
        "arrivals",
        (col("arrivals") - col("departures")).alias("net_inflow"),
    )


def find_frequent_routes(silver: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Find routes that account for at least ``min_share`` of bookings with non-null pickup and drop-off locations.

    Free-text addresses make most routes unique, and a plain ``groupBy`` would shuffle them all. A
    heavy-hitter sketch first selects at most 2 / ``min_share`` candidates, with no false negatives;
    only those candidates are then counted exactly.
    """
    rides = (
        silver.select(*ROUTE_NAMES)
        .dropna()
        .withColumn("fingerprint", xxhash64(*ROUTE_NAMES))
    )
    sketch = rides.freqItems(["fingerprint"], support=min_share / 2)
    candidates = sketch.select(explode(sketch[0]).alias("fingerprint"))
    route_counts = (
        rides.join(broadcast(candidates), "fingerprint", "left_semi")
        .groupBy(*ROUTE_NAMES)
        .count()
    )
    total_rides = lit(rides.count()).cast("long")
    return route_counts.filter(try_divide("count", total_rides) >= min_share).select(
        *ROUTE_NAMES,
        col("count").alias("estimated_rides"),
        total_rides.alias("total_rides")
    )

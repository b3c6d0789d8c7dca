"""Revenue and fare reports."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    lit,
    month,
    percentile_approx,
    quarter,
    sequence,
    trunc,
    try_divide,
    unix_date,
    when,
    zeroifnull,
)

from kerbside.functions.calendar import DEFAULT_YEAR, month_name
from kerbside.functions.rides import is_completed, ride_date
from kerbside.operators.joins import join_on_key, with_lookup_value
from kerbside.operators.ranking import exact_percentiles
from kerbside.sources.storage import materialize

FARE_QUANTILES = {"p50_value": 0.5, "p90_value": 0.9, "p99_value": 0.99}
CUBE_GROUPING_BITS = {"quarter": 4, "vehicle_type": 2, "time_of_day": 1}
PRICE_GROUP_COLUMNS = ("vehicle_type", "time_of_day")
OVERPRICE_FACTOR = 4


def compute_monthly_revenue_by_payment(
    facts: DataFrame, payments: DataFrame, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Compute revenue from completed rides per month and payment method, with each method's share of the monthly total."""
    per_payment_key = (
        facts.filter(is_completed())
        .groupBy(trunc(ride_date(year), "month").alias("first_day"), "payment_key")
        .agg(
            count("*").alias("rides"),
            count("booking_value").alias("fares"),
            F.sum("booking_value").alias("value"),
        )
    )
    enriched = with_lookup_value(
        per_payment_key,
        "payment_key",
        payments.select("payment_key", "payment_method"),
        "payment_method",
    )
    per_method = enriched.groupBy(
        month("first_day").alias("month"),
        month_name(col("first_day")).alias("month_name"),
        "payment_method",
    ).agg(
        F.sum("rides").alias("rides"),
        F.sum("value").alias("revenue"),
        try_divide(F.sum("value"), F.sum("fares")).alias("avg_value"),
    )
    month_total = F.sum("revenue").over(Window.partitionBy("month"))
    return per_method.withColumn("revenue_share", try_divide("revenue", month_total))


def build_revenue_cube(facts: DataFrame, year: int = DEFAULT_YEAR) -> DataFrame:
    """Aggregate completed rides, distinct customers, revenue and distance by quarter, vehicle type and time of day.

    All subtotals are included. ``rolled_up`` is the grouping ID, a bitmask of the rolled-up dimensions
    (4, 2 and 1 respectively), which distinguishes a subtotal from a null in the data.
    """
    rides = facts.filter(is_completed()).withColumn("quarter", quarter(ride_date(year)))
    measures = {
        "rides": lit(1),
        "revenue": col("booking_value"),
        "distance": col("ride_distance"),
    }
    sum_exprs = [F.sum(name).alias(name) for name in measures]
    # ``DataFrame.cube`` would shuffle eight copies of these rows to count distinct customers. Partitioning
    # by customer, each with few rows, lets the copies be expanded and aggregated within each partition.
    pre_aggregated = (
        rides.withColumns(measures)
        .groupBy("customer_id", *CUBE_GROUPING_BITS)
        .agg(*sum_exprs)
        .repartition("customer_id")
    )
    grouping_sets = pre_aggregated.withColumn(
        "rolled_up", explode(sequence(lit(0), lit(sum(CUBE_GROUPING_BITS.values()))))
    )
    masked_dimensions = {
        name: when(col("rolled_up").bitwiseAND(bit) == 0, col(name))
        for name, bit in CUBE_GROUPING_BITS.items()
    }
    per_customer = (
        grouping_sets.withColumns(masked_dimensions)
        .groupBy("customer_id", "rolled_up", *CUBE_GROUPING_BITS)
        .agg(*sum_exprs)
    )
    cube = per_customer.groupBy("rolled_up", *CUBE_GROUPING_BITS).agg(
        count("customer_id").alias("customers"), *sum_exprs
    )
    return cube.select(
        "rolled_up", *CUBE_GROUPING_BITS, "rides", "customers", "revenue", "distance"
    )


def compute_weekly_trend(facts: DataFrame, year: int = DEFAULT_YEAR) -> DataFrame:
    """Compute each pickup location's revenue over the trailing seven calendar days and its ratio to the previous seven."""
    rides = facts.filter(is_completed()).withColumn("date", ride_date(year))
    daily = (
        rides.dropna(subset=["pickup_location_key", "date"])
        .groupBy("pickup_location_key", "date")
        .agg(
            count("*").alias("rides"),
            zeroifnull(F.sum("booking_value")).alias("revenue"),
        )
    )
    # There is one row per location and day, so a window partition holds at most one year of daily rows.
    location_window = Window.partitionBy("pickup_location_key").orderBy(
        unix_date("date")
    )
    rolling_sums = {
        "revenue_7d": F.sum("revenue").over(location_window.rangeBetween(-6, 0)),
        "previous_7d": zeroifnull(
            F.sum("revenue").over(location_window.rangeBetween(-13, -7))
        ),
    }
    return daily.withColumns(rolling_sums).withColumn(
        "week_ratio", try_divide("revenue_7d", "previous_7d")
    )


def compute_median_fares(facts: DataFrame) -> DataFrame:
    """Compute the exact ``median_fare`` per kilometre for each vehicle type and time of day, using only positive fares."""
    priced_rides = facts.filter(col("fare_per_distance") > 0)
    return materialize(
        exact_percentiles(
            priced_rides, PRICE_GROUP_COLUMNS, "fare_per_distance", {"median_fare": 50}
        ).drop("values")
    )


def filter_overpriced_rides(
    rides: DataFrame, medians: DataFrame, factor: float = OVERPRICE_FACTOR
) -> DataFrame:
    """Filter batch or streaming rides to those over ``factor`` times their group's median from ``compute_median_fares``."""
    fare = col("fare_per_distance")
    median = col("median_fare")
    joined = join_on_key(rides.filter(fare > 0), medians, PRICE_GROUP_COLUMNS, "inner")
    return joined.filter(fare > factor * median).withColumn(
        "times_median", fare / median
    )


def overpriced_rides(facts: DataFrame, factor: float = OVERPRICE_FACTOR) -> DataFrame:
    """Return rides whose fare per kilometre exceeds ``factor`` times the median for their vehicle type and time of day."""
    return filter_overpriced_rides(
        facts.select("booking_id", *PRICE_GROUP_COLUMNS, "fare_per_distance"),
        compute_median_fares(facts),
        factor,
    )


def estimate_fare_quantiles(
    facts: DataFrame, year: int = DEFAULT_YEAR, rank_error: float = 0.0002
) -> DataFrame:
    """Estimate fare quantiles of completed rides per month and vehicle type, using mergeable sketches."""
    priced_rides = facts.filter(is_completed() & col("booking_value").isNotNull())
    rides = priced_rides.withColumn("month", month(ride_date(year)))
    estimates = percentile_approx(
        "booking_value", list(FARE_QUANTILES.values()), int(1 / rank_error)
    )
    fare_stats = (
        rides.dropna(subset="month")
        .groupBy("month", "vehicle_type")
        .agg(count("*").alias("rides"), estimates.alias("estimates"))
    )
    quantile_cols = {
        name: col("estimates")[index] for index, name in enumerate(FARE_QUANTILES)
    }
    return fare_stats.withColumns(quantile_cols).drop("estimates")

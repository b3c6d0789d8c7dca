"""Customer reports. ``customer_id`` can be skewed: one corporate account may hold a large share of all rides."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    date_add,
    explode,
    hll_sketch_estimate,
    hll_union_agg,
    isnull,
    lit,
    posexplode,
    sequence,
    struct,
    when,
)

from kerbside.functions.calendar import DEFAULT_YEAR, Calendar
from kerbside.functions.clock import MINUTE
from kerbside.functions.rides import (
    completed_measure_or_zero,
    is_cancelled,
    is_completed,
    is_flag_set,
    ride_date,
    ride_start,
)
from kerbside.functions.sketches import build_id_sketch
from kerbside.operators.joins import with_lookup_value
from kerbside.operators.ranking import rank_by_count
from kerbside.operators.timelines import asof_join_forward_within

ACTIVE_WINDOW_DAYS = {"customers_1d": 1, "customers_7d": 7, "customers_28d": 28}
_MONTHS = range(1, 13)


def compute_lifetime_value(
    facts: DataFrame, customers: DataFrame, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Compute each customer's recency, frequency, spend, most frequent pickup location and rank by completed rides."""
    rides = facts.dropna(subset="customer_id").withColumn("date", ride_date(year))
    per_pickup = rides.groupBy("customer_id", "pickup_location_key").agg(
        count("*").alias("pickups"),
        count_if(is_completed()).alias("completed"),
        F.sum(completed_measure_or_zero("booking_value")).alias("spend"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )
    pickup_sort_key = struct(
        isnull("pickup_location_key"), -col("pickups"), "pickup_location_key"
    )
    per_customer = per_pickup.groupBy("customer_id").agg(
        F.sum("pickups").alias("rides"),
        F.sum("completed").alias("completed"),
        F.sum("spend").alias("spend"),
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
        F.min(pickup_sort_key)["pickup_location_key"].alias("usual_pickup_key"),
    )
    ranked = rank_by_count(per_customer, [], "completed", "customer_rank")
    enriched = with_lookup_value(
        ranked,
        "customer_id",
        customers.select("customer_id", "customer_name"),
        "customer_name",
    )
    return enriched.select(
        "customer_id", "customer_name", *per_customer.columns[1:], "customer_rank"
    )


def compute_cohort_retention(facts: DataFrame, year: int = DEFAULT_YEAR) -> DataFrame:
    """Compute monthly customer retention, with cohorts defined by the month of the first completed ride."""
    rides = (
        facts.filter(is_completed())
        .select("customer_id", F.month(ride_date(year)).alias("month"))
        .dropna()
    )
    customers = rides.groupBy("customer_id").agg(
        F.min("month").alias("cohort_month"),
        array(*(count_if(col("month") == month) for month in _MONTHS)).alias(
            "monthly_rides"
        ),
    )
    rides_since_cohort_month = F.slice(
        "monthly_rides", col("cohort_month"), len(_MONTHS)
    )
    activity = customers.select(
        "cohort_month",
        posexplode(rides_since_cohort_month).alias("months_since", "rides"),
    )
    # Every customer has a row for each later month, active or not, so the row count is the cohort size.
    cohort_stats = activity.groupBy("cohort_month", "months_since").agg(
        count("*").alias("cohort_size"),
        count_if(col("rides") > 0).alias("active_customers"),
        F.sum("rides").alias("rides"),
    )
    return cohort_stats.filter(col("rides") > 0).withColumn(
        "retention", col("active_customers") / col("cohort_size")
    )


def find_rebookings(
    facts: DataFrame, within_seconds: int = 30 * MINUTE, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Match each cancelled ride to the same customer's next completed ride, if it starts within ``within_seconds``."""
    rides = facts.withColumn("start", ride_start(year)).dropna(
        subset=["customer_id", "start"]
    )
    cancelled_by = when(is_flag_set("cancelled_rides_by_driver"), "driver").otherwise(
        "customer"
    )
    cancelled = rides.filter(is_cancelled()).select(
        "booking_id", "customer_id", "start", cancelled_by.alias("cancelled_by")
    )
    joined = asof_join_forward_within(
        cancelled,
        rides.filter(is_completed()),
        "customer_id",
        "start",
        "booking_id",
        within_seconds,
    )
    return joined.drop("start").withColumnRenamed("next_label", "next_booking_id")


def active_customers(facts: DataFrame, year: int = DEFAULT_YEAR) -> DataFrame:
    """Compute each day's ride count and approximate distinct customers over the trailing 1, 7 and 28 days.

    Every day of the year is included. Rides are scanned once to build one HyperLogLog sketch per
    day; the longer windows merge these sketches.
    """
    calendar = Calendar.of_year(year)
    daily = (
        facts.dropna(subset="customer_id")
        .groupBy("date_key")
        .agg(count("*").alias("rides"), build_id_sketch("customer_id").alias("sketch"))
    )
    day_offset = col("age")
    exploded = daily.withColumn(
        "age", explode(sequence(lit(0), lit(max(ACTIVE_WINDOW_DAYS.values()) - 1)))
    )
    estimates = (
        hll_sketch_estimate(
            hll_union_agg(when(day_offset < window_days, col("sketch")))
        ).alias(name)
        for name, window_days in ACTIVE_WINDOW_DAYS.items()
    )
    rolling_counts = exploded.groupBy(
        date_add(calendar.date(col("date_key")), day_offset).alias("date")
    ).agg(F.sum(when(day_offset == 0, col("rides"))).alias("rides"), *estimates)
    return (
        calendar.days(facts.sparkSession)
        .select("date")
        .join(rolling_counts, "date", "left")
        .fillna(0)
    )

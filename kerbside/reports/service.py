"""Demand and service level reports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    dayofweek,
    inline,
    lit,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from kerbside.functions.calendar import DEFAULT_YEAR, Calendar, day_name
from kerbside.functions.rides import (
    completed_measure_or_zero,
    is_completed,
    is_flag_set,
    ride_date,
)
from kerbside.operators.ranking import exact_percentiles, rank_by_count

# Maps each ride failure type to its (flag column, reason column).
FAILURE_TYPE_COLUMNS = {
    "customer": ("cancelled_rides_by_customer", "reason_for_cancelling_by_customer"),
    "driver": ("cancelled_rides_by_driver", "driver_cancellation_reason"),
    "incomplete": ("incomplete_rides", "incomplete_rides_reason"),
}
WAIT_PERCENTILES = {"p50_wait": 50, "p90_wait": 90, "p99_wait": 99, "max_wait": 100}


def compute_daily_kpis(facts: DataFrame, year: int = DEFAULT_YEAR) -> DataFrame:
    """Compute daily rides, active customers and drivers, revenue and both alert metrics, zero-filling days without rides."""
    per_day = facts.groupBy("date_key").agg(
        count("*").alias("rides"),
        count_if(is_completed()).alias("completed"),
        count_distinct("customer_id").alias("customers"),
        count_distinct("driver_id").alias("drivers"),
        (
            count_if(is_flag_set("cancelled_rides_by_driver"))
            + count_if(is_flag_set("incomplete_rides"))
        ).alias("failed"),
        F.sum(completed_measure_or_zero("booking_value")).alias("revenue"),
        F.sum(completed_measure_or_zero("ride_distance")).alias("distance"),
    )
    all_days = (
        Calendar.of_year(year)
        .days(facts.sparkSession)
        .join(per_day, "date_key", "left")
    )
    metrics = {
        **{name: col(name) for name in ("rides", "completed", "customers", "drivers")},
        "cancel_percent": try_divide(100.0 * col("failed"), "rides"),
        **{name: col(name) for name in ("revenue", "distance")},
        "value_per_km": try_divide("revenue", "distance"),
    }
    return all_days.select(
        "date", *(zeroifnull(metric).alias(name) for name, metric in metrics.items())
    )


def compute_weekly_demand(facts: DataFrame, year: int = DEFAULT_YEAR) -> DataFrame:
    """Compute demand, completion rate, wait time and fare per kilometre by weekday, time of day and vehicle type."""
    rides = facts.withColumn("date", ride_date(year)).dropna(subset="date")
    demand_stats = rides.groupBy(
        dayofweek("date").alias("day_of_week"), "time_of_day", "vehicle_type"
    ).agg(
        day_name(F.min("date")).alias("day_name"),
        count("*").alias("rides"),
        avg(is_completed().cast("double")).alias("completed_share"),
        avg("avg_vtat").alias("avg_wait"),
        avg("avg_ctat").alias("avg_trip"),
        avg("fare_per_distance").alias("avg_fare_per_distance"),
    )
    weekday_cols = ["day_of_week", "day_name"]
    return demand_stats.select(
        *weekday_cols,
        *(name for name in demand_stats.columns if name not in weekday_cols)
    )


def rank_failure_reasons(facts: DataFrame) -> DataFrame:
    """Rank the reasons for failed rides by frequency within each failure type."""
    failure_structs = (
        when(
            is_flag_set(flag_col),
            struct(lit(failure_type).alias("kind"), col(reason_col).alias("reason")),
        )
        for failure_type, (flag_col, reason_col) in FAILURE_TYPE_COLUMNS.items()
    )
    failures = facts.select(inline(array(*failure_structs)), "avg_vtat").dropna(
        subset="kind"
    )
    reason_stats = failures.groupBy("kind", "reason").agg(
        count("*").alias("rides"), avg("avg_vtat").alias("avg_wait")
    )
    return rank_by_count(reason_stats, ["kind"], "rides", "reason_rank").select(
        "kind",
        "reason",
        "rides",
        (col("rides") / col("group_total")).alias("share"),
        "reason_rank",
        "avg_wait",
    )


def compute_wait_percentiles(facts: DataFrame) -> DataFrame:
    """Compute exact percentiles of vehicle wait time per pickup location and time of day."""
    percentiles = exact_percentiles(
        facts, ["pickup_location_key", "time_of_day"], "avg_vtat", WAIT_PERCENTILES
    )
    return percentiles.withColumnRenamed("values", "rides")

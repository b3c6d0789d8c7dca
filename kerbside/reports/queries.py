"""Reports exposed as named queries taking (spark, data_dir). Single-year reports also accept a ``year``."""

from pyspark.sql import DataFrame, SparkSession

from kerbside.functions.calendar import DEFAULT_YEAR
from kerbside.reports import customers, fleet, places, revenue, service
from kerbside.sources.lake import DataFolder


def revenue_by_month_payment(
    spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Return monthly revenue from completed rides by payment method, with each method's share."""
    data = DataFolder(spark, data_dir)
    return revenue.compute_monthly_revenue_by_payment(
        data.facts(), data.payments(), year=year
    )


def revenue_cube(
    spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Return revenue and distinct customers by quarter, vehicle type and time of day, with all subtotals."""
    return revenue.build_revenue_cube(DataFolder(spark, data_dir).facts(), year=year)


def location_revenue_trend(
    spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Return rolling seven-day revenue per pickup location, compared with the previous seven days."""
    return revenue.compute_weekly_trend(DataFolder(spark, data_dir).facts(), year=year)


def fare_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rides whose fare per kilometre exceeds four times the median for their vehicle type and time of day."""
    return revenue.overpriced_rides(DataFolder(spark, data_dir).facts())


def approx_fare_quantiles(
    spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Return the approximate median and upper quantiles of fares per month and vehicle type."""
    return revenue.estimate_fare_quantiles(
        DataFolder(spark, data_dir).facts(), year=year
    )


def daily_ride_kpis(
    spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Return the daily dashboard KPIs: rides, active customers and drivers, revenue and both alert metrics."""
    return service.compute_daily_kpis(DataFolder(spark, data_dir).facts(), year=year)


def demand_by_weekday_time_of_day(
    spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Return demand, completion rate, wait time and fare per kilometre by weekday, time of day and vehicle type."""
    return service.compute_weekly_demand(DataFolder(spark, data_dir).facts(), year=year)


def cancellation_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reasons for cancelled and incomplete rides, ranked by frequency."""
    return service.rank_failure_reasons(DataFolder(spark, data_dir).facts())


def wait_time_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return service levels as exact wait time percentiles per pickup location and time of day."""
    return service.compute_wait_percentiles(DataFolder(spark, data_dir).facts())


def top_routes(
    spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Return the ten busiest routes of each month, with location names, revenue and average trip time."""
    data = DataFolder(spark, data_dir)
    return places.find_busiest_routes(data.facts(), data.locations(), year=year)


def location_flow_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return arrivals, departures and net vehicle inflow per location and time of day."""
    data = DataFolder(spark, data_dir)
    return places.compute_flow_balance(data.facts(), data.locations())


def approx_frequent_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the heavy-hitter routes by share of bookings, excluding the long tail of rare addresses."""
    return places.find_frequent_routes(DataFolder(spark, data_dir).silver())


def customer_value(
    spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Return each customer's recency, frequency, spend, most frequent pickup location and rank."""
    data = DataFolder(spark, data_dir)
    return customers.compute_lifetime_value(data.facts(), data.customers(), year=year)


def customer_cohort_retention(
    spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Return monthly customer retention, with cohorts defined by the month of the first completed ride."""
    return customers.compute_cohort_retention(
        DataFolder(spark, data_dir).facts(), year=year
    )


def rebooking_after_cancellation(
    spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Return each cancelled ride with the customer's next completed ride, if it starts within 30 minutes."""
    return customers.find_rebookings(DataFolder(spark, data_dir).facts(), year=year)


def approx_active_customers(
    spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Return approximate 1-day, 7-day and 28-day active customer counts for every day of the year."""
    return customers.active_customers(DataFolder(spark, data_dir).facts(), year=year)


def driver_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each driver's rides, cancellations, revenue and rating, ranked within their vehicle type."""
    data = DataFolder(spark, data_dir)
    return fleet.build_driver_scorecard(data.facts(), data.drivers())


def driver_shifts(
    spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Return each driver's shifts, with first and last ride start times, ride counts and revenue."""
    return fleet.shifts(DataFolder(spark, data_dir).facts(), year=year)


def driver_overlapping_rides(
    spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Return pairs of completed rides by the same driver that overlap in time."""
    return fleet.find_overlapping_rides(DataFolder(spark, data_dir).facts(), year=year)


def dropoff_idle_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return vehicle idle time per drop-off location, and how often the next ride starts at that location."""
    return fleet.compute_idle_time(DataFolder(spark, data_dir).facts())


def fleet_peak_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return peak concurrent rides per day and vehicle type, for fleet sizing."""
    return fleet.compute_peak_load(DataFolder(spark, data_dir).facts())

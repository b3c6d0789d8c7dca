"""Fleet reports: driver scorecards, shifts, idle time, peak load and overlapping rides."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    date_from_unix_date,
    least,
    lit,
    pmod,
    struct,
    try_add,
    when,
)

from kerbside.functions.calendar import UNBOUNDED_CALENDAR, DEFAULT_YEAR, Calendar
from kerbside.functions.clock import (
    DAY,
    HOUR,
    MINUTE,
    to_epoch_second,
    from_epoch_second,
)
from kerbside.functions.rides import (
    completed_measure_or_zero,
    is_completed,
    is_flag_set,
    part_of_day,
)
from kerbside.operators.joins import with_lookup_value
from kerbside.operators.ranking import rank_by_count
from kerbside.operators.timelines import (
    compute_daily_peak_concurrency,
    asof_join_forward,
    find_overlapping_intervals,
    sessionize,
)


def build_driver_scorecard(facts: DataFrame, drivers: DataFrame) -> DataFrame:
    """Aggregate rides, cancellations, revenue and rating per driver, ranked by completed rides within vehicle type."""
    cancelled_count = count_if(is_flag_set("cancelled_rides_by_driver"))
    driver_stats = (
        facts.dropna(subset="driver_id")
        .groupBy("driver_id")
        .agg(
            count("*").alias("rides"),
            count_if(is_completed()).alias("completed"),
            cancelled_count.alias("cancelled"),
            (100.0 * cancelled_count / count("*")).alias("cancel_percent"),
            F.sum(completed_measure_or_zero("booking_value")).alias("revenue"),
            avg("driver_ratings").alias("avg_rating"),
        )
    )
    enriched = with_lookup_value(
        driver_stats,
        "driver_id",
        drivers.select("driver_id", "vehicle_type"),
        "vehicle_type",
    )
    ranked = rank_by_count(enriched, ["vehicle_type"], "completed", "fleet_rank")
    return ranked.select(
        "driver_id", "vehicle_type", *driver_stats.columns[1:], "fleet_rank"
    )


def _get_rides_with_start(facts: DataFrame, calendar: Calendar) -> DataFrame:
    start = to_epoch_second(calendar.date(col("date_key")), col("time"))
    return facts.withColumn("start", start).dropna(subset="start")


def shifts(
    facts: DataFrame, break_seconds: int = 2 * HOUR, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Sessionize each driver's rides into shifts, splitting where consecutive starts are over ``break_seconds`` apart."""
    measures = {
        "rides": lit(1),
        "completed": is_completed().cast("int"),
        "revenue": completed_measure_or_zero("booking_value"),
    }
    rides = (
        _get_rides_with_start(facts, Calendar.of_year(year))
        .dropna(subset="driver_id")
        .withColumns(measures)
    )
    return sessionize(
        rides, ["driver_id"], "start", break_seconds, dict.fromkeys(measures, F.sum)
    ).select(
        "driver_id",
        from_epoch_second(col("first_at")).alias("shift_start"),
        from_epoch_second(col("last_at")).alias("last_start"),
        *measures,
    )


def _get_completed_trips(facts: DataFrame, calendar: Calendar) -> DataFrame:
    """Return completed rides with ``start`` and a rounded duration in ``seconds`` (a double, null unless positive)."""
    duration_seconds = F.round(col("avg_ctat") * MINUTE)
    return _get_rides_with_start(facts.filter(is_completed()), calendar).withColumn(
        "seconds", when(duration_seconds > 0, duration_seconds)
    )


def _get_trips_with_end(facts: DataFrame) -> DataFrame:
    """Return completed trips from all years with their ``end``, dropping null or out-of-range durations such as infinity."""
    trips = _get_completed_trips(facts, UNBOUNDED_CALENDAR).filter(
        col("start") + col("seconds") < UNBOUNDED_CALENDAR.end_second
    )
    return trips.withColumn("end", try_add("start", col("seconds").try_cast("long")))


def find_overlapping_rides(facts: DataFrame, year: int = DEFAULT_YEAR) -> DataFrame:
    """Find pairs of completed rides by the same driver where the second starts before the first ends."""
    calendar = Calendar.of_year(year)
    start = col("start")
    duration_seconds = col("seconds")
    # Both rides in a pair start within the year, so clamping trips to the end of the year loses no pairs.
    end = when(
        duration_seconds.isNotNull(),
        least(start + duration_seconds, lit(calendar.end_second)),
    ).cast("long")
    trips = (
        _get_completed_trips(facts, calendar)
        .dropna(subset="driver_id")
        .withColumn("end", end)
    )
    pairs = find_overlapping_intervals(trips, "driver_id", "booking_id", "start", "end")
    return pairs.withColumnsRenamed(
        {"first_label": "first_booking_id", "second_label": "second_booking_id"}
    )


def compute_idle_time(facts: DataFrame, long_wait_seconds: int = 2 * HOUR) -> DataFrame:
    """Compute driver idle time until the next booking, by drop-off location and time of day, across all years.

    Of the completed ``rides``, ``followed`` counts those whose driver has a booking at or after the
    drop-off, and ``followed_there`` those where that booking starts at the drop-off location, with no
    repositioning. ``avg_idle_minutes`` averages all the waits. ``long_waits`` counts those longer than
    ``long_wait_seconds``, which often mark the end of a shift, and ``avg_short_minutes`` averages the rest.
    """
    facts = facts.dropna(subset="driver_id")
    dropoffs = _get_trips_with_end(facts).select(
        "driver_id", col("end").alias("at"), "drop_location_key"
    )
    bookings = _get_rides_with_start(facts, UNBOUNDED_CALENDAR).select(
        "driver_id",
        col("start").alias("at"),
        struct("booking_id", "pickup_location_key").alias("booking"),
    )
    joined = asof_join_forward(dropoffs, bookings, "driver_id", "at", "booking")
    idle_seconds = col("gap_seconds")
    return joined.groupBy(
        "drop_location_key", part_of_day(pmod("at", DAY)).alias("time_of_day")
    ).agg(
        count("*").alias("rides"),
        count(idle_seconds).alias("followed"),
        count_if(
            col("next_label.pickup_location_key") == col("drop_location_key")
        ).alias("followed_there"),
        (avg(idle_seconds) / MINUTE).alias("avg_idle_minutes"),
        count_if(idle_seconds > long_wait_seconds).alias("long_waits"),
        (avg(when(idle_seconds <= long_wait_seconds, idle_seconds)) / MINUTE).alias(
            "avg_short_minutes"
        ),
    )


def compute_peak_load(facts: DataFrame) -> DataFrame:
    """Compute peak concurrent completed rides (the required fleet size) per day and vehicle type, across all years."""
    return compute_daily_peak_concurrency(
        _get_trips_with_end(facts), ["vehicle_type"], "start", "end"
    ).select(
        date_from_unix_date(col("day").cast("int")).alias("date"),
        "vehicle_type",
        col("spans").alias("rides"),
        (col("span_seconds") / HOUR).alias("ride_hours"),
        col("peak").alias("peak_rides"),
        from_epoch_second(col("peak_at")).alias("peak_at"),
    )

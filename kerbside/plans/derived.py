"""Gold tables derived from the facts: the daily summary, and each driver's vehicle history."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, unix_micros
from pyspark.sql.types import StructField, StructType

from kerbside.functions.calendar import DEFAULT_CALENDAR, Calendar
from kerbside.functions.clock import to_epoch_second, from_epoch_second
from kerbside.functions.rides import completed_measure_or_zero, is_completed
from kerbside.operators.joins import anti_join
from kerbside.operators.timelines import find_value_runs
from kerbside.schema import BIGINT, DOUBLE, INT, STRING, UTC_TIME, layout
from kerbside.session import cached
from kerbside.sources.lake import Lake
from kerbside.sources.storage import materialize
from kerbside.sources.tables import Table

_SUMMARY_KEY = ("date_key", "vehicle_type")
_SUMMARY_TOTALS = {
    "rides": BIGINT,
    "new_rides": BIGINT,
    "completed": BIGINT,
    "revenue": DOUBLE,
}
_SUMMARY_SCHEMA = layout(date_key=INT, vehicle_type=STRING, **_SUMMARY_TOTALS)
_HISTORY_SCHEMA = layout(
    driver_id=STRING,
    version=BIGINT,
    vehicle_type=STRING,
    valid_from=UTC_TIME,
    valid_to=UTC_TIME,
    rides=BIGINT,
)


def summary_table(lake: Lake) -> Table:
    """Return the daily summary table, with one row per day and vehicle type."""
    return Table(
        lake.spark, f"{lake.root}/gold/daily_summary", _SUMMARY_SCHEMA, _SUMMARY_KEY
    )


def _summarize(rides: DataFrame, *extra_keys: str, new: bool) -> DataFrame:
    return rides.groupBy(*_SUMMARY_KEY, *extra_keys).agg(
        count("*").alias("rides"),
        count_if(lit(new)).alias("new_rides"),
        count_if(is_completed()).alias("completed"),
        F.sum(completed_measure_or_zero("booking_value")).alias("revenue"),
    )


def _sum_partial_totals(partial_totals: DataFrame) -> DataFrame:
    return partial_totals.groupBy(*_SUMMARY_KEY).agg(
        *(F.sum(name).alias(name) for name in _SUMMARY_TOTALS)
    )


def _refresh_file_totals(
    facts: DataFrame, summary: Table, *, rebuild: bool = False
) -> DataFrame:
    """Refresh and return the per-file totals of the fact table, which are stored next to the summary.

    Data files are immutable: loads add files and updates replace them. So only files without stored
    totals are aggregated, and the totals of deleted files are dropped.
    """
    totals_table = Table(
        summary.spark,
        f"{summary.path}_by_file",
        StructType([*_SUMMARY_SCHEMA, StructField("file", STRING)]),
    )
    stored_totals = (
        totals_table.recovered().read(missing_ok=True).filter(lit(not rebuild))
    )
    file_path = col("_metadata.file_path").alias("file")
    modified_at = unix_micros(col("_metadata.file_modification_time"))
    files = materialize(
        facts.select(file_path, modified_at.alias("written")).distinct()
    )
    new_files = materialize(files.join(stored_totals, "file", "left_anti"))
    (min_modified_at,) = new_files.agg(F.min("written")).first()
    if (
        rebuild
        or min_modified_at is not None
        or not stored_totals.join(files, "file", "left_anti").isEmpty()
    ):
        rides = (
            facts.filter(modified_at >= lit(min_modified_at))
            .select("*", file_path)
            .join(new_files, "file", "left_semi")
        )
        totals_table.replace(
            stored_totals.join(files, "file", "left_semi").unionByName(
                _summarize(rides, "file", new=False)
            )
        )
    return totals_table.read(missing_ok=True).drop("file")


def build_summary(facts: DataFrame, summary: Table) -> None:
    """Fully rebuild the summary from the stored facts."""
    summary.overwrite(
        _sum_partial_totals(_refresh_file_totals(facts, summary, rebuild=True))
    )


def refresh_summary(
    facts: DataFrame,
    silver: DataFrame,
    summary: Table,
    calendar: Calendar = DEFAULT_CALENDAR,
) -> None:
    """Incrementally refresh the summary from the stored facts and the silver bookings not yet loaded into them.

    The latter are counted in ``new_rides``. The refresh is idempotent, and correct regardless of which
    loads and updates ran since the previous one.
    """
    pending_bookings = anti_join(silver, facts, ["booking_id"], null_is_value=False)
    pending_totals = _summarize(
        pending_bookings.withColumn("date_key", calendar.key(col("date"))), new=True
    )
    current_totals = materialize(
        _sum_partial_totals(
            _refresh_file_totals(facts, summary).unionByName(pending_totals)
        )
    )
    stale_rows = anti_join(
        summary.recovered().read(missing_ok=True), current_totals, _SUMMARY_KEY
    ).withColumn("rides", lit(0))
    with cached(
        summary.differences(current_totals).drop("merge_action").unionByName(stale_rows)
    ) as changes:
        summary.merge(changes, keep=col("rides") > 0)


def history_table(lake: Lake) -> Table:
    """Return the driver history table (SCD Type 2), with one row per driver and period in one vehicle type."""
    return Table(
        lake.spark,
        f"{lake.root}/gold/dim_driver_history",
        _HISTORY_SCHEMA,
        ("driver_id", "version"),
    )


def build_vehicle_history(
    facts: DataFrame, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Return each driver's runs of consecutive rides in one vehicle type. The current run has a null ``valid_to``."""
    start_time = to_epoch_second(calendar.date(col("date_key")), col("time"))
    rides = facts.select(
        "driver_id", "vehicle_type", "booking_id", start_time.alias("start")
    ).dropna()
    runs = find_value_runs(
        rides, key="driver_id", value="vehicle_type", at="start", tie_break="booking_id"
    )
    return runs.select(
        "driver_id",
        col("run").alias("version"),
        "vehicle_type",
        from_epoch_second(col("first_at")).alias("valid_from"),
        from_epoch_second(col("next_at")).alias("valid_to"),
        col("rows").alias("rides"),
    )

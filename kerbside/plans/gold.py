"""The gold layer: silver modelled as a star schema with one fact table and five dimensions."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from kerbside.functions.calendar import DEFAULT_CALENDAR, Calendar
from kerbside.functions.rides import fare_per_distance, time_of_day
from kerbside.operators.keys import find_key_overrides, with_surrogate_key
from kerbside.plans import dimensions
from kerbside.session import run_concurrently
from kerbside.sources.lake import Lake
from kerbside.sources.storage import materialize, temporary_scratch


class StarLoad:
    """A load of silver bookings into the star schema, written in two phases: facts, then dimensions.

    The constructor computes all new dimension members, which reads every stored dimension, so an
    unreadable one fails the load before anything is appended. Keys depend only on the bookings and
    the stored dimensions, so a load interrupted between the phases can be completed by rerunning it.

    Silver is not cached. Customers need a single-column scan; drivers, locations and payment methods
    share a second scan.
    """

    def __init__(
        self, silver: DataFrame, lake: Lake, calendar: Calendar = DEFAULT_CALENDAR
    ):
        self._silver = silver = silver.toDF(*map(str.lower, silver.columns))
        self._lake = lake
        self._calendar = calendar
        self._customers, usage = run_concurrently(
            lake.spark,
            lambda: materialize(
                dimensions.find_new_customers(silver, lake.dim_customer)
            ),
            lambda: dimensions.count_usage(silver),
        )
        self._drivers, self._locations, self._payments = run_concurrently(
            lake.spark,
            lambda: materialize(
                dimensions.find_new_drivers(
                    usage.drivers, lake.dim_driver, counted=True
                )
            ),
            lambda: dimensions.build_location_members(
                usage.locations, lake.dim_location
            ),
            lambda: dimensions.build_payment_members(
                usage.payments, lake.dim_payment, counted=True
            ),
        )

    def facts(self, subset: DataFrame | None = None) -> DataFrame:
        """Build fact rows for all bookings in the load, or for a ``subset``, including those already stored."""
        location_overrides, payment_overrides = run_concurrently(
            self._lake.spark,
            lambda: find_key_overrides(self._locations.all),
            lambda: find_key_overrides(self._payments.all),
        )
        rides = self._silver if subset is None else subset
        rides = with_surrogate_key(
            rides, "pickup_location", "pickup_location_key", location_overrides
        )
        rides = with_surrogate_key(
            rides, "drop_location", "drop_location_key", location_overrides
        )
        rides = with_surrogate_key(
            rides, "payment_method", "payment_key", payment_overrides
        )
        derived_columns = {
            "date_key": self._calendar.key(col("date")),
            "time_of_day": time_of_day(col("time")),
            "fare_per_distance": fare_per_distance(),
        }
        return rides.withColumns(derived_columns).select(
            *self._lake.fact_rides.schema.names
        )

    def write_facts(self, subset: DataFrame | None = None) -> None:
        """Append the rows from ``facts`` that are not yet in the fact table."""
        self._lake.fact_rides.append_new(self.facts(subset))

    def write_dimensions(self, *, only_add: bool = False) -> None:
        """Append new customers, drivers and locations, and overwrite the payment and date dimensions.

        Overwriting is correct only when loading all of silver. With ``only_add``, all writes are append-only.
        """
        lake = self._lake
        days = self._calendar.days(self._lake.spark)
        writes = [
            lambda: lake.dim_customer.append_if_any(self._customers),
            lambda: lake.dim_driver.append_if_any(self._drivers),
            lambda: lake.dim_location.append_if_any(self._locations.new),
        ]
        if only_add:
            writes.append(lambda: lake.dim_payment.append_if_any(self._payments.new))
            writes.append(
                lambda: lake.dim_date.append_if_any(lake.dim_date.unseen(days))
            )
        else:
            writes.append(lambda: lake.dim_payment.replace(self._payments.used))
            writes.append(lambda: lake.dim_date.overwrite(days))
        run_concurrently(lake.spark, *writes)


def load_gold(
    silver: DataFrame,
    lake: Lake,
    calendar: Calendar = DEFAULT_CALENDAR,
    recent: DataFrame | None = None,
) -> None:
    """Load all of silver into the star schema. Existing facts are never updated, and the load is idempotent.

    ``recent`` is an optional subset of silver that must contain every booking not yet loaded.
    """
    with temporary_scratch():
        load = StarLoad(silver, lake, calendar)
        load.write_facts(recent)
        load.write_dimensions()


def update_gold(lake: Lake, calendar: Calendar = DEFAULT_CALENDAR) -> None:
    """Load the lake's silver table into gold. Full rows are read only from files that are not yet loaded."""
    silver = lake.silver.recovered().read()
    load_gold(
        silver,
        lake,
        calendar,
        recent=lake.fact_rides.skip_loaded_files(silver, col("booking_id")),
    )


def append_to_gold(
    bookings: DataFrame, lake: Lake, calendar: Calendar = DEFAULT_CALENDAR
) -> None:
    """Idempotently load a subset of silver's bookings, such as those added since the last load."""
    with temporary_scratch():
        load = StarLoad(bookings, lake, calendar)
        lake.fact_rides.append(lake.fact_rides.unseen_in_batch(load.facts()))
        load.write_dimensions(only_add=True)


def upsert_gold(
    silver: DataFrame, lake: Lake, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Upsert silver into the fact table. Unlike ``load_gold``, this also updates corrected bookings.

    Facts missing from silver are retained. Returns ``booking_id`` and ``merge_action`` (inserted or
    updated) for the facts that changed.
    """
    load = StarLoad(silver, lake, calendar)
    changes = materialize(lake.fact_rides.differences(load.facts()))
    lake.fact_rides.merge(changes)
    load.write_dimensions(only_add=True)
    return changes.select("booking_id", "merge_action")

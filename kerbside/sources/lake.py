"""Data lake table definitions and read-only access to a directory of ride data."""

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, posexplode
from pyspark.sql.types import StructType

from kerbside import schema
from kerbside.functions.calendar import DEFAULT_CALENDAR
from kerbside.sources import storage
from kerbside.sources.log import FileLog
from kerbside.sources.tables import Table

BY_MONTH_AND_DAY = ("month", "day")
BY_YEAR_MONTH_AND_DAY = ("year", "month", "day")
BY_DATE_KEY = ("date_key",)


def silver_table(
    spark: SparkSession, path: str, partition_by: tuple[str, ...] = BY_MONTH_AND_DAY
) -> Table:
    """Return the silver table of cleaned bookings, with one row per booking ID."""
    return Table(
        spark, path, schema.SILVER, ("booking_id",), partition_by, key_has_nulls=False
    )


class Lake:
    """Eight tables under one root (``bronze``, ``silver`` and the ``gold`` star schema), alongside the raw ``requests``.

    A large lake should partition silver with ``BY_YEAR_MONTH_AND_DAY`` and the fact table with ``BY_DATE_KEY``,
    so that queries benefit from partition pruning and corrections rewrite only the affected daily partitions.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        silver_partitions: tuple[str, ...] = BY_MONTH_AND_DAY,
        fact_partitions: tuple[str, ...] = (),
    ):
        self.spark = spark
        self.root = root = root.rstrip("/")
        self.requests_path = f"{root}/requests"
        self.erased_customers = Table(
            spark, f"{root}/erased_customers", schema.ERASED_CUSTOMERS, ("customer_id",)
        )
        self._field_list = Table(spark, f"{root}/added_fields", schema.ADDED_FIELDS)
        self.bronze = Table(spark, f"{root}/bronze", schema.BRONZE, ("booking_id",))
        self.silver = silver_table(spark, f"{root}/silver", silver_partitions)
        self.added_fields: tuple[str, ...] = ()
        if storage.exists(spark, self._field_list.path):
            self._widen(
                [field for _, field in sorted(self._field_list.read().collect())]
            )
        gold_path = f"{root}/gold"
        self.fact_rides = Table(
            spark,
            f"{gold_path}/fact_rides",
            schema.FACT_RIDES,
            ("booking_id",),
            fact_partitions,
            key_has_nulls=False,
        )
        self.dim_customer = Table(
            spark, f"{gold_path}/dim_customer", schema.DIM_CUSTOMER, ("customer_id",)
        )
        self.dim_driver = Table(
            spark, f"{gold_path}/dim_driver", schema.DIM_DRIVER, ("driver_id",)
        )
        self.dim_location = Table(
            spark, f"{gold_path}/dim_location", schema.DIM_LOCATION, ("location",)
        )
        self.dim_payment = Table(
            spark, f"{gold_path}/dim_payment", schema.DIM_PAYMENT, ("payment_method",)
        )
        self.dim_date = Table(
            spark, f"{gold_path}/dim_date", schema.DIM_DATE, ("date",)
        )

    @classmethod
    def scratch(
        cls, spark: SparkSession, fact_partitions: tuple[str, ...] = ()
    ) -> "Lake":
        """Create an empty lake in shared scratch space, kept for the lifetime of the application."""
        return cls(
            spark,
            storage.create_scratch_dir(spark, "lake"),
            fact_partitions=fact_partitions,
        )

    def add_fields(self, fields: Sequence[str]) -> None:
        """Evolve the bronze and silver schemas by permanently adding a string column per message field. Idempotent."""
        new_fields = [
            field for field in dict.fromkeys(fields) if field not in self.added_fields
        ]
        column_names = [
            *self.silver.schema.names,
            *schema.LOG.names,
            *map(str.lower, new_fields),
        ]
        if len(set(column_names)) < len(column_names) or not all(
            re.fullmatch(r"[A-Za-z]\w*", field, re.ASCII) for field in new_fields
        ):
            raise ValueError(
                f"{', '.join(new_fields)} must be plain names that no column has yet"
            )
        if new_fields:
            field_rows = self.spark.range(1, numPartitions=1).select(
                posexplode(lit(new_fields)).alias("position", "field")
            )
            self._field_list.append(
                field_rows.withColumn(
                    "position", col("position") + len(self.added_fields)
                )
            )
            self._widen(new_fields)

    def _widen(self, fields: Sequence[str]) -> None:
        column_names = [field.lower() for field in fields]
        self.bronze, self.silver = self.bronze.with_text_columns(
            column_names
        ), self.silver.with_text_columns(column_names)
        self.added_fields += tuple(fields)

    def recovered(self) -> "Lake":
        """Complete any table swap left unfinished by an interrupted job, and return the lake."""
        for table in self.tables.values():
            table.recovered()
        return self

    @property
    def star(self) -> dict[str, Table]:
        """The fact table and its five dimension tables, keyed by name."""
        return {
            "fact_rides": self.fact_rides,
            "dim_customer": self.dim_customer,
            "dim_driver": self.dim_driver,
            "dim_location": self.dim_location,
            "dim_payment": self.dim_payment,
            "dim_date": self.dim_date,
        }

    @property
    def tables(self) -> dict[str, Table]:
        """All tables keyed by name, in load order."""
        return {"bronze": self.bronze, "silver": self.silver, **self.star}


class DataFolder:
    """Read-only input for the named queries.

    The directory is either a lake or a lake export: ``ride_requests``, ``ride_log``,
    ``bronze_rides``, ``silver_rides``, ``gold_rides``, ``gold_customers``, ``gold_drivers``,
    ``gold_locations`` and ``gold_payments``, each a file or directory ending in ``.parquet``.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        self._spark = spark
        self._lake = Lake(spark, data_dir)

    def requests_path(self) -> str:
        """Return the path to the raw request bodies."""
        return self._find("ride_requests", self._lake.requests_path)

    def requests(self) -> DataFrame:
        """Read the raw, unvalidated request bodies."""
        return self._read(self.requests_path(), schema.REQUESTS)

    def log(self) -> FileLog:
        """Return the event log."""
        return FileLog(self._find("ride_log", f"{self._lake.root}/log"))

    def messages(self) -> DataFrame:
        """Read all messages from the event log."""
        return self.log().read(self._spark)

    def bronze(self) -> DataFrame:
        """Read the decoded messages as string columns, including duplicates."""
        return self._read(
            self._find("bronze_rides", self._lake.bronze.path), schema.BRONZE
        )

    def silver(self) -> DataFrame:
        """Read the cleaned bookings."""
        return self._layer("silver_rides", self._lake.silver)

    def facts(self) -> DataFrame:
        """Read the fact table."""
        return self._layer("gold_rides", self._lake.fact_rides)

    def customers(self) -> DataFrame:
        """Read the customer dimension."""
        return self._layer("gold_customers", self._lake.dim_customer)

    def drivers(self) -> DataFrame:
        """Read the driver dimension."""
        return self._layer("gold_drivers", self._lake.dim_driver)

    def locations(self) -> DataFrame:
        """Read the location dimension."""
        return self._layer("gold_locations", self._lake.dim_location)

    def payments(self) -> DataFrame:
        """Read the payment dimension."""
        return self._layer("gold_payments", self._lake.dim_payment)

    def dates(self) -> DataFrame:
        """Read the date dimension, or generate it if it is missing, as it is in exports."""
        if storage.exists(self._spark, self._lake.dim_date.path):
            return self._lake.dim_date.read()
        return DEFAULT_CALENDAR.days(self._spark)

    def star(self) -> dict[str, DataFrame]:
        """Read the fact table and its five dimension tables, keyed by name."""
        return {
            "fact_rides": self.facts(),
            "dim_customer": self.customers(),
            "dim_driver": self.drivers(),
            "dim_location": self.locations(),
            "dim_payment": self.payments(),
            "dim_date": self.dates(),
        }

    def _find(self, export_name: str, lake_path: str) -> str:
        export_path = f"{self._lake.root}/{export_name}.parquet"
        return export_path if storage.exists(self._spark, export_path) else lake_path

    def _layer(self, export_name: str, table: Table) -> DataFrame:
        return self._read(self._find(export_name, table.path), table.schema)

    def _read(self, path: str, table_schema: StructType) -> DataFrame:
        return Table(self._spark, path, table_schema).read()

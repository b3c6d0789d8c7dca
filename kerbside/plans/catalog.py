"""SQL access to the star schema."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from kerbside.operators.joins import with_lookup_value
from kerbside.schema import FOREIGN_KEYS
from kerbside.sources.lake import Lake

RIDE_DETAILS_VIEW = "ride_details"

# Maps each column added by the denormalized view to its foreign key and dimension attribute.
_DIMENSION_ATTRIBUTES = {
    "pickup_location": ("pickup_location_key", "location"),
    "drop_location": ("drop_location_key", "location"),
    "payment_method": ("payment_key", "payment_method"),
    "driver_vehicle_type": ("driver_id", "vehicle_type"),
    "customer_name": ("customer_id", "customer_name"),
}


def ride_details(star_tables: Mapping[str, DataFrame]) -> DataFrame:
    """Denormalize the star schema to one row per fact, with the attributes of all its dimensions."""
    rides = star_tables["fact_rides"].join(star_tables["dim_date"], "date_key", "left")
    for output_col, (foreign_key, attribute) in _DIMENSION_ATTRIBUTES.items():
        dimension, key = FOREIGN_KEYS[foreign_key]
        rides = with_lookup_value(
            rides,
            foreign_key,
            star_tables[dimension].select(key, attribute),
            output_col,
        )
    return rides


def register_views(star_tables: Mapping[str, DataFrame]) -> None:
    """Register the six tables and the denormalized ``ride_details`` as temporary views in this session."""
    for name, df in {
        **star_tables,
        RIDE_DETAILS_VIEW: ride_details(star_tables),
    }.items():
        df.createOrReplaceTempView(name)


def register_tables(lake: Lake, database: str) -> None:
    """Register the star schema in the catalog as external tables, for other sessions and SQL engines.

    Run it again after a load that added partitions.
    """
    catalog = lake.spark.catalog
    lake.spark.sql(
        "CREATE DATABASE IF NOT EXISTS IDENTIFIER(:name)", {"name": database}
    )
    for name, table in lake.star.items():
        qualified_name = f"{database}.{name}"
        if not catalog.tableExists(qualified_name):
            # Spark discovers a directory's partition columns only when it infers the whole schema.
            catalog.createTable(
                qualified_name,
                table.path,
                "parquet",
                None if table.partition_by else table.schema,
            )
        if table.partition_by:
            catalog.recoverPartitions(qualified_name)
        catalog.refreshTable(qualified_name)

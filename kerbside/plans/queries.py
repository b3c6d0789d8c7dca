"""The batch jobs, exposed as named queries that take (spark, data_dir).

Each query runs the real job on a scratch lake or log, seeded with a copy of the stored layer if
there is one, and returns the job's output. The data folder is never modified, so these are
dry runs: they show what a job would do to it.
"""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    from_json,
    isnull,
    lit,
    map_from_arrays,
    map_values,
    size,
    trim,
    zeroifnull,
)

from kerbside.audits.layers import profile_keys, count_table_rows
from kerbside.audits.log import get_quarantine_table, get_rejected_messages
from kerbside.audits.star import dangling_facts
from kerbside.functions.calendar import DEFAULT_CALENDAR
from kerbside.operators.joins import join_on_key, with_lookup_value
from kerbside.plans import catalog, derived, dimensions
from kerbside.plans.bronze import compact_bronze, replay_log
from kerbside.plans.chain import Retry, build_layer_steps, run_batch_pipeline, run_steps
from kerbside.plans.gold import StarLoad, load_gold, upsert_gold
from kerbside.plans.publish import publish_requests, republish_rides
from kerbside.plans.redrive import redrive_quarantine, redriven_table
from kerbside.plans.silver import (
    apply_corrections,
    backfill_fields,
    load_silver,
    repartition_silver,
    update_silver,
    filter_valid_rides,
    summarize_yearly_partitions,
)
from kerbside.schema import FACT_RIDES, INT, RIDE_COLUMNS, STRING, layout
from kerbside.session import run_concurrently, session_settings
from kerbside.sources.lake import (
    BY_DATE_KEY,
    BY_YEAR_MONTH_AND_DAY,
    DataFolder,
    Lake,
    silver_table,
)
from kerbside.sources.log import FileLog
from kerbside.sources.messages import decode_typed, decode_payload
from kerbside.sources.storage import materialize, create_scratch_dir
from kerbside.sources.tables import Table

IMMEDIATE_RETRY = Retry(wait_seconds=0)
NEW_FIELDS = ("App_Version", "Shared", "Stops")
# Only Spark's V2 Parquet source supports pushing a count down to the file footers.
_FOOTER_COUNT_SETTINGS = {
    "spark.sql.sources.useV1SourceList": "",
    "spark.sql.parquet.aggregatePushdown": "true",
}


def _create_scratch_lake(
    spark: SparkSession, fact_partitions: tuple[str, ...] = (), **contents: DataFrame
) -> Lake:
    """Create a scratch lake and seed the named tables with the given rows."""
    lake = Lake.scratch(spark, fact_partitions)
    run_concurrently(
        spark, *(partial(lake.tables[name].append, df) for name, df in contents.items())
    )
    return lake


def _read_stored_star(data: DataFolder) -> dict[str, DataFrame]:
    return {name: df for name, df in data.star().items() if name != "dim_date"}


def _read_tables(tables: Mapping[str, Table]) -> dict[str, DataFrame]:
    return {name: table.read() for name, table in tables.items()}


def _snapshot_row_counts(
    spark: SparkSession, tables: Mapping[str, Table], column: str
) -> DataFrame:
    """Count each table's rows from its Parquet footers. Runs eagerly because a later load replaces some files."""
    with session_settings(spark, _FOOTER_COUNT_SETTINGS):
        return materialize(count_table_rows(_read_tables(tables), column))


def _append_and_read_new(table: Table, df: DataFrame) -> DataFrame:
    files_before = table.files()
    table.append(df)
    return table.read_since(files_before)


def _with_dimension_names(facts: DataFrame, lake: Lake) -> DataFrame:
    """Add location and payment method names to the facts by looking up their keys in the stored dimensions."""
    locations = lake.dim_location.read()
    payments = lake.dim_payment.read()
    enriched = with_lookup_value(
        facts, "pickup_location_key", locations, "pickup_location"
    )
    enriched = with_lookup_value(
        enriched, "drop_location_key", locations, "drop_location"
    )
    enriched = with_lookup_value(enriched, "payment_key", payments, "payment_method")
    extra_columns = facts.columns[len(FACT_RIDES) :]
    return enriched.select(
        *FACT_RIDES.names,
        "pickup_location",
        "drop_location",
        "payment_method",
        *extra_columns,
    )


def _with_merge_actions(df: DataFrame, actions: DataFrame) -> DataFrame:
    return df.join(actions, "booking_id", "left").fillna({"merge_action": "unchanged"})


def publish_ride_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the request bodies that are valid JSON to a log, and return a status for each request."""
    return publish_requests(
        DataFolder(spark, data_dir).requests(), FileLog.scratch(spark)
    )


def republish_silver_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append silver's bookings to a log as messages, and return the contents of each published message."""
    log = FileLog.scratch(spark)
    republish_rides(DataFolder(spark, data_dir).silver(), log)
    message = decode_payload()
    fields = col("fields")
    published = log.read(spark).withColumns(
        {"message": message, "fields": from_json(message, "map<string, string>")}
    )
    return published.select(
        fields["Booking_ID"].alias("booking_id"),
        "message",
        fields["Date"].alias("sent_date"),
        fields["Booking_Value"].cast("double").alias("booking_value"),
        size(fields).alias("field_count"),
        size(F.filter(map_values(fields), isnull)).alias("null_fields"),
    )


def decode_typed_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode every log message with the typed schema that the alert stream uses."""
    return decode_typed(DataFolder(spark, data_dir).messages())


def validate_typed_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the typed messages that have a booking id and no negative fare or distance."""
    return filter_valid_rides(decode_typed_messages(spark, data_dir)).drop("log_time")


def bronze_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the whole log into an empty bronze layer."""
    lake = Lake.scratch(spark)
    replay_log(DataFolder(spark, data_dir).log(), lake)
    return lake.bronze.read()


def quarantine_redrive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine rejected log messages, republish the recoverable rides, and return each message's outcome."""
    lake = Lake.scratch(spark)
    quarantine = get_quarantine_table(lake)
    quarantine.append_new(get_rejected_messages(DataFolder(spark, data_dir).messages()))
    redrive_quarantine(lake, FileLog.scratch(spark))
    outcomes = quarantine.read().join(
        redriven_table(lake).read(), list(quarantine.key), "left"
    )
    return outcomes.select(
        *quarantine.key, "record_index", "reason", "booking_id", "message"
    )


def bronze_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate bronze, and return each distinct row with its original number of copies."""
    uncompacted = DataFolder(spark, data_dir).bronze()
    bronze = _create_scratch_lake(spark, bronze=uncompacted).bronze
    duplicate_counts = compact_bronze(bronze, report_repeats=True).withColumnRenamed(
        "_copies", "copies"
    )
    return join_on_key(bronze.read(), duplicate_counts, RIDE_COLUMNS, "left").fillna(
        {"copies": 1}
    )


def silver_first_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and deduplicate bronze into an empty silver layer."""
    silver = Lake.scratch(spark).silver
    load_silver(DataFolder(spark, data_dir).bronze(), silver)
    return silver.read()


def silver_incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load bronze into the stored silver layer; ``is_new`` marks the appended bookings."""
    data = DataFolder(spark, data_dir)
    silver = _create_scratch_lake(spark, silver=data.silver()).silver
    files_before = silver.files()
    load_silver(data.bronze(), silver)
    return silver.read_since(files_before)


def silver_upsert_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each booking's latest message into silver; ``merge_action`` gives the outcome for each row."""
    data = DataFolder(spark, data_dir)
    lake = _create_scratch_lake(spark, silver=data.silver())
    actions = apply_corrections(data.messages(), lake)
    return _with_merge_actions(lake.silver.read(), actions)


def new_field_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the log into the stored silver layer, then add three new message fields and backfill them from the log."""
    data = DataFolder(spark, data_dir)
    lake = _create_scratch_lake(spark, silver=data.silver())
    replay_log(data.log(), lake)
    update_silver(lake)
    backfill_fields(data.log(), lake, NEW_FIELDS)
    return lake.silver.read()


def silver_relayout_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repartition silver from month/day, which mixes years, to year/month/day, and summarize the new partitions."""
    lake = _create_scratch_lake(spark, silver=DataFolder(spark, data_dir).silver())
    silver_by_year = silver_table(
        spark, f"{lake.root}/silver_by_year", BY_YEAR_MONTH_AND_DAY
    )
    repartition_silver(lake.silver, silver_by_year)
    return summarize_yearly_partitions(silver_by_year.read())


def gold_first_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the star schema from silver in an empty gold layer, and return the facts with their dimension names."""
    lake = Lake.scratch(spark)
    load_gold(DataFolder(spark, data_dir).silver(), lake)
    return _with_dimension_names(lake.fact_rides.read(), lake)


def gold_incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load silver into the stored star schema; ``is_new`` marks the appended facts."""
    data = DataFolder(spark, data_dir)
    lake = _create_scratch_lake(spark, **_read_stored_star(data))
    files_before = lake.fact_rides.files()
    load_gold(data.silver(), lake)
    return _with_dimension_names(lake.fact_rides.read_since(files_before), lake)


def gold_upsert_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert silver, including corrected bookings, into the stored facts; ``merge_action`` gives each row's outcome."""
    data = DataFolder(spark, data_dir)
    lake = _create_scratch_lake(spark, BY_DATE_KEY, **_read_stored_star(data))
    actions = upsert_gold(data.silver(), lake)
    facts = _with_dimension_names(
        _with_merge_actions(lake.fact_rides.read(), actions), lake
    )
    return facts.drop("pickup_location_key", "drop_location_key", "payment_key")


def dim_member_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate dimensions and add missing customers and drivers; count rows and dangling facts before and after."""
    data = DataFolder(spark, data_dir)
    lake = _create_scratch_lake(spark, **_read_stored_star(data))
    dimensions.repair_dimensions(lake)

    def profile_dimensions(star: Mapping[str, DataFrame], suffix: str) -> DataFrame:
        dimension_dfs = {
            name: star[name]
            for name in ("dim_customer", "dim_driver", "dim_location", "dim_payment")
        }
        dangling_counts = dangling_facts(star).withColumnRenamed(
            "dangling_facts", f"dangling_facts_{suffix}"
        )
        return count_table_rows(dimension_dfs, f"rows_{suffix}").join(
            dangling_counts, "table_name"
        )

    return profile_dimensions(data.star(), "before").join(
        profile_dimensions(DataFolder(spark, lake.root).star(), "after"), "table_name"
    )


def dim_customer_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append new customers from silver to their dimension, each with a placeholder name."""
    data = DataFolder(spark, data_dir)
    dimension = _create_scratch_lake(spark, dim_customer=data.customers()).dim_customer
    return _append_and_read_new(
        dimension, dimensions.find_new_customers(data.silver(), dimension)
    )


def dim_driver_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append new drivers from silver to their dimension, each with their most frequent vehicle type."""
    data = DataFolder(spark, data_dir)
    dimension = _create_scratch_lake(spark, dim_driver=data.drivers()).dim_driver
    return _append_and_read_new(
        dimension, dimensions.find_new_drivers(data.silver(), dimension)
    )


def dim_location_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append new pickup and drop locations to their dimension, each with an unused surrogate key."""
    data = DataFolder(spark, data_dir)
    dimension = _create_scratch_lake(spark, dim_location=data.locations()).dim_location
    return _append_and_read_new(
        dimension, dimensions.build_location_members(data.silver(), dimension).new
    )


def dim_payment_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the payment dimension with the methods in silver; existing methods keep their keys."""
    data = DataFolder(spark, data_dir)
    dimension = _create_scratch_lake(spark, dim_payment=data.payments()).dim_payment
    members = dimensions.build_payment_members(data.silver(), dimension)
    dimension.replace(members.used)
    new_methods = members.new.select("payment_method", lit(True).alias("is_new"))
    return join_on_key(dimension.read(), new_methods, dimension.key, "left").fillna(
        {"is_new": False}
    )


def dim_date_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the date dimension, and return it with the number of silver bookings per day."""
    dimension = Lake.scratch(spark).dim_date
    dimension.overwrite(DEFAULT_CALENDAR.days(spark))
    booking_counts = DataFolder(spark, data_dir).silver().groupBy("date").count()
    days = dimension.read().join(booking_counts, "date", "left")
    return days.select(
        *dimension.schema.names, zeroifnull("count").alias("silver_bookings")
    )


def route_append_composite_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append new routes to a table with a composite (pickup, drop) key: first from silver, then from bronze."""
    data = DataFolder(spark, data_dir)
    key_columns = ("pickup_location", "drop_location")
    schema = layout(**dict.fromkeys(key_columns, STRING), added_by_load=INT)
    routes = Table(
        spark, f"{create_scratch_dir(spark, 'routes')}/routes", schema, key=key_columns
    )
    batches = data.silver().select(*key_columns), data.bronze().select(
        *(trim(name).alias(name) for name in key_columns)
    )
    for load_number, batch in enumerate(batches, start=1):
        routes.append(
            routes.unseen_keys(batch).withColumn("added_by_load", lit(load_number))
        )
    return routes.read()


def dim_driver_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the SCD Type 2 history of each driver's vehicle type as a gold table."""
    history = derived.history_table(Lake.scratch(spark))
    history.overwrite(
        derived.build_vehicle_history(DataFolder(spark, data_dir).facts())
    )
    return history.read()


def daily_summary_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the stored facts by day and vehicle type, then merge in silver's new bookings."""
    data = DataFolder(spark, data_dir)
    summary = derived.summary_table(Lake.scratch(spark))
    derived.build_summary(data.facts(), summary)
    derived.refresh_summary(data.facts(), data.silver(), summary)
    return summary.read()


def star_catalog_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the star schema's tables as SQL views, and return each ride joined to its dimensions."""
    catalog.register_views(DataFolder(spark, data_dir).star())
    return spark.sql(f"""
        SELECT booking_id, date, day_name, customer_name, driver_vehicle_type,
               pickup_location, drop_location, payment_method, booking_status, booking_value
        FROM {catalog.RIDE_DETAILS_VIEW}
        """)


def batch_chain_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the batch pipeline from the log into an empty lake, and count each table's rows and keys."""
    lake = Lake.scratch(spark)
    run_batch_pipeline(DataFolder(spark, data_dir).log(), lake, retry=IMMEDIATE_RETRY)
    return profile_keys(lake.tables)


def batch_chain_rerun(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the batch pipeline twice on the stored lake, counting rows before and after each run."""
    data = DataFolder(spark, data_dir)
    stored_dfs = {
        "bronze": data.bronze(),
        "silver": data.silver(),
        **_read_stored_star(data),
    }
    lake = _create_scratch_lake(spark, **stored_dfs)
    counts = _snapshot_row_counts(
        spark, {name: lake.tables[name] for name in stored_dfs}, "rows_before"
    )
    for column in ("rows_after_first", "rows_after_second"):
        run_batch_pipeline(data.log(), lake, retry=IMMEDIATE_RETRY)
        counts = counts.join(
            _snapshot_row_counts(spark, lake.tables, column), "table_name", "right"
        )
    return counts.fillna(0)


def batch_chain_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a failure in the gold step after the facts are written; one retry then completes the load."""
    lake = Lake.scratch(spark)
    steps = build_layer_steps(DataFolder(spark, data_dir).log(), lake)

    def fail_after_writing_facts() -> None:
        StarLoad(lake.silver.read(), lake).write_facts()
        raise InterruptedError(
            "recovery drill: stopping before the dimensions are written"
        )

    gold_attempts = iter([fail_after_writing_facts, steps["gold"]])
    attempts_by_step = run_steps(
        steps | {"gold": lambda: next(gold_attempts)()}, IMMEDIATE_RETRY
    )

    attempt_counts = [
        attempts_by_step["gold" if name in lake.star else name] for name in lake.tables
    ]
    attempts_by_table = map_from_arrays(lit(list(lake.tables)), lit(attempt_counts))
    table_dfs = _read_tables(lake.tables)
    counts = count_table_rows(table_dfs).select(
        "table_name",
        attempts_by_table[col("table_name")].alias("attempts"),
        "row_count",
    )
    return counts.join(dangling_facts(table_dfs), "table_name", "left")

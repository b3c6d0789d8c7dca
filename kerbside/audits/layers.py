"""Data-quality audits of bronze and silver, and cross-layer reconciliation."""

from collections.abc import Mapping
from functools import reduce
from itertools import starmap

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    btrim,
    coalesce,
    col,
    collate,
    concat_ws,
    count,
    count_distinct,
    count_if,
    explode,
    greatest,
    least,
    lit,
    struct,
    trim,
    try_divide,
    when,
    zeroifnull,
)

from kerbside.functions.cleaning import FIELD_RULES
from kerbside.functions.rides import is_completed, is_flag_set, time_of_day
from kerbside.operators.joins import fill_missing_labels
from kerbside.plans.silver import clean_values
from kerbside.schema import FLAG_COLUMNS, MEASURE_COLUMNS, RIDE_COLUMNS
from kerbside.sources.messages import decode_text
from kerbside.sources.storage import materialize
from kerbside.sources.tables import Table

LOWEST_RATING, HIGHEST_RATING = 1, 5

# Upper bounds of the buckets used to compare measures: narrow for ratings, wider for minutes and fares.
BAND_ENDS = (0, 1, 2, 3, 4, 5, 10, 20, 30, 50, 100, 200, 300, 500, 1000, 2000)


def profile_field_quality(bronze: DataFrame) -> DataFrame:
    """Count the values in each bronze column that are null, blank, padded or rejected by silver's rules."""
    raw, text = col("raw"), col("text")
    unpivoted = bronze.unpivot([], list(RIDE_COLUMNS), "column_name", "raw")
    # Grouping by value gives the exact distinct count, and evaluates the rules once per value.
    value_counts = unpivoted.groupBy("column_name", trim(raw).alias("text")).agg(
        count("*").alias("rows"),
        count_if(raw.startswith(" ") | raw.endswith(" ")).alias("padded"),
    )
    is_rejected = coalesce(
        *(
            when(col("column_name") == name, rule(text).isNull())
            for name, rule in FIELD_RULES.items()
        )
    )
    profile = value_counts.groupBy("column_name").agg(
        F.sum("rows").alias("total_rows"),
        F.sum(when(text.isNull(), col("rows"))).alias("null_values"),
        F.sum(when(text == "", col("rows"))).alias("blank_values"),
        F.sum(when(text != "", col("padded"))).alias("padded_values"),
        F.sum(when((text != "") & is_rejected, col("rows"))).alias("rejected_values"),
        count(text).alias("distinct_values"),
    )
    return fill_missing_labels(profile, "column_name", RIDE_COLUMNS)


def find_booking_conflicts(bronze: DataFrame) -> DataFrame:
    """Return bookings whose cleaned records conflict, making deduplication lossy, and the columns that differ."""

    def name_if_differing(name: str) -> Column:
        is_partly_null = count(name).between(1, count("*") - 1)
        return when(is_partly_null | (F.min(name) != F.max(name)), name)

    versions = clean_values(bronze).groupBy(*RIDE_COLUMNS).count()
    compared_columns = (name for name in RIDE_COLUMNS if name != "booking_id")
    bookings = versions.groupBy("booking_id").agg(
        F.sum("count").alias("copies"),
        count("*").alias("versions"),
        concat_ws(",", *map(name_if_differing, compared_columns)).alias(
            "differing_columns"
        ),
    )
    return bookings.filter(col("versions") > 1)


def find_status_inconsistencies(silver: DataFrame) -> DataFrame:
    """Return one row per booking and violated consistency rule, covering status, flags, fare and ratings."""
    completed = is_completed()
    flag_count = sum(is_flag_set(flag).cast("int") for flag in FLAG_COLUMNS)
    ratings = ("driver_ratings", "customer_rating")
    rules = {
        "completed_but_flagged": completed & (flag_count > 0),
        "several_flags": flag_count > 1,
        "completed_without_fare": completed & col("booking_value").isNull(),
        "completed_without_distance": completed & (zeroifnull("ride_distance") <= 0),
        "rating_out_of_range": (least(*ratings) < LOWEST_RATING)
        | (greatest(*ratings) > HIGHEST_RATING),
    }
    violated_rules = array(
        *(when(is_violated, name) for name, is_violated in rules.items())
    )
    violations = silver.select(
        "booking_id",
        explode(violated_rules).alias("rule_name"),
        "booking_status",
        "date",
    )
    return violations.filter(col("rule_name").isNotNull())


def find_location_name_variants(silver: DataFrame) -> DataFrame:
    """Return location names that differ from others only in case, surrounding whitespace or Unicode form.

    The star schema treats each variant as a separate location, which splits that location's metrics. Each
    row includes the variant's pickup and drop count (``uses``) and the location's most frequent spelling.
    """
    names = silver.select(
        explode(array("pickup_location", "drop_location")).alias("location")
    ).dropna()
    match_key = collate(btrim("location", lit(" \t\r\n")), "UNICODE_CI")
    spellings = materialize(
        names.groupBy("location").agg(count("*").alias("uses"))
    ).withColumn("place", match_key)
    places = spellings.groupBy("place").agg(
        count("*").alias("spellings"),
        F.min(struct(-col("uses"), "location"))["location"].alias("usual_spelling"),
    )
    places_with_variants = places.filter(col("spellings") > 1)
    return spellings.join(places_with_variants, "place").select(
        "location", "uses", "usual_spelling", "spellings"
    )


def reconcile_layers(
    messages: DataFrame, bronze: DataFrame, silver: DataFrame, facts: DataFrame
) -> DataFrame:
    """Count booking ids by the set of layers that contain them, shuffling the ids only once."""
    layers = {
        "log": decode_text(messages, ["booking_id"]).select(trim("booking_id")),
        "bronze": bronze.select(trim("booking_id")),
        "silver": silver.select("booking_id"),
        "gold": facts.select("booking_id"),
    }
    tagged_ids = (
        ids.toDF("booking_id").withColumn("layer", lit(name))
        for name, ids in layers.items()
    )
    all_ids = reduce(DataFrame.union, tagged_ids).filter(col("booking_id").isNotNull())
    rows_per_layer = all_ids.groupBy("booking_id").agg(
        *(count_if(col("layer") == name).alias(name) for name in layers)
    )
    return rows_per_layer.groupBy(
        *((col(name) > 0).alias(f"in_{name}") for name in layers)
    ).agg(
        count("*").alias("bookings"),
        F.sum(col("log") + col("bronze")).alias("raw_rows"),
        F.min("booking_id").alias("first_booking_id"),
    )


def compute_distribution_drift(silver: DataFrame, facts: DataFrame) -> DataFrame:
    """Compute the drift between silver and the stored facts for each status, vehicle, time and measure column.

    ``distance`` is the total variation distance between the two distributions, from 0 to 1. ``most_grown``
    is the value whose share increased most. Measures are bucketed and null counts as a value, so a producer
    that changes a unit or drops a field is detected. Returns no rows if either input is empty.
    """

    def bucketize(name: str) -> Column:
        buckets = (when(col(name) <= bound, f"up to {bound}") for bound in BAND_ENDS)
        return coalesce(
            *buckets, when(col(name).isNotNull(), f"over {BAND_ENDS[-1]}")
        ).alias(name)

    columns = [
        "booking_status",
        "vehicle_type",
        "time_of_day",
        *map(bucketize, MEASURE_COLUMNS),
    ]
    incoming = silver.withColumn("time_of_day", time_of_day(col("time")))
    combined = incoming.select(lit(True).alias("arriving"), *columns).union(
        facts.select(lit(False), *columns)
    )
    shares = (
        combined.unpivot("arriving", None, "column_name", "most_grown")
        .groupBy("column_name", "most_grown")
        .agg(
            try_divide(count_if("arriving"), lit(silver.count())).alias("silver_share"),
            try_divide(count_if(~col("arriving")), lit(facts.count())).alias(
                "gold_share"
            ),
        )
        .dropna(subset=["silver_share", "gold_share"])
    )
    share_delta = col("silver_share") - col("gold_share")
    drift = shares.groupBy("column_name").agg(
        (F.sum(F.abs(share_delta)) / 2).alias("distance"),
        F.max(struct(share_delta, "most_grown", "silver_share", "gold_share")).alias(
            "top"
        ),
    )
    return drift.select(
        "column_name",
        "distance",
        "top.most_grown",
        "top.silver_share",
        "top.gold_share",
    )


def count_table_rows(
    tables: Mapping[str, DataFrame], count_col: str = "row_count"
) -> DataFrame:
    """Return ``table_name`` and the row count of each table, without reading any column.

    Each table is counted separately so that Spark can push the count down to sources that support it.
    """
    counts = (
        df.select(lit(name).alias("table_name"), count("*").alias(count_col))
        for name, df in tables.items()
    )
    return fill_missing_labels(
        reduce(DataFrame.union, counts), "table_name", list(tables)
    )


def profile_keys(tables: Mapping[str, Table]) -> DataFrame:
    """Count each table's rows, distinct keys and null keys. Composite keys are not supported."""

    def read_keys(table_name: str, table: Table) -> DataFrame:
        key = col(*table.key).cast("string")
        return table.read(missing_ok=True).select(
            lit(table_name).alias("table_name"), key.alias("key")
        )

    profile = (
        reduce(DataFrame.union, starmap(read_keys, tables.items()))
        .groupBy("table_name")
        .agg(
            count("*").alias("row_count"),
            count_distinct("key").alias("distinct_keys"),
            count_if(col("key").isNull()).alias("null_keys"),
        )
    )
    return fill_missing_labels(profile, "table_name", list(tables))

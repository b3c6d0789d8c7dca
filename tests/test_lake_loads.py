"""Test the layer loads and batch pipeline: idempotency, existing rows, surrogate keys and failure handling."""

import datetime
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql.functions import col, lit, rand

from kerbside import schema
from kerbside.audits.star import dangling_facts, check_referential_integrity
from kerbside.functions.calendar import Calendar
from kerbside.functions.rides import PLACEHOLDER_NAMES
from kerbside.operators.keys import hash_surrogate_key
from kerbside.plans import catalog, chain, derived, dimensions, queries
from kerbside.plans.bronze import compact_bronze
from kerbside.plans.dimensions import repair_dimensions
from kerbside.plans.gold import (
    StarLoad,
    append_to_gold,
    load_gold,
    upsert_gold,
    update_gold,
)
from kerbside.plans.silver import apply_corrections, clean_bookings, load_silver
from kerbside.sources.lake import BY_DATE_KEY, DataFolder, Lake
from kerbside.sources.log import FileLog
from tests.support import (
    assert_rows,
    get_input_files,
    make_df,
    make_log_df,
    collect_dicts,
    run_reference_sql,
    stopping_after,
    with_read_counter,
    to_sorted_tuples,
)


def snapshot_tables(tables):
    return {name: to_sorted_tuples(table.read()) for name, table in tables.items()}


def split_stored_and_new(df):
    return (
        to_sorted_tuples(df.filter(col("is_new") == is_new).drop("is_new"))
        for is_new in (False, True)
    )


def collect_silver_values(data, *columns):
    return {value for row in data.silver().select(*columns).collect() for value in row}


@pytest.fixture
def data(spark, any_export):
    return DataFolder(spark, any_export)


@pytest.fixture
def awkward(spark, awkward_export):
    return DataFolder(spark, awkward_export)


def test_silver_load_is_idempotent_and_ignores_duplicates_and_row_order(awkward, lake):
    bronze_df = awkward.bronze()
    load_silver(bronze_df.union(bronze_df).orderBy(rand(1)), lake.silver)
    files = get_input_files(lake.silver)
    load_silver(bronze_df, lake.silver)
    assert_rows(lake.silver.read(), clean_bookings(bronze_df))
    assert get_input_files(lake.silver) == files
    assert Path(lake.silver.path, "month=3", "day=10").is_dir()


def test_bronze_compaction_deduplicates_without_changing_silver_output(awkward, lake):
    lake.bronze.append(awkward.bronze())
    compact_bronze(lake.bronze)
    assert_rows(lake.spark.read.parquet(lake.bronze.path), awkward.bronze().distinct())
    assert_rows(clean_bookings(lake.bronze.read()), clean_bookings(awkward.bronze()))


def test_duplicate_report_preserves_added_fields_and_does_not_persist_counts(
    spark, lake
):
    lake.add_fields(["Copies"])
    lake.bronze.append(
        make_df(
            spark,
            lake.bronze.schema,
            [{}, {}, {}, {"copies": "x"}, {"copies": "x"}, {"copies": ""}],
        )
    )
    duplicates_df = compact_bronze(lake.bronze, report_repeats=True)
    assert_rows(duplicates_df.select("copies", "_copies"), [(None, 3), ("x", 2)])
    written_df = spark.read.parquet(lake.bronze.path)
    assert written_df.schema == lake.bronze.schema
    assert_rows(written_df.select("copies"), [(None,), ("",), ("x",)])


def test_corrections_upsert_full_rows_idempotently(spark, lake):
    payloads = [
        {"Booking_ID": booking_id, "Date": f"0{day}-01-2024", "Driver_ID": "D"}
        for day, booking_id in enumerate("ab", start=1)
    ]
    assert_rows(
        apply_corrections(make_log_df(spark, enumerate(payloads)), lake),
        [("a", "inserted"), ("b", "inserted")],
    )

    log_df = make_log_df(
        spark,
        enumerate(
            [
                *payloads,
                {"Booking_ID": " a ", "Date": "09-02-2024"},
                {"Booking_ID": "c"},
            ]
        ),
    )
    assert_rows(apply_corrections(log_df, lake), [("a", "updated"), ("c", "inserted")])
    assert_rows(apply_corrections(log_df, lake), [])
    expected = [("a", None, 2, 9), ("b", "D", 1, 2), ("c", None, None, None)]
    assert_rows(
        lake.silver.read().select("booking_id", "driver_id", "month", "day"), expected
    )


def test_corrections_deduplicate_a_booking_across_partitions(spark, lake):
    lake.silver.append(
        make_df(
            spark,
            schema.SILVER,
            [{"booking_id": "a", "month": 1, "day": day} for day in (1, 2)],
        )
    )
    apply_corrections(
        make_log_df(spark, [(0, {"Booking_ID": "a", "Date": "03-01-2024"})]), lake
    )
    assert_rows(lake.silver.read().select("booking_id", "day"), [("a", 3)])


def test_initial_load_fact_keys_resolve_to_silver_values(spark, any_export):
    facts_df = queries.gold_first_load(spark, any_export)
    expected = run_reference_sql(any_export, "facts_by_name")
    assert_rows(facts_df.select(*expected.column_names), expected)

    rows = collect_dicts(facts_df)
    locations = {
        (row[f"{role}_location"], row[f"{role}_location_key"])
        for row in rows
        for role in ("pickup", "drop")
    }
    for pairs in (
        locations,
        {(row["payment_method"], row["payment_key"]) for row in rows},
    ):
        assert (
            len(pairs)
            == len({name for name, _ in pairs})
            == len({key for _, key in pairs})
        )
        assert all((name is None) == (key is None) for name, key in pairs)


def test_incremental_load_preserves_existing_facts_and_keys(spark, any_export, data):
    facts_df = queries.gold_incremental_load(spark, any_export)
    assert_rows(
        facts_df.filter(~col("is_new")).select(*schema.FACT_RIDES.names), data.facts()
    )

    expected = {
        row["booking_id"]: row
        for row in run_reference_sql(any_export, "unseen_facts_by_name").to_pylist()
    }
    appended_rows = collect_dicts(facts_df.filter("is_new"))
    assert sorted(row["booking_id"] for row in appended_rows) == sorted(expected)
    dimension_lookups = {
        "pickup_location": ("pickup_location_key", to_sorted_tuples(data.locations())),
        "drop_location": ("drop_location_key", to_sorted_tuples(data.locations())),
        "payment_method": ("payment_key", to_sorted_tuples(data.payments())),
    }
    for row in appended_rows:
        expected_row = expected[row["booking_id"]]
        assert all(
            row[column] == value
            for column, value in expected_row.items()
            if column not in dimension_lookups
        )
        for column, (key_column, members) in dimension_lookups.items():
            existing_keys = {name: stored_key for stored_key, name in members} | {
                None: None
            }
            if expected_row[column] in existing_keys:
                assert row[key_column] == existing_keys[expected_row[column]]
            else:
                assert row[column] == expected_row[column] and row[
                    key_column
                ] not in dict(members)


def test_gold_load_is_idempotent(awkward, lake):
    for name, df in awkward.star().items():
        lake.star[name].append(df)
    load_gold(awkward.silver(), lake)
    first_snapshot = snapshot_tables(lake.star)
    load_gold(awkward.silver(), lake)
    assert snapshot_tables(lake.star) == first_snapshot


def test_writing_all_dimensions_scans_silver_twice(spark, awkward, lake):
    rows_read = spark.sparkContext.accumulator(0)
    StarLoad(with_read_counter(awkward.silver(), rows_read), lake).write_dimensions()
    assert rows_read.value == 2 * awkward.silver().count()


@pytest.mark.parametrize("is_first_load", [True, False])
@pytest.mark.parametrize(
    "kept",
    ["true", "concat(driver_id, pickup_location, drop_location) IS NOT NULL", "false"],
)
def test_shared_scan_matches_per_dimension_builds(awkward, lake, is_first_load, kept):
    if not is_first_load:
        for name in ("dim_driver", "dim_location", "dim_payment"):
            lake.star[name].append(awkward.star()[name])
    silver_df = (
        awkward.silver()
        .union(awkward.silver().filter("vehicle_type = 'van'"))
        .filter(kept)
    )
    drivers_df = lake.dim_driver.read(missing_ok=True).union(
        dimensions.find_new_drivers(silver_df, lake.dim_driver)
    )
    expected = {
        "dim_driver": to_sorted_tuples(drivers_df),
        "dim_location": to_sorted_tuples(
            dimensions.build_location_members(silver_df, lake.dim_location).all
        ),
        "dim_payment": to_sorted_tuples(
            dimensions.build_payment_members(silver_df, lake.dim_payment).used
        ),
    }
    StarLoad(silver_df, lake).write_dimensions()
    assert snapshot_tables({name: lake.star[name] for name in expected}) == expected


def test_gold_upsert_rewrites_only_affected_date_partitions(spark, tmp_path):
    def make_silver_df(**day_by_booking):
        rides = [
            {
                "booking_id": booking_id,
                "date": datetime.date(2024, 1, day),
                "payment_method": f"paid on day {day}",
            }
            for booking_id, day in day_by_booking.items()
        ]
        return make_df(spark, schema.SILVER, rides)

    lake = Lake(spark, str(tmp_path), fact_partitions=BY_DATE_KEY)
    load_gold(make_silver_df(moved=1, same=2, gone=3), lake)
    unaffected_files = set(Path(lake.fact_rides.path).glob("date_key=2024010[23]/*"))
    assert_rows(
        upsert_gold(make_silver_df(moved=4, same=2, new=4), lake),
        [("moved", "updated"), ("new", "inserted")],
    )
    assert_rows(upsert_gold(make_silver_df(moved=4, same=2, new=4), lake), [])

    details_df = catalog.ride_details(DataFolder(spark, lake.root).star()).select(
        "booking_id", "payment_method"
    )
    assert_rows(
        details_df,
        [
            (booking_id, f"paid on day {day}")
            for booking_id, day in dict(moved=4, same=2, gone=3, new=4).items()
        ],
    )
    assert unaffected_files and unaffected_files == set(
        Path(lake.fact_rides.path).glob("date_key=2024010[23]/*")
    )


def test_dimension_repair_leaves_one_row_per_referenced_customer_and_driver(
    awkward, lake
):
    for name, df in awkward.star().items():
        lake.star[name].append(df)
    repair_dimensions(lake)
    repaired_snapshot = snapshot_tables(lake.star)
    audit_df = check_referential_integrity(
        {name: table.read() for name, table in lake.star.items()}
    )
    customer_driver_audit_df = audit_df.filter(
        "column_name IN ('customer_id', 'driver_id')"
    )
    assert_rows(
        customer_driver_audit_df.select("orphan_refs", "ambiguous_refs"),
        [(0, 0), (0, 0)],
    )
    assert {("Quay", "Ben"), (None, "Ann"), ("gone", "Di")} <= set(
        repaired_snapshot["dim_customer"]
    )

    repair_dimensions(lake)
    assert snapshot_tables(lake.star) == repaired_snapshot


def test_new_location_key_avoids_hash_collision_with_existing_key(spark, lake):
    colliding_df = spark.range(1).select(hash_surrogate_key(lit("New")), lit("Old"))
    lake.dim_location.append(colliding_df.toDF("location_key", "location"))
    ride = {"booking_id": "a", "pickup_location": "New", "drop_location": "Old"}
    load_gold(make_df(spark, schema.SILVER, [ride]), lake)
    key_by_location = {name: key for key, name in lake.dim_location.read().collect()}
    assert key_by_location["New"] != key_by_location["Old"]
    fact = lake.fact_rides.read().first()
    assert (fact.pickup_location_key, fact.drop_location_key) == (
        key_by_location["New"],
        key_by_location["Old"],
    )


def test_gold_load_supports_existing_lake_with_mixed_case_columns_and_int_keys(
    spark, lake
):
    ride = {
        "booking_id": "a",
        "date": datetime.date(2025, 5, 6),
        "pickup_location": "Old",
        "drop_location": "New",
    }
    silver_df = make_df(spark, schema.SILVER, [ride]).withColumnsRenamed(
        schema.COLUMN_TO_FIELD
    )
    silver_df.write.partitionBy("month", "day").parquet(lake.silver.path)
    make_df(spark, "location_key int, location string", [(5, "Old")]).write.parquet(
        lake.dim_location.path
    )

    load_gold(lake.silver.stored(), lake, Calendar.of_year(2025))
    details_df = catalog.ride_details(DataFolder(spark, lake.root).star())
    actual_df = details_df.select(
        "booking_id", "date_key", "day_name", "pickup_location_key", "drop_location"
    )
    assert_rows(actual_df, [("a", 20250506, "Tuesday", 5, "New")])


@pytest.mark.parametrize(
    "damaged",
    ["fact_rides", "dim_customer", "dim_driver", "dim_location", "dim_payment"],
)
def test_corrupt_gold_table_fails_the_load_before_any_append(spark, lake, damaged):
    load_gold(make_df(spark, schema.SILVER, [{"booking_id": "a"}]), lake)
    # Simulate a corrupt Parquet file with arbitrary bytes.
    Path(lake.star[damaged].path, "z-damaged.parquet").write_bytes(
        b"this is not a Parquet file"
    )
    files = {name: get_input_files(table) for name, table in lake.star.items()}
    ride = dict.fromkeys(
        ["booking_id", "customer_id", "driver_id", "pickup_location", "payment_method"],
        "new",
    )
    with pytest.raises(Exception, match="z-damaged"):
        load_gold(make_df(spark, schema.SILVER, [ride]), lake)
    assert {name: get_input_files(table) for name, table in lake.star.items()} == files


def test_new_customers_get_placeholder_names(spark, any_export, data):
    stored_rows, new_rows = split_stored_and_new(
        queries.dim_customer_append(spark, any_export)
    )
    assert_rows(stored_rows, data.customers())
    assert Counter(customer_id for customer_id, _ in new_rows) == Counter(
        collect_silver_values(data, "customer_id") - set(dict(stored_rows))
    )
    assert {name for _, name in new_rows} <= set(PLACEHOLDER_NAMES)


def test_new_drivers_get_their_most_used_vehicle(spark, any_export, data):
    stored_rows, new_rows = split_stored_and_new(
        queries.dim_driver_append(spark, any_export)
    )
    assert_rows(stored_rows, data.drivers())
    assert Counter(driver_id for driver_id, _ in new_rows) == Counter(
        collect_silver_values(data, "driver_id") - set(dict(stored_rows))
    )
    ride_counts = Counter(
        to_sorted_tuples(data.silver().select("driver_id", "vehicle_type"))
    )
    for driver_id, vehicle in new_rows:
        candidates = [
            (-count, ride_vehicle)
            for (ride_driver_id, ride_vehicle), count in ride_counts.items()
            if ride_driver_id == driver_id and ride_vehicle is not None
        ]
        assert vehicle == min(candidates, default=(0, None))[1]


def test_new_locations_get_unique_deterministic_keys(spark, any_export, data):
    stored_rows, new_rows = split_stored_and_new(
        queries.dim_location_append(spark, any_export)
    )
    assert_rows(stored_rows, data.locations())
    unseen_locations = collect_silver_values(
        data, "pickup_location", "drop_location"
    ) - {name for _, name in stored_rows}
    assert Counter(name for _, name in new_rows) == Counter(unseen_locations)
    assert len(set(dict(new_rows)) - {None, *dict(stored_rows)}) == len(new_rows)
    assert list(
        split_stored_and_new(queries.dim_location_append(spark, any_export))
    ) == [stored_rows, new_rows]


def test_payment_dimension_overwrite_preserves_existing_keys(spark, any_export, data):
    retained_rows, new_rows = split_stored_and_new(
        queries.dim_payment_overwrite(spark, any_export)
    )
    stored_rows = to_sorted_tuples(data.payments())
    methods_in_use = collect_silver_values(data, "payment_method")
    assert_rows(
        retained_rows,
        [(key, method) for key, method in stored_rows if method in methods_in_use],
    )
    assert Counter(method for _, method in new_rows) == Counter(
        methods_in_use - {method for _, method in stored_rows}
    )
    assert len(set(dict(new_rows)) - {None, *dict(stored_rows)}) == len(new_rows)


def test_dangling_facts_count_a_ride_once_per_dimension(spark, awkward):
    facts = [
        {
            "pickup_location_key": 98,
            "drop_location_key": 99,
            "customer_id": "unknown",
            "date_key": 20250101,
        },
        {"pickup_location_key": 98, "drop_location_key": 99, "customer_id": "Quay"},
        {"pickup_location_key": 1, "drop_location_key": 99, "payment_key": 1},
    ]
    orphan_counts_df = dangling_facts(
        awkward.star() | {"fact_rides": make_df(spark, schema.FACT_RIDES, facts)}
    )
    expected = {
        "dim_location": 3,
        "dim_customer": 1,
        "dim_date": 1,
        "dim_driver": 0,
        "dim_payment": 0,
    }
    assert dict(orphan_counts_df.collect()) == expected


def test_repeated_summary_refresh_does_not_double_count(awkward, awkward_export, lake):
    summary = derived.summary_table(lake)
    derived.build_summary(awkward.facts(), summary)
    for silver_df in (
        awkward.silver().filter("booking_id < 'B3'"),
        awkward.silver(),
        awkward.silver(),
    ):
        derived.refresh_summary(awkward.facts(), silver_df, summary)
    assert_rows(
        summary.read(), run_reference_sql(awkward_export, "daily_summary_refresh")
    )


def test_summary_refresh_reflects_prior_loads_and_upserts(spark, lake):
    def make_booking_df(booking_id, day, value):
        date_fields = {"date": datetime.date(2024, 1, day), "month": 1, "day": day}
        ride = {
            "booking_id": booking_id,
            "booking_status": "Completed",
            "booking_value": value,
            **date_fields,
        }
        return make_df(spark, schema.SILVER, [ride])

    def refresh_and_read_summary():
        derived.refresh_summary(
            lake.fact_rides.read(), lake.silver.read(), derived.summary_table(lake)
        )
        return (
            derived.summary_table(lake)
            .read()
            .select("date_key", "rides", "new_rides", "revenue")
        )

    lake.silver.append(make_booking_df("a", 1, 10.0))
    update_gold(lake)
    lake.silver.append(make_booking_df("b", 1, 20.0))
    assert_rows(refresh_and_read_summary(), [(20240101, 2, 1, 30.0)])
    append_to_gold(
        make_booking_df("b", 1, 20.0).union(make_booking_df("c", 2, 5.0)), lake
    )
    assert_rows(
        refresh_and_read_summary(), [(20240101, 2, 0, 30.0), (20240102, 1, 0, 5.0)]
    )
    upsert_gold(make_booking_df("a", 1, 11.0).union(make_booking_df("c", 3, 5.0)), lake)
    assert_rows(
        refresh_and_read_summary(), [(20240101, 2, 0, 31.0), (20240103, 1, 0, 5.0)]
    )


@pytest.mark.parametrize("moves_done", [2, 4])
def test_gold_loads_all_bookings_after_interrupted_silver_swap(spark, lake, moves_done):
    bookings_df = make_df(
        spark,
        schema.SILVER,
        [
            {"booking_id": booking_id, "month": 1, "day": ord(booking_id)}
            for booking_id in "abc"
        ],
    )
    lake.silver.append(bookings_df)
    with stopping_after(moves_done):
        lake.silver.merge(bookings_df.withColumn("driver_id", lit("D")))
    update_gold(lake)
    assert_rows(
        lake.fact_rides.read().select("booking_id", "driver_id"),
        [(booking_id, "D") for booking_id in "abc"],
    )


def test_star_schema_can_be_queried_by_table_name(spark, awkward_export, awkward):
    queries.star_catalog_rides(spark, awkward_export)
    for name, df in awkward.star().items():
        assert_rows(spark.sql(f"SELECT * FROM {name}"), df)


def test_steps_retry_individually_and_exhausted_retries_abort_the_pipeline(monkeypatch):
    attempts, retry_delays = [], []
    monkeypatch.setattr(chain.time, "sleep", retry_delays.append)

    def make_flaky_step(name, num_failures):
        def run():
            attempts.append(name)
            if attempts.count(name) <= num_failures:
                raise OSError(name)

        return run

    retry_policy = chain.Retry(wait_seconds=7)
    assert chain.run_steps(
        {"a": make_flaky_step("a", 0), "b": make_flaky_step("b", 1)}, retry_policy
    ) == {"a": 1, "b": 2}
    with pytest.raises(OSError, match="c"):
        chain.run_steps(
            {"c": make_flaky_step("c", 2), "d": make_flaky_step("d", 0)}, retry_policy
        )
    assert (attempts, retry_delays) == (["a", "b", "b", "c", "c"], [7, 7])


def test_missing_log_fails_the_pipeline_without_writing(lake, tmp_path):
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        chain.run_batch_pipeline(
            FileLog(str(tmp_path / "missing")), lake, retry=chain.Retry(times=0)
        )
    assert not Path(lake.root).exists()

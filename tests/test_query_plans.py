"""Test the physical plan properties that jobs need in order to scale to a very large data lake."""

import re

import pytest
from pyspark.sql.functions import col, lit, spark_partition_id, when

from kerbside.models.networks import find_frequent_pairs
from kerbside.operators import dedup, joins, timelines
from kerbside.plans import queries
from kerbside.plans.gold import update_gold
from kerbside.plans.silver import clean_bookings, filter_valid_rides
from kerbside.registry import discover_queries
from kerbside.reports import queries as reports
from kerbside.session import session_settings
from kerbside.sources.lake import DataFolder
from kerbside.sources.messages import decode_typed
from kerbside.sources.storage import materialize
from tests.awkward import write_export
from tests.support import assert_matches_sql, get_executed_plan

NO_BROADCAST = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.maxMetadataStringLength": "10000",
}
ROWS = 60_000
TASKS = 6
ANALYSIS_QUERIES = {
    name: query
    for name, query in discover_queries().items()
    if re.search("reports|audits", query.__module__)
}


@pytest.fixture(autouse=True)
def nothing_is_small(spark):
    with session_settings(spark, NO_BROADCAST):
        yield


@pytest.fixture
def hot_rows(spark):
    """Return skewed data: a third of the rows share one key and timestamp, and the rest have unique keys."""
    is_hot = col("id") % 3 == 0
    key_col, time_col = (
        when(is_hot, -1).otherwise(col("id")).alias(name) for name in ("key", "at")
    )
    return spark.range(ROWS, numPartitions=TASKS).select("id", key_col, time_col)


def get_executed_operators(df):
    """Execute the DataFrame and return its operators as (name, output row count or None), parents before children."""
    df.collect()
    operators = []
    stack = [df._jdf.queryExecution().executedPlan()]
    while stack:
        node = stack.pop()
        name, metrics = node.nodeName(), node.metrics()
        row_metrics = filter(
            metrics.contains, ("numOutputRows", "shuffleRecordsWritten")
        )
        operators.append(
            (
                name,
                max(
                    (metrics.apply(metric).value() for metric in row_metrics),
                    default=None,
                ),
            )
        )
        if name == "AdaptiveSparkPlan":
            stack.append(node.executedPlan())
        elif name.endswith("QueryStage"):
            stack.append(node.plan())
        else:
            stack += [node.children().apply(i) for i in range(node.children().size())]
    return operators


def get_operator_row_counts(df, operator):
    return [
        count for name, count in get_executed_operators(df) if name.startswith(operator)
    ]


@pytest.mark.parametrize("name", ANALYSIS_QUERIES)
def test_analysis_queries_avoid_python_udfs_and_use_only_equi_joins(
    spark, awkward_export, name
):
    plan = (
        ANALYSIS_QUERIES[name](spark, awkward_export)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert not re.search("Python|Cartesian|NestedLoop", plan)
    # The only forced broadcast is a sketch's candidate list, which has a fixed size.
    assert ("BroadcastExchange" in plan) == (name == "approx_frequent_routes")


def test_report_uses_column_pruning_and_predicate_pushdown(spark, export):
    (scan,) = re.findall(
        "FileScan.*", get_executed_plan(reports.location_revenue_trend(spark, export))
    )
    assert "EqualNullSafe(booking_status,Completed)" in scan
    assert (
        "struct<date_key:int,booking_status:string,pickup_location_key:bigint,booking_value:double>"
        in scan
    )


def test_decoding_needs_no_shuffle_and_is_not_repeated_by_filters(spark, export):
    messages_df = decode_typed(DataFolder(spark, export).messages())
    plan = get_executed_plan(filter_valid_rides(messages_df))
    assert "Exchange" not in plan
    assert plan.count("from_json") == get_executed_plan(messages_df).count("from_json")


def test_decoding_larger_log_needs_no_shuffle(spark, data_root):
    assert "Exchange" not in get_executed_plan(
        decode_typed(DataFolder(spark, str(data_root / "sf0.1")).messages(), ["date"])
    )


def test_existing_booking_check_reuses_deduplication_shuffle(spark, export, lake):
    data = DataFolder(spark, export)
    lake.silver.append(data.silver().filter("day = 1"))
    assert (
        len(
            get_operator_row_counts(
                lake.silver.unseen(clean_bookings(data.bronze())), "Exchange"
            )
        )
        == 2
    )


def test_frequent_pairs_and_totals_share_one_scan(spark, export):
    assert (
        len(
            get_operator_row_counts(
                find_frequent_pairs(DataFolder(spark, export).facts()), "Scan"
            )
        )
        == 1
    )


def test_already_loaded_files_are_not_scanned(spark, export, lake):
    silver_df = DataFolder(spark, export).silver()
    lake.silver.append(silver_df.filter("day = 1"))
    update_gold(lake)
    lake.silver.append(silver_df.filter("day = 2"))
    pending_df = lake.fact_rides.skip_loaded_files(
        lake.silver.read(), col("booking_id")
    )
    assert get_operator_row_counts(pending_df, "Scan") == [
        silver_df.filter("day = 2").count()
    ]


def test_rerun_reads_row_counts_from_parquet_footers(spark, tmp_path, monkeypatch):
    plans = []

    def capture_plan_and_materialize(df):
        plans.append(get_executed_plan(df))
        return materialize(df)

    monkeypatch.setattr(queries, "materialize", capture_plan_and_materialize)
    # Bronze contains all-null rows and duplicates; every other table starts empty.
    export = write_export(
        tmp_path, {"bronze_rides": [{}, {}, {"booking_id": "a"}, {"booking_id": "a"}]}
    )
    original_conf = spark.conf.getAll
    counts_df = queries.batch_chain_rerun(spark, export)
    assert len(plans) == 3
    assert all(
        "PushedAggregation: [COUNT(*)]" in plan and "FileScan" not in plan
        for plan in plans
    )
    assert spark.conf.getAll == original_conf
    assert_matches_sql(counts_df, export, "batch_chain_rerun")


def test_compaction_reports_duplicates_without_regrouping_bronze(spark, tmp_path):
    duplicate_rows = [{}] * 3 + [{"booking_id": "a"}] * 2
    unique_rows = [{"booking_id": booking_id} for booking_id in ("", " a", "A")] + [
        {"booking_id": "a", "driver_id": ""}
    ]
    export = write_export(tmp_path, {"bronze_rides": duplicate_rows + unique_rows})
    compacted_df = queries.bronze_compaction(spark, export)
    assert sorted(get_operator_row_counts(compacted_df, "Exchange")) == [2, 6]
    assert_matches_sql(compacted_df, export, "bronze_compaction")


def test_hot_key_duplicates_are_reduced_before_shuffle(hot_rows):
    for deduped_df in (
        dedup.keep_first_per_key(hot_rows, "key", ["id"]),
        dedup.keep_min_per_key(hot_rows, "key"),
    ):
        assert get_operator_row_counts(deduped_df, "Exchange") == [
            ROWS * 2 // 3 + TASKS
        ]


def test_aggregate_new_keys_preaggregates_both_sides_and_shuffles_once(hot_rows):
    (shuffled_rows,) = get_operator_row_counts(
        joins.aggregate_new_keys(hot_rows, hot_rows.filter("key < 0"), ["key"]),
        "Exchange",
    )
    assert shuffled_rows == ROWS * 2 // 3 + 2 * TASKS


def test_lookup_on_hot_foreign_key_uses_skew_join(spark, hot_rows):
    lookup_df = spark.range(-1, ROWS).select(
        col("id").alias("member"), col("id").alias("name")
    )
    skew_join_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    with session_settings(spark, skew_join_conf):
        assert "skew=true" in get_executed_plan(
            joins.with_lookup_value(hot_rows, "key", lookup_df, "name")
        )


def test_asof_join_collapses_hot_timestamp_to_one_row(hot_rows):
    events_df = hot_rows.withColumn("key", lit("only"))
    result_df = timelines.asof_join_forward_within(
        events_df, events_df, "key", "at", "id", horizon=10
    )
    assert max(get_operator_row_counts(result_df, "Generate")) < ROWS * 0.7


def test_dense_short_intervals_do_not_cause_join_explosion(spark):
    intervals_df = spark.range(3600).selectExpr(
        "'busy' AS key", "id AS label", "id AS start", "id + 2 AS end"
    )
    pairs_df = timelines.find_overlapping_intervals(
        intervals_df, "key", "label", "start", "end"
    )
    assert pairs_df.count() == 3599
    assert max(count or 0 for _, count in get_executed_operators(pairs_df)) <= 3601


def test_overlapping_pairs_for_hot_timestamp_are_spread_across_tasks(spark):
    intervals_df = spark.range(3000).selectExpr(
        "'busy' AS key", "id AS label", "0L AS start", "60L AS end"
    )
    pairs_df = timelines.find_overlapping_intervals(
        intervals_df, "key", "label", "start", "end"
    )
    pairs_per_task = [
        count for _, count in pairs_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert (
        sum(pairs_per_task) == 4_498_500
        and max(pairs_per_task) < sum(pairs_per_task) / 4
    )

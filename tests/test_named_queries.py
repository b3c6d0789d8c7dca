"""Test every named query against its reference SQL and on empty tables."""

import re
from pathlib import Path

import pytest

from kerbside.registry import discover_queries, load_sql_statement
from tests.awkward import write_export
from tests.support import assert_matches_sql

QUERIES = discover_queries()
EMPTY_INPUT_ROW_COUNTS = {
    "alert_threshold_backtest": 12,
    "approx_active_customers": 366,
    "batch_chain_rerun": 8,
    "batch_chain_restart": 8,
    "batch_chain_run": 8,
    "bronze_field_quality": 22,
    "daily_ride_kpis": 366,
    "dedup_horizon_backtest": 5,
    "dim_date_overwrite": 366,
    "dim_member_repair": 4,
    "requests_to_star_and_alerts": 12,
    "star_integrity_audit": 6,
    "stream_batch_parity": 6,
    "stream_star_load": 7,
    "surge_factor_backtest": 5,
}


@pytest.mark.parametrize("name", [name for name in QUERIES if load_sql_statement(name)])
def test_result_matches_sql(spark, any_export, name):
    assert_matches_sql(QUERIES[name](spark, any_export), any_export, name)


@pytest.fixture(scope="module")
def empty_export(tmp_path_factory):
    return write_export(tmp_path_factory.mktemp("empty"), {})


@pytest.mark.parametrize("name", QUERIES)
def test_empty_input_returns_expected_row_count(spark, empty_export, name):
    assert len(
        QUERIES[name](spark, empty_export).collect()
    ) == EMPTY_INPUT_ROW_COUNTS.get(name, 0)
    assert not spark.streams.active


def test_every_query_has_a_docstring():
    assert [name for name, query in QUERIES.items() if not query.__doc__] == []


def test_documentation_lists_every_query():
    docs_text = (
        Path(__file__)
        .parents[1]
        .joinpath("docs", "queries.md")
        .read_text(encoding="utf-8")
    )
    assert sorted(re.findall(r"^\| `(\w+)` \|", docs_text, re.MULTILINE)) == sorted(
        QUERIES
    )

"""Tests for audits that SQL can't express and for block boundaries that the shared tables never reach."""

import unicodedata
from collections import Counter, defaultdict

import pytest

from kerbside import schema
from kerbside.audits import layers, log, queries
from kerbside.sources.lake import DataFolder
from tests.support import assert_matches_sql, assert_rows, make_df, to_sorted_tuples


def test_location_variants_map_to_most_frequent_spelling(spark, any_export):
    routes_df = (
        DataFolder(spark, any_export)
        .silver()
        .select("pickup_location", "drop_location")
    )
    spellings_by_location = defaultdict(dict)
    for name, count in Counter(
        name
        for route in to_sorted_tuples(routes_df)
        for name in route
        if name is not None
    ).items():
        spellings_by_location[
            unicodedata.normalize("NFC", name.strip(" \t\r\n").lower())
        ][name] = count
    expected = [
        (
            name,
            count,
            min(spellings, key=lambda spelling: (-spellings[spelling], spelling)),
            len(spellings),
        )
        for spellings in spellings_by_location.values()
        for name, count in spellings.items()
        if len(spellings) > 1
    ]
    assert expected
    assert_rows(queries.location_name_variants(spark, any_export), expected)


def test_names_differing_in_accents_or_inner_spaces_are_not_variants(spark):
    routes = [("Café", "Cafe"), ("Old Quay", "OldQuay"), (None, "null")]
    silver_df = make_df(
        spark,
        schema.SILVER,
        [{"pickup_location": a, "drop_location": b} for a, b in routes],
    )
    assert_rows(layers.find_location_name_variants(silver_df), [])


@pytest.mark.parametrize("offsets_per_block", [1, 7])
def test_detects_offset_gaps_and_clock_jumps_across_blocks(
    spark, awkward_export, offsets_per_block
):
    audit_df = log.audit_offsets(
        DataFolder(spark, awkward_export).messages(), offsets_per_block
    )
    assert_matches_sql(audit_df, awkward_export, "log_offset_audit")

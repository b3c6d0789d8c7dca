"""Tests for source mixing, checked against a sequential Sainte-Lague apportionment."""

import random
from collections import Counter
from dataclasses import replace

import pytest

from kerbside.llm.mixing import MixConfig, mix_documents, plan_mix
from kerbside.llm.queries import assign_cyclic_weights, read_table, source_mix
from tests.llm.corpora import documents, generate_text, split_words
from tests.support import assert_rows, make_df, collect_dicts, to_sorted_tuples

WEIGHTS_SCHEMA = "source string, weight double"
RECIPE = MixConfig(block_words=10, min_blocks=1, shard_blocks=16)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(4)
    sizes_by_source = {
        "hot": [25] * 36,
        "small": [30, 70],
        "tiny": [7],
        None: [40, 60, 63],
        "unweighted": [30],
        "blank": [0],
    }
    doc_specs = [
        (source, size) for source, sizes in sizes_by_source.items() for size in sizes
    ]
    doc_rows = [
        (doc_id, generate_text(rng, size), None, source)
        for doc_id, (source, size) in enumerate(doc_specs)
    ]
    return [
        *doc_rows,
        doc_rows[0],
        doc_rows[0],
        (None, generate_text(rng, 50), None, "hot"),
        (99, None, None, "hot"),
    ]


@pytest.fixture(scope="module")
def weights(spark):
    weight_rows = [
        ("hot", 1.0),
        ("small", 2.0),
        ("tiny", 3.0),
        (None, 0.25),
        (None, 0.25),
        ("blank", 9.0),
    ]
    return make_df(
        spark, WEIGHTS_SCHEMA, [*weight_rows, ("unweighted", None), ("absent", 5.0)]
    )


@pytest.fixture(scope="module")
def mix(spark, rows, weights):
    return plan_mix(documents(spark, rows), weights, RECIPE)


# Of the 1,300 words, "tiny" and "small" are capped at 21 and 300. The remaining 979 are split 2:1.
TARGETS = {
    "hot": 979 * 2 / 3,
    "small": 300.0,
    "tiny": 21.0,
    None: 979 / 3,
    "unweighted": 0.0,
    "blank": 0.0,
}


def test_sources_meet_targets_within_three_epochs(mix, rows):
    plan_rows = collect_dicts(mix.documents)
    assert_rows(
        mix.documents.select("doc_id", "size"),
        [(doc_id, len(split_words(text))) for doc_id, text, *_ in rows],
    )
    assert {row["source"]: row["target"] for row in plan_rows} == pytest.approx(TARGETS)
    assert all(0 <= row["taken"] <= 3 * row["size"] for row in plan_rows)
    sampled_words = {
        source: sum(row["taken"] for row in plan_rows if row["source"] == source)
        for source in TARGETS
    }
    assert sampled_words == pytest.approx(TARGETS, abs=RECIPE.block_words)
    assert (sampled_words["tiny"], sampled_words["small"]) == (21, 300)


def test_quotas_match_sainte_lague_apportionment(mix):
    source_weights = {
        None: TARGETS[None],
        "hot": TARGETS["hot"],
        "small": 300,
        "tiny": 30,
    }
    allocated_blocks, expected = Counter(), Counter()
    for block_index in range(131):
        next_source = max(
            source_weights,
            key=lambda source: source_weights[source]
            / (2 * allocated_blocks[source] + 1),
        )
        allocated_blocks[next_source] += 1
        expected[block_index // RECIPE.shard_blocks, next_source] += 1
    assert_rows(mix.quotas, [(*key, blocks) for key, blocks in expected.items()])


def test_spans_fill_each_block_without_repeating_words_in_first_epoch(mix):
    spans = collect_dicts(mix.spans)
    positions = [
        (span["seat"], span["place"] + offset)
        for span in spans
        for offset in range(span["words"])
    ]
    assert len(positions) == len(set(positions)) == 1301
    hot_spans = [
        span for span in spans if span["source"] == "hot" and span["doc_id"] != 0
    ]
    words = [
        (span["doc_id"], span["first_word"] + offset)
        for span in hot_spans
        for offset in range(span["words"])
    ]
    assert len(words) == len(set(words))


def test_plan_depends_on_seed_but_not_row_order(spark, mix, rows, weights):
    assert_rows(
        plan_mix(documents(spark, rows[::-1], clashing=False), weights, RECIPE).spans,
        mix.spans,
    )
    reseeded_mix = plan_mix(documents(spark, rows), weights, replace(RECIPE, seed=1))
    assert to_sorted_tuples(reseeded_mix.spans) != to_sorted_tuples(mix.spans)


def test_mix_documents_resamples_whole_rows(spark):
    majority_rows = [(doc_id, "a b c d", None, "many") for doc_id in range(10)]
    docs = documents(
        spark,
        [
            *majority_rows,
            *[(None, "e f g h", None, "few")] * 2,
            (20, None, None, "few"),
        ],
    )
    mixed_df = mix_documents(
        docs,
        make_df(spark, WEIGHTS_SCHEMA, [("many", 1.0), ("few", 1.0)]),
        replace(RECIPE, block_words=4),
    )
    assert mixed_df.dtypes == docs.dtypes
    assert_rows(
        mixed_df.groupBy("source", "text").count(),
        [("many", "a b c d", 6), ("few", "e f g h", 6)],
    )


def test_weights_cycle_by_code_point_with_null_last(spark):
    sources = ["", "Z", "a", "\uffee", "\U0001f695", None]
    docs = documents(spark, [(0, "", None, source) for source in sources * 2])
    assert_rows(assign_cyclic_weights(docs), zip(sources, [1, 2, 3] * 2))


def test_source_mix_query_meets_targets_within_tolerance(spark, export):
    totals = (
        source_mix(spark, export)
        .groupBy("source", "source_size", "target")
        .sum("size", "taken")
        .collect()
    )
    n_words = sum(
        len(split_words(text))
        for (text,) in read_table(spark, export, "documents").select("text").collect()
    )
    assert sum(row.target for row in totals) == pytest.approx(n_words)
    for _, source_size, target, size, sampled_words in totals:
        assert (size, sampled_words) == (source_size, pytest.approx(target, rel=0.002))


def test_empty_input_returns_empty_mix(spark, weights):
    assert mix_documents(documents(spark, []), weights).collect() == []

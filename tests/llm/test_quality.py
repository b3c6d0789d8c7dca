"""Tests for the co-trained quality classifier, evaluated on held-out labels."""

import random

import pytest
from pyspark.sql.functions import col

from kerbside.llm.quality import (
    CoTrainingConfig,
    apply_quality,
    co_train,
    build_feature_views,
    score_quality,
)
from kerbside.llm.queries import read_table
from tests.llm.corpora import documents, generate_text
from tests.support import assert_rows, make_df, collect_dicts

LABELS_SCHEMA = "doc_id bigint, quality int"
ONE_ROUND = CoTrainingConfig(rounds=1)


def generate_quality_text(rng, is_high_quality):
    if is_high_quality:
        return "\n".join(
            generate_text(rng, rng.randint(20, 60)) + "."
            for _ in range(rng.randint(2, 6))
        )
    return rng.choice(
        [f"{generate_text(rng, 1)} " * 150, f"{generate_text(rng, 8).upper()}!! " * 20]
    )


def test_views_exchange_pseudo_labels_and_score_every_row(spark):
    rng = random.Random(10)
    rows = [
        (doc_id, generate_quality_text(rng, doc_id % 4), "aa", f"source{doc_id % 3}")
        for doc_id in range(600)
    ]
    edge_case_rows = [
        rows[0],
        (None, "no id"),
        (1000, None),
        (1001, ""),
        (1002, generate_text(rng, 100_000)),
    ]
    labels = [(doc_id, int(doc_id % 4 > 0)) for doc_id in range(80)] + [
        (0, 0),
        (None, 1),
        (100, None),
        (5000, 1),
    ]
    views = build_feature_views(documents(spark, rows + edge_case_rows))
    model = co_train(
        views,
        make_df(spark, LABELS_SCHEMA, labels),
        CoTrainingConfig(rounds=2, per_round=40),
    )
    assert model.received == {"content": 80, "metadata": 80}

    scored_rows = collect_dicts(apply_quality(views, model))
    assert len(scored_rows) == len(rows + edge_case_rows) and all(
        0 <= row["quality"] <= 1 for row in scored_rows
    )
    held_out_rows = [row for row in scored_rows if row["doc_id"] in range(80, 600)]
    for score_column in ("quality", "content_quality", "metadata_quality"):
        assert all(
            (row[score_column] > 0.5) == (row["doc_id"] % 4 > 0)
            for row in held_out_rows
        )


def test_held_out_predictions_are_accurate_and_calibrated_on_full_table(
    spark, data_root
):
    docs, labels = (
        read_table(spark, str(data_root / "sf0.1"), name)
        for name in ("documents", "labels")
    )
    held_out_df = labels.filter("doc_id % 4 = 0").select(
        "doc_id", col("quality").alias("label")
    )
    scored_df = score_quality(docs, labels.filter("doc_id % 4 != 0")).join(
        held_out_df, "doc_id"
    )
    accuracy, bias = scored_df.selectExpr(
        "avg(int(round(quality) = label))", "avg(quality - label)"
    ).first()
    assert accuracy > 0.95 and bias == pytest.approx(0, abs=0.02)


@pytest.mark.parametrize("rows", [[], [(1, "some text")]])
def test_scores_default_to_one_half_without_labels(spark, rows):
    scored_df = score_quality(
        documents(spark, rows), make_df(spark, LABELS_SCHEMA, []), ONE_ROUND
    )
    assert_rows(scored_df, [(doc_id, 0.5, 0.5, 0.5) for doc_id, _ in rows])

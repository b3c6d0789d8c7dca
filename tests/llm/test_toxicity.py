"""Tests for the toxicity classifier chain, evaluated on held-out labels."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import avg, col

from kerbside.llm import toxicity
from kerbside.llm.queries import fit_moderation_chain, read_table
from kerbside.llm.toxicity import (
    ChainTrainingConfig,
    drop_toxic,
    fit_chain,
    score_toxicity,
)
from tests.llm.corpora import INSULTS, documents, generate_text, replace_random_words
from tests.support import assert_rows, make_df

CATEGORIES = ["insult", "threat", "toxic"]
LABELS_SCHEMA = "doc_id bigint, insult int, threat int, toxic int"


@pytest.fixture(scope="module")
def corpus():
    """Return (doc_id, text, insult, threat, toxic) rows, where any insult or threat makes a text toxic."""
    rng, rows = random.Random(9), []
    for doc_id in range(900):
        insult, threat = (int(rng.random() < 0.15) for _ in range(2))
        toxic_words = rng.choices(INSULTS, k=2 * insult) + rng.choices(
            ["zapyou", "bonkyou"], k=2 * threat
        )
        text = replace_random_words(
            rng, generate_text(rng, rng.randint(20, 90)), toxic_words
        )
        rows.append((doc_id, text, insult, threat, insult | threat))
    return rows


@pytest.fixture(scope="module")
def fitted(spark, corpus):
    """Return the chain trained on the first 600 documents and the (features, labels, model) of each fit call."""
    labels = [(doc_id, *rest) for doc_id, _, *rest in corpus[:600]]
    labels += [
        labels[0],
        (None, 1, 1, 1),
        (5000, 1, 1, 1),
        (900, None, None, None),
        (901, None, 0, 0),
    ]
    docs = documents(
        spark,
        [
            *(row[:2] for row in corpus),
            corpus[0][:2],
            (900, ""),
            (901, None),
            (None, "no id"),
        ],
    )
    fit_calls = []

    def record_fit(features, labels, *args, original_fit=toxicity.fit_logistic):
        fit_calls.append((features, labels, original_fit(features, labels, *args)))
        return fit_calls[-1][2]

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(toxicity, "fit_logistic", record_fit)
        return (
            fit_chain(
                docs,
                make_df(spark, LABELS_SCHEMA, labels),
                CATEGORIES,
                ChainTrainingConfig(folds=3),
            ),
            fit_calls,
        )


def test_predicts_every_category_on_held_out_documents(spark, corpus, fitted):
    scored_df = score_toxicity(
        documents(spark, [row[:2] for row in corpus[600:]]), fitted[0]
    )
    predictions = (
        (col("toxicity")[category] > 0.5).cast("int") for category in CATEGORIES
    )
    assert_rows(scored_df.select("doc_id", "text", *predictions), corpus[600:])


def test_later_classifiers_train_on_out_of_fold_predictions(fitted):
    chain, fit_calls = fitted
    second_classifier_features = fit_calls[4][0]
    chained_feature = second_classifier_features.values[
        second_classifier_features.columns == second_classifier_features.shape[1] - 1
    ]
    held_out_mask = np.array([np.isnan(labels) for _, labels, _ in fit_calls[:3]])
    fold_predictions = np.array(
        [model.probability(features) for features, _, model in fit_calls[:3]]
    )
    assert (held_out_mask & (fold_predictions == chained_feature)).any(axis=0).all()
    assert (chain.links[-1].weights[-2:] > 1).all()


def test_drops_long_text_with_toxic_ending_and_keeps_edge_case_rows(spark, fitted):
    long_text = generate_text(random.Random(1), 100_000)
    nontoxic_rows = [
        (1, long_text),
        (2, None),
        (3, ""),
        (None, "kalomi"),
        (4, "kalomi"),
        (4, "kalomi"),
    ]
    docs = documents(
        spark, [*nontoxic_rows, (5, f"{long_text} {INSULTS[0].upper()}, {INSULTS[1]}!")]
    )
    filtered_df = drop_toxic(docs, fitted[0], "toxic")
    assert filtered_df.dtypes == docs.dtypes
    assert_rows(filtered_df.select("doc_id", "text"), nontoxic_rows)


def test_drops_nothing_when_trained_without_labels(spark):
    chain = fit_chain(
        documents(spark, []), make_df(spark, LABELS_SCHEMA, []), CATEGORIES
    )
    assert drop_toxic(documents(spark, [(1, INSULTS[0])]), chain, "toxic").count() == 1
    assert score_toxicity(documents(spark, []), chain).collect() == []


def test_held_out_predictions_are_accurate_on_full_table(spark, data_root):
    docs, labels = (
        read_table(spark, str(data_root / "sf0.1"), name)
        for name in ("documents", "labels")
    )
    is_held_out = col("doc_id") % 4 == 0
    chain = fit_moderation_chain(docs, labels.filter(~is_held_out))
    scored_df = score_toxicity(docs.join(labels.filter(is_held_out), "doc_id"), chain)
    flag_rate_by_label = dict(
        scored_df.groupBy("toxic")
        .agg(avg((col("toxicity.toxic") > 0.5).cast("int")))
        .collect()
    )
    assert flag_rate_by_label[1] > 0.85 and flag_rate_by_label[0] < 0.01

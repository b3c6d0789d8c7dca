"""Test language identification on synthetic languages and hosts."""

import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, isnull

from kerbside.llm.language import (
    extract_declared_language,
    fit_text_model,
    identify_languages,
)
from kerbside.llm.queries import language_id, read_table
from tests.llm.corpora import WORDS, documents, generate_text, with_conflicting_columns
from tests.support import assert_rows, make_df, collect_dicts

PAGE_SCHEMA = "case string, text string, declared string, url string"
AMBIGUOUS_CASES = {
    "its host": ("123", None, "https://user@CC.shop.example:8080/x", "cc"),
    "its domain": ("", None, "http://new.news.example/", "bb"),
    "its suffix": (None, None, "http://unseen.co.zz/", "cc"),
    "its declaration": ("?!", "BB", None, "bb"),
    "nothing": (None, "", "", "aa"),
    "an unknown declaration": (None, "zz", None, "aa"),
    "its host, against a declaration that every page makes": (
        "",
        "aa",
        "http://www.news.example/",
        "bb",
    ),
    "its text, against all else": (
        generate_text(random.Random(1), 50_000, "cc"),
        "bb",
        "http://www.news.example/",
        "cc",
    ),
}


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(11)
    labelled_rows = [
        (0, generate_text(rng, 200, language), language)
        for language in WORDS
        for _ in range(5)
    ]
    return fit_text_model(
        documents(
            spark,
            [*labelled_rows, (1, None, "aa"), (2, "unlabelled", None), (None, "", "")],
        )
    )


@pytest.fixture(scope="module")
def verdicts(spark, model):
    rng = random.Random(12)
    sites = [
        ("aa", "aa", "http://www.shop.example/", 200),
        ("cc", None, "http://cc.shop.example/", 30),
        ("bb", "aa", "http://www.news.example/", 40),
        ("bb", "bb", "http://honest.example/", 20),
        ("cc", None, "known.co.zz", 30),
    ]
    pages = [
        (lang, generate_text(rng, 12, lang), declared, url)
        for lang, declared, url, count in sites
        for _ in range(count)
    ]
    pages += [pages[0], *((case, *page[:3]) for case, page in AMBIGUOUS_CASES.items())]
    predictions = collect_dicts(
        identify_languages(
            with_conflicting_columns(make_df(spark, PAGE_SCHEMA, pages)), model
        )
    )
    assert len(predictions) == len(pages)
    return predictions


def test_identifies_unambiguous_texts_regardless_of_declared_language(verdicts):
    unambiguous_rows = [row for row in verdicts if row["case"] in WORDS]
    assert all(
        row["language"] == row["text_language"] == row["case"]
        and row["confidence"] > 0.99
        for row in unambiguous_rows
    )
    assert {row["host"] for row in unambiguous_rows} == {"extra"}


@pytest.mark.parametrize("case", AMBIGUOUS_CASES)
def test_resolves_ambiguous_page_from_strongest_signal(verdicts, case):
    (row,) = (row for row in verdicts if row["case"] == case)
    assert row["language"] == AMBIGUOUS_CASES[case][3]


def test_confidence_falls_back_to_corpus_prior_without_evidence(verdicts):
    (row,) = (row for row in verdicts if row["case"] == "nothing")
    assert (row["text_language"], row["confidence"]) == (
        None,
        pytest.approx((201 + 1) / (322 + 3)),
    )


def test_extracts_declared_language_from_html_or_meta_tag(spark):
    cases = {
        "<HTML id=x LANG='de-AT'>": "de",
        "<html xml:lang=fr>": "fr",
        '<html data-lang="de"><p lang="es">': None,
    }
    cases |= {
        '<html><meta content="pt_BR" property="og:locale">': "pt",
        '<html lang="">': None,
        None: None,
    }
    assert_rows(
        make_df(spark, "html string", zip(cases)).select(
            "html", extract_declared_language(col("html"))
        ),
        cases.items(),
    )


def test_empty_input_returns_no_rows_and_untrained_model_returns_null_language(
    spark, model
):
    assert identify_languages(make_df(spark, PAGE_SCHEMA, []), model).collect() == []
    unidentified_df = identify_languages(
        make_df(spark, PAGE_SCHEMA, [("a", "text", "aa", None)]),
        fit_text_model(documents(spark, [])),
    )
    assert_rows(unidentified_df, [("a", "aa", None, None, None, None)])


def test_language_id_query_matches_labels_on_full_tables(spark, export):
    labelled_df = language_id(spark, export).join(
        read_table(spark, export, "documents"), "doc_id", "left"
    )
    is_correct = col("text_language") == coalesce("lang", "declared")
    stats_by_table = (
        labelled_df.groupBy(isnull("doc_id"))
        .agg(F.count("*"), avg(is_correct.cast("int")))
        .collect()
    )
    row_counts = [
        read_table(spark, export, name).count() for name in ("documents", "pages")
    ]
    assert all(
        count == row_counts[is_page] and accuracy > 0.95
        for is_page, count, accuracy in stats_by_table
    )

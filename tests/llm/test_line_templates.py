"""Tests for template-based line deduplication, using synthetic boilerplate."""

import random
from itertools import combinations

import pytest
from pyspark.sql import DataFrameWriter

from kerbside.llm.line_templates import (
    TemplateTree,
    drop_template_lines,
    recurring_templates,
)
from tests.llm.corpora import documents, generate_text
from tests.support import assert_rows

NAMES = ["alice", "bob", "carol", "dave", "erin"]


@pytest.fixture(scope="module")
def cases():
    """Return (doc_id, input text, expected text, expected number of dropped lines) tuples."""
    rng, rows = random.Random(2), []
    for index, name in enumerate(NAMES):
        content_lines = [
            generate_text(rng, 30),
            "",
            f"The same start {generate_text(rng, 7)}",
            f"{index} {index}0 7",
            f"第{index}章の本文",
        ]
        content_lines += ["Four documents are not enough"] * (index < 4)
        boilerplate_lines = [
            f"Posted by {name} on 2024-01-0{index} in the news section",
            f"Write to {name}@example.com",
            " " * index + "All rights\treserved.\r",
        ]
        rows.append(
            (
                index,
                "\n".join(
                    [boilerplate_lines[0], *content_lines, *boilerplate_lines[1:]]
                ),
                "\n".join(content_lines),
                3,
            )
        )
    duplicate_text = generate_text(rng, 20)
    long_text = generate_text(rng, 50_000)
    rows += [(doc_id, duplicate_text, duplicate_text, 0) for doc_id in range(10, 20)]
    rows += [
        (20, None, None, 0),
        (21, "", "", 0),
        (22, " \n", " \n", 0),
        (23, "again\n" * 9, "again\n" * 9, 0),
    ]
    rows += [(None, "All rights reserved.", "", 1)] + [
        (24, "All rights reserved.\nmine", "mine", 1)
    ] * 2
    rows += [(24, "same id\nother text", "same id\nother text", 0)]
    return [*rows, (25, "All rights reserved.\n" * 5000 + long_text, long_text, 5000)]


@pytest.fixture(scope="module")
def docs(spark, cases):
    return documents(spark, [case[:2] for case in cases])


def test_drops_only_lines_matching_recurring_templates(docs, cases):
    cleaned_df = drop_template_lines(docs)
    assert cleaned_df.columns == [*docs.columns, "n_dropped_lines"]
    assert_rows(
        cleaned_df.select("doc_id", "text", "n_dropped_lines"),
        [(doc_id, *rest) for doc_id, _, *rest in cases],
    )


def test_keep_first_preserves_template_lines_in_first_document(docs, cases):
    expected = [
        (doc_id, text if doc_id == 0 else cleaned_text)
        for doc_id, text, cleaned_text, _ in cases
    ]
    assert_rows(
        drop_template_lines(docs, keep_first=True).select("doc_id", "text"), expected
    )


def test_variable_fields_become_wildcards(docs):
    expected = [
        ("Posted by <*> on <*> in the news section", 5, 5),
        ("Write to <*>", 5, 5),
    ]
    assert_rows(
        recurring_templates(docs), [*expected, ("All rights reserved.", 8, 5008)]
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_template_lines(documents(spark, [])).collect() == []


def test_detects_template_in_long_line_with_many_variable_fields(spark):
    words = generate_text(random.Random(3), 300).split()
    texts = [
        " ".join(
            name if position % 20 == 10 else word for position, word in enumerate(words)
        )
        for name in NAMES
    ]
    template = texts[0].replace(NAMES[0], "<*>")
    assert_rows(
        recurring_templates(documents(spark, enumerate(texts))), [(template, 5, 5)]
    )


def test_templates_match_brute_force_pairwise_clustering_per_leaf(spark):
    rng, lines = random.Random(4), set()
    for n_tokens in (3, 4, 5, 7, 10, 15, 40):
        for _ in range(6):
            tokens = ["Same", "start", *rng.choices("abcdef", k=n_tokens - 2)]
            for _ in range(12):
                for position in rng.sample(range(2, n_tokens), n_tokens // 2):
                    tokens[position] = rng.choice("abcdef")
                lines.add(tuple(tokens))
    # Use a small vocabulary so that even the rarest (position, token) pairs occur in hundreds of these lines.
    lines |= {("Crowded", "leaf", *rng.choices("abc", k=38)) for _ in range(1200)}

    clusters = {line: {line} for line in lines}
    for left, right in combinations(lines, 2):
        if (len(left), left[:2]) == (len(right), right[:2]) and sum(
            map(str.__eq__, left, right)
        ) / len(left) >= 0.6:
            merged = clusters[left] | clusters[right]
            clusters |= dict.fromkeys(merged, merged)
    expected = [
        (
            " ".join(
                column[0] if len(set(column)) == 1 else "<*>"
                for column in zip(*cluster)
            ),
            len(cluster),
            len(cluster),
        )
        for cluster in set(map(frozenset, clusters.values()))
        if len(cluster) > 1
    ]
    docs = documents(spark, enumerate(map(" ".join, sorted(lines))))
    assert_rows(recurring_templates(docs, TemplateTree(min_documents=2)), expected)


@pytest.mark.parametrize("keep_first", [False, True])
def test_drops_lines_shared_by_two_distinct_texts_unless_short(spark, keep_first):
    rng = random.Random(5)
    shared_lines = [generate_text(rng, 150), "a b c d e f g h", "空白のない長い行" * 3]
    duplicate_text = generate_text(rng, 60)
    rows = [(8, duplicate_text), (9, duplicate_text)]
    expected = [(8, duplicate_text), (9, duplicate_text)]
    for doc_id, name in enumerate(NAMES[:2]):
        content_lines = [
            generate_text(rng, 20),
            "a b c d e f g",
            f"Short start {name * 20}",
        ]
        text = "\n".join(
            [
                *shared_lines,
                f"This page was last edited by {name} in the morning",
                *content_lines,
            ]
        )
        rows.append((doc_id, text))
        expected.append(
            (doc_id, text if keep_first and doc_id == 0 else "\n".join(content_lines))
        )
    assert_rows(
        drop_template_lines(documents(spark, rows), keep_first=keep_first).select(
            "doc_id", "text"
        ),
        expected,
    )


@pytest.mark.parametrize("n_variants", [3, 100])
def test_line_variants_do_not_materialize_one_row_per_token(
    spark, monkeypatch, n_variants
):
    rng = random.Random(6)
    row_counts = []
    original_write = DataFrameWriter.parquet

    def write_and_count(writer, path):
        original_write(writer, path)
        row_counts.append(spark.read.parquet(path).count())

    prefixes = [generate_text(rng, 200) for _ in range(4)]
    texts = [
        f"{prefix} by{'e' * variant}"
        for prefix in prefixes
        for variant in range(n_variants)
    ]
    docs = documents(spark, enumerate(texts))
    monkeypatch.setattr(DataFrameWriter, "parquet", write_and_count)
    assert_rows(
        drop_template_lines(docs).select("text", "n_dropped_lines"),
        [("", 1)] * len(texts),
    )
    assert max(row_counts) == len(texts)


def test_transitive_clustering_is_consistent_across_leaf_sizes(spark):
    texts, expected = [], []
    for first_token, n_lines in zip(NAMES, (5, 63, 64, 65, 130)):
        tokens = [first_token, "wrote", *"abcdefgh"]
        # Each line just meets the similarity threshold with the previous one; the last misses it by one token.
        for index in range(n_lines):
            changed_positions = (
                range(2, 7) if index == n_lines - 1 else range(2 + index % 2, 10, 2)
            )
            tokens = [
                token + "x" * (position in changed_positions)
                for position, token in enumerate(tokens)
            ]
            texts.append(" ".join(tokens))
        expected.append((f"{first_token} wrote" + " <*>" * 8, n_lines - 1, n_lines - 1))
    assert_rows(recurring_templates(documents(spark, enumerate(texts))), expected)


def test_masks_digits_emails_and_urls_and_normalizes_whitespace(spark):
    texts = [f"Item {value} sold" for value in [*"0123456789", "a@b", "a://b"]]
    texts += [f"Item{whitespace}on offer" for whitespace in [*"\t\x0b\x0c\r ", "  "]]
    expected = [("Item <*> sold", 12, 12), ("Item on offer", 6, 6)]
    assert_rows(recurring_templates(documents(spark, enumerate(texts))), expected)

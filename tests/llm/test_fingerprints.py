"""Test MinHash similarity estimates against exact Jaccard similarities."""

import random
from statistics import mean

import pytest
from pyspark.sql.functions import col

from kerbside.llm.fingerprints import MinHasher, fingerprint_to_hex
from tests.llm.corpora import generate_text, get_shingles
from tests.support import get_executed_plan, make_df


def estimates(spark, hasher, pairs):
    pairs_df = make_df(
        spark,
        "at int, one string, other string",
        [(index, *pair) for index, pair in enumerate(pairs)],
    )
    fingerprints_df = pairs_df.withColumns(
        {name: hasher.fingerprint(col(name)) for name in ("one", "other")}
    )
    return [
        row[1]
        for row in sorted(
            fingerprints_df.select(
                "at", hasher.similarity(col("one"), col("other"))
            ).collect()
        )
    ]


@pytest.mark.parametrize(
    "hasher",
    [MinHasher(), MinHasher(bins=512, bits=1), MinHasher(bins=128, bits=16)],
    ids=str,
)
def test_estimates_are_accurate_and_unbiased_for_short_and_long_texts(spark, hasher):
    rng = random.Random(8)
    pairs = []
    exact_similarities = []
    for n_words in [8] * 60 + [40] * 60 + [1500] * 30:
        common_prefix = generate_text(rng, n_words)
        pairs.append(
            [
                f"{common_prefix} {generate_text(rng, rng.randint(1, n_words // 2))}"
                for _ in range(2)
            ]
        )
        left, right = (get_shingles(text, 5) for text in pairs[-1])
        exact_similarities.append(len(left & right) / len(left | right))
    errors = [
        estimate - exact
        for estimate, exact in zip(estimates(spark, hasher, pairs), exact_similarities)
    ]
    assert max(map(abs, errors)) < 0.25
    assert all(
        abs(mean(group_errors)) < 0.02
        for group_errors in (errors[:60], errors[60:120], errors[120:])
    )


def test_similarity_is_one_for_same_words_and_low_for_unrelated_short_texts(spark):
    long_text = generate_text(random.Random(1), 100_000)
    matching_pairs = [
        (None, ""),
        ("", " \n"),
        ("One  two", "one\ttwo"),
        (long_text, long_text),
    ]
    unrelated_pairs = [("", "word"), *((f"left{n}", f"right{n}") for n in range(100))]
    similarities = estimates(spark, MinHasher(), matching_pairs + unrelated_pairs)
    assert similarities[: len(matching_pairs)] == [1.0] * len(matching_pairs)
    assert all(0 <= estimate < 0.1 for estimate in similarities[len(matching_pairs) :])


def test_start_and_end_of_long_text_are_weighted_equally(spark):
    prefix, left_suffix, right_suffix = (
        generate_text(random.Random(seed), 30_000) for seed in range(3)
    )
    assert estimates(
        spark, MinHasher(), [(f"{prefix} {left_suffix}", f"{prefix} {right_suffix}")]
    ) == pytest.approx([1 / 3], abs=0.1)


def test_fingerprints_are_packed_without_python_udf_or_shuffle(spark):
    hex_df = spark.range(2).select(
        fingerprint_to_hex(MinHasher().fingerprint(col("id").cast("string")))
    )
    assert [len(bytes.fromhex(row[0])) for row in hex_df.collect()] == [128, 128]
    assert not any(node in get_executed_plan(hex_df) for node in ("Exchange", "Python"))
    assert estimates(spark, MinHasher(), []) == []

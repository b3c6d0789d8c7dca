"""Test the array helpers, solver and DataFrame helpers shared by the corpus operators."""

from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as some
from pyspark.sql.functions import col, desc

from kerbside.llm import batches, frames
from kerbside.llm.hashing import Words, hash_shingles
from kerbside.llm.linear import SparseMatrix, fit_logistic
from kerbside.session import session_settings
from kerbside.sources.storage import get_shared_dir
from tests.support import assert_rows

fast_settings = settings(
    max_examples=150, deadline=None, database=None, derandomize=True
)
edge_case_texts = some.lists(some.sampled_from([*"ab \n\0é\xa0", "aaaaaaaa"])).map(
    "".join
)


@fast_settings
@given(some.lists(some.integers(0, 2**63 - 1) | some.integers(0, 300)))
def test_integer_packing_round_trips(numbers):
    assert (
        batches.unpack_integers(
            batches.pack_integers(np.array(numbers, np.int64))
        ).tolist()
        == numbers
    )


@fast_settings
@given(some.lists(some.none() | edge_case_texts), some.integers(1, 3))
def test_shingle_hashes_are_equal_iff_shingles_are_equal(texts, width):
    hashes = hash_shingles(
        Words.of(pa.array(["cut off", *texts], pa.string())[1:]).hashes(), width
    )
    pairs = set()
    for text, text_hashes in zip(texts, hashes.lists(), strict=True):
        words = (text or "").encode().split()
        starts = range(max(len(words) - width + 1, min(len(words), 1)))
        pairs |= set(
            zip(
                (tuple(words[start : start + width]) for start in starts),
                text_hashes.tolist(),
                strict=True,
            )
        )
    assert (
        len(pairs)
        == len(dict(pairs))
        == len({shingle_hash for _, shingle_hash in pairs})
    )


def test_logistic_regression_recovers_weights_from_dense_and_sparse_features():
    rng = np.random.default_rng(1)
    dense = rng.normal(size=(20_000, 3)) * (rng.random((20_000, 3)) < 0.7)
    labels = (rng.logistic(size=20_000) < dense @ [2, -1, 0] + 0.5).astype(float)
    labels[::5] = np.nan
    for features in (
        dense,
        SparseMatrix(*dense.nonzero(), dense[dense.nonzero()], dense.shape),
    ):
        model = fit_logistic(features, labels, penalty=0.1)
        assert [*model.weights, model.bias] == pytest.approx([2, -1, 0, 0.5], abs=0.1)
    assert (
        fit_logistic(dense, labels, 0.1, usable=np.array([True, False, True])).weights[
            1
        ]
        == 0
    )


def test_prefix_sum_accumulates_across_range_partitions(spark):
    numbers_df = spark.range(1000, numPartitions=4)
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        result_df = frames.with_exclusive_prefix_sum(
            numbers_df, [desc("id")], col("id"), "before"
        )
    assert_rows(
        result_df, [(number, sum(range(number + 1, 1000))) for number in range(1000)]
    )


def test_staged_operator_leaves_only_its_result_in_shared_dir(spark):
    shared_dir = Path(get_shared_dir(spark).removeprefix("file:"))
    existing_paths = set(shared_dir.iterdir())
    result_df = frames.staged(lambda df: frames.stage(frames.stage(df)))(spark.range(3))
    assert len(set(shared_dir.iterdir()) - existing_paths) == 1
    assert result_df.count() == 3

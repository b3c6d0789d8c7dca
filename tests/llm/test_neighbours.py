"""Tests for the Voronoi kNN join, checked against a brute-force search."""

import math

import numpy as np
import pytest

from kerbside.llm import neighbours
from kerbside.llm.neighbours import VoronoiLayout, nearest_neighbours
from kerbside.llm.queries import top_k_search
from tests.llm.corpora import with_conflicting_columns
from tests.support import assert_rows, make_df

INT_VECTOR_SCHEMA = "vec_id bigint, embedding array<bigint>"
SMALL_TILES = VoronoiLayout(pivots=24, tile_queries=8, tile_rows=50)


def brute_force_top_k(queries, data, k):
    for query_id, query in queries:
        scored = sorted(
            (-sum(a * b for a, b in zip(query, vector)), i)
            for i, vector in data
            if i != query_id
        )
        yield from (
            (query_id, rank, i, -negated_score)
            for rank, (negated_score, i) in enumerate(scored[:k], 1)
        )


def test_pruning_limits_replication_of_clustered_data(spark, monkeypatch):
    rng = np.random.default_rng(2)
    centres = 1000 * np.vstack([np.eye(4, dtype=int), -np.eye(4, dtype=int)])
    data = list(
        enumerate(
            (
                centres[rng.integers(8, size=600)] + rng.integers(-9, 10, (600, 4))
            ).tolist()
        )
    )
    replica_counts = []

    def count_replicas(
        queries, data, members, routes, layout, original_tiles=neighbours._tiles
    ):
        replica_counts.append(
            data.join(routes, "cell").filter("distance >= needed_from").count()
        )
        replica_counts.append(data.count() * members.select("group").distinct().count())
        return original_tiles(queries, data, members, routes, layout)

    monkeypatch.setattr(neighbours, "_tiles", count_replicas)
    result_df = nearest_neighbours(
        make_df(spark, INT_VECTOR_SCHEMA, data[::7]),
        make_df(spark, INT_VECTOR_SCHEMA, data),
        5,
        SMALL_TILES,
    )
    assert_rows(result_df, brute_force_top_k(data[::7], data, 5))
    assert replica_counts[0] < replica_counts[1] / 4


def test_ranking_is_exact_with_ties_skew_zero_vectors_and_unequal_lengths(spark):
    vectors = np.random.default_rng(3).integers(-3, 4, (200, 3)).tolist()
    data = list(
        enumerate(
            [
                *vectors,
                *[[3, 3, 3]] * 100,
                [0, 0, 0],
                [],
                [2],
                [2**30, 1, 1, 5],
                [2**30, 2],
            ]
        )
    )
    queries = data[::9] + data[-5:]
    edge_case_rows = [
        data[0],
        (0, [9, 9, 9]),
        (None, [9, 9, 9]),
        (1000, None),
        (1001, [9, None]),
    ]
    input_dfs = (
        with_conflicting_columns(
            make_df(spark, INT_VECTOR_SCHEMA, rows + edge_case_rows)
        )
        for rows in (queries, data)
    )
    assert_rows(
        nearest_neighbours(*input_dfs, 7, SMALL_TILES),
        brute_force_top_k(queries, data, 7),
    )


def test_top_k_search_rounds_down_and_excludes_non_finite_vectors(spark, tmp_path):
    valid_rows = [(0, [0.5, -0.01]), (1, [0.3, 0.26]), (20, [-0.3, 1.0])]
    invalid_rows = [
        (40, [math.nan, 1.0]),
        (2, [math.inf, 1.0]),
        (3, None),
        (4, [None, 1.0]),
    ]
    make_df(
        spark, "vec_id bigint, embedding array<float>", valid_rows + invalid_rows
    ).write.parquet(f"{tmp_path}/embeddings.parquet")
    result_df = top_k_search(spark, str(tmp_path))
    assert result_df.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "bigint"),
    ]
    assert_rows(
        result_df, [(0, 1, 1, 592), (0, 2, 20, -704), (20, 1, 1, 644), (20, 2, 0, -704)]
    )


@pytest.mark.parametrize(
    ("queries", "data"), [([], []), ([(1, [0.5])], []), ([(1, [0.5])], [(2, [0.5])])]
)
def test_handles_empty_and_single_row_float_inputs(spark, queries, data):
    input_dfs = (
        make_df(spark, "vec_id bigint, embedding array<double>", rows)
        for rows in (queries, data)
    )
    assert_rows(nearest_neighbours(*input_dfs, 3), brute_force_top_k(queries, data, 3))

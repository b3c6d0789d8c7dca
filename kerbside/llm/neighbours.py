"""Exact top-k search by inner product, as a Voronoi kNN join (Lu, Shen, Chen and Ooi, 2012).

An extra coordinate maps all data onto a sphere, where a higher inner product means a shorter
distance (Bachrach and others, 2014). Queries and data are then assigned to the cell of their nearest
pivot. Per-cell statistics bound the distance to the k-th neighbour of the cell's queries, which
determines the candidate data rows. Query cells are packed into groups, each data row is replicated
only to the groups it is a candidate for, and each group is searched by matrix multiplication in
tiles of bounded size.

Pruning depends on the data: clustered vectors are replicated to few groups, while unstructured
vectors are replicated to all. The result is exact either way.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    broadcast,
    ceil,
    col,
    desc,
    explode,
    forall,
    hypot,
    isnotnull,
    lit,
    pmod,
    sequence,
    xxhash64,
)
from pyspark.sql.types import IntegralType

from kerbside.llm.batches import Ragged, concat_ranges, build_struct_array
from kerbside.llm.frames import stage, staged
from kerbside.operators.ranking import top_k_per_group

_KMEANS_ITERATIONS = 5
_SAMPLE_PER_PIVOT = 16
_QUERY_BATCH_SIZE = 128
# Widen the distance bounds by far more than the floating-point error on the unit sphere.
_TOLERANCE = 1e-5


@dataclass(frozen=True)
class VoronoiLayout:
    """Partitioning settings for the kNN join; they do not affect the result.

    ``pivots`` pivots are fitted on 16 times as many sampled queries and data rows. A task compares
    about ``tile_queries`` queries with ``tile_rows`` data rows at a time. The broadcast routing
    table has at most ``pivots`` squared rows.
    """

    pivots: int = 256
    tile_queries: int = 4096
    tile_rows: int = 8192


@staged
def nearest_neighbours(
    queries: DataFrame, data: DataFrame, k: int, layout: VoronoiLayout = VoronoiLayout()
) -> DataFrame:
    """Return up to ``k`` data rows with the highest inner product for each query, excluding the query's own id.

    Both inputs have ``vec_id`` and ``embedding``; other columns are ignored. Returns ``query_id``,
    ``rank`` (1-based), ``vec_id`` and ``score``. Ties are broken by the smaller id. If both inputs
    hold integers, the score is an exact long and must not overflow; otherwise it is a double.

    Rows with a null id, a null vector, or a null or non-finite component are dropped. Shorter
    vectors are zero-padded. Rows are deduplicated by id, keeping the smallest vector.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    is_integral = all(
        isinstance(df.schema["embedding"].dataType.elementType, IntegralType)
        for df in (queries, data)
    )
    numeric_type = "long" if is_integral else "double"
    queries, data = (
        stage(_filter_valid_vectors(df, numeric_type)) for df in (queries, data)
    )

    width = queries.union(data).agg(F.max(F.size("embedding"))).first()[0] or 0
    sphere = _SphereTransform(width, data.agg(F.max("norm")).first()[0] or 1.0)
    pivots = _fit_pivots(queries, data, sphere, layout.pivots)
    queries, data = _assign_cells(queries, sphere.place_queries, pivots), _assign_cells(
        data, sphere.place_data, pivots
    )

    query_tiles, data_tiles = _tiles(
        queries, data, *_plan_groups(queries, data, pivots, k, layout), layout
    )
    query_id_type, data_id_type = (
        df.schema["vec_id"].dataType.simpleString() for df in (queries, data)
    )
    candidates = query_tiles.cogroup(data_tiles).applyInArrow(
        lambda query_tile, data_tile: _search_tile(query_tile, data_tile, width, k),
        f"query_id {query_id_type}, vec_id {data_id_type}, score {numeric_type}",
    )
    top_k = top_k_per_group(
        candidates, ["query_id"], [desc("score"), "vec_id"], k, "rank"
    )
    return top_k.select("query_id", "rank", "vec_id", "score")


def _filter_valid_vectors(rows: DataFrame, numeric_type: str) -> DataFrame:
    is_finite = forall(
        "embedding", lambda value: F.abs(value.cast("double")) < float("inf")
    )
    valid = rows.filter(isnotnull("vec_id") & is_finite)
    vectors = valid.groupBy("vec_id").agg(
        F.min(col("embedding").cast(f"array<{numeric_type}>")).alias("embedding")
    )
    return vectors.withColumn(
        "norm", aggregate("embedding", lit(0.0), lambda norm, value: hypot(norm, value))
    )


def _to_padded_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    ragged = Ragged.from_arrow(vectors)
    padded = np.zeros(len(vectors) * width, ragged.values.dtype)
    padded[concat_ranges(np.arange(len(vectors)) * width, ragged.lengths())] = (
        ragged.values
    )
    return padded.reshape(len(vectors), width)


@dataclass(frozen=True)
class _SphereTransform:
    """Maps vectors onto a unit sphere with an extra dimension, where the nearest row has the highest inner product."""

    width: int
    largest_norm: float

    def place_data(self, vectors: pa.Array) -> np.ndarray:
        scaled = _to_padded_matrix(vectors, self.width) / self.largest_norm
        return np.column_stack(
            [scaled, np.sqrt(np.maximum(1 - (scaled**2).sum(axis=1), 0))]
        )

    def place_queries(self, vectors: pa.Array) -> np.ndarray:
        points = _to_padded_matrix(vectors, self.width + 1).astype(np.float64)
        norms = np.hypot.reduce(np.abs(points), axis=1, keepdims=True)
        return points / np.where(norms > 0, norms, 1)


def _pairwise_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    squared_distances = (
        (left**2).sum(axis=1)[:, None] + (right**2).sum(axis=1) - 2 * left @ right.T
    )
    return np.sqrt(np.maximum(squared_distances, 0))


def _fit_pivots(
    queries: DataFrame, data: DataFrame, sphere: _SphereTransform, n_pivots: int
) -> np.ndarray:
    """Fit the pivots with a few k-means iterations on a bounded sample."""

    def sample_embeddings(rows: DataFrame) -> pa.ChunkedArray:
        return (
            rows.orderBy(xxhash64("vec_id"))
            .limit(n_pivots * _SAMPLE_PER_PIVOT)
            .toArrow()["embedding"]
        )

    points = np.vstack(
        [
            sphere.place_queries(sample_embeddings(queries)),
            sphere.place_data(sample_embeddings(data)),
        ]
    )
    if not len(points):
        return np.zeros((1, sphere.width + 1))
    pivots = np.random.default_rng(0).permutation(np.unique(points, axis=0))[:n_pivots]
    for _ in range(_KMEANS_ITERATIONS):
        assignments = _pairwise_distances(points, pivots).argmin(axis=1)
        pivots = np.array(
            [
                points[assignments == cell].mean(axis=0)
                for cell in np.unique(assignments)
            ]
        )
    return pivots


def _assign_cells(
    rows: DataFrame, project: Callable[[pa.Array], np.ndarray], pivots: np.ndarray
) -> DataFrame:
    """Add each row's ``cell`` and its ``distance`` from the cell's pivot."""

    def find_nearest_pivot(vectors: pa.Array) -> pa.Array:
        distances = _pairwise_distances(project(vectors), pivots)
        return build_struct_array(
            cell=distances.argmin(axis=1), distance=distances.min(axis=1)
        )

    nearest = arrow_udf(find_nearest_pivot, "cell long, distance double")("embedding")
    return stage(
        rows.withColumn("nearest", nearest).select("vec_id", "embedding", "nearest.*")
    )


def _plan_groups(
    queries: DataFrame,
    data: DataFrame,
    pivots: np.ndarray,
    k: int,
    layout: VoronoiLayout,
) -> tuple[DataFrame, DataFrame]:
    """Return the mapping from query cell to ``group``, and the routing table for data cells.

    A data row is routed to a group if its distance from its own pivot is at least ``needed_from``.
    """
    cell_stats = queries.groupBy("cell").agg(F.count("*"), F.max("distance")).collect()
    # Take k + 1 rows, since one of them may be the query itself.
    closest = top_k_per_group(
        data.select("cell", "distance"), ["cell"], ["distance"], k + 1, "rank"
    ).toArrow()
    pivot_dists = _pairwise_distances(pivots, pivots)

    cell_sizes, min_dists = {}, {}
    for cell, size, radius in cell_stats:
        upper_bounds = np.sort(
            radius
            + pivot_dists[cell, closest["cell"].to_numpy()]
            + closest["distance"].to_numpy()
        )
        kth_bound = upper_bounds[k] if len(upper_bounds) > k else np.inf
        cell_sizes[cell], min_dists[cell] = (
            size,
            pivot_dists[cell] - radius - kth_bound - _TOLERANCE,
        )

    groups = list(enumerate(_pack_cells(cell_sizes, pivot_dists, layout.tile_queries)))
    members = [(cell, group) for group, cells in groups for cell in cells]
    routes = [
        (data_cell, group, distance)
        for group, cells in groups
        for data_cell, distance in enumerate(
            np.min([min_dists[cell] for cell in cells], axis=0).tolist()
        )
    ]
    create_lookup = partial(
        _create_broadcast_df, queries.sparkSession, cell=pa.int64(), group=pa.int64()
    )
    return create_lookup(members), create_lookup(routes, needed_from=pa.float64())


def _create_broadcast_df(
    spark: SparkSession, rows: list[tuple], **columns: pa.DataType
) -> DataFrame:
    table = pa.Table.from_pylist(
        [dict(zip(columns, row)) for row in rows], pa.schema(columns)
    )
    return broadcast(spark.createDataFrame(table))


def _pack_cells(
    cell_sizes: dict[int, int], pivot_dists: np.ndarray, capacity: int
) -> list[list[int]]:
    """Greedily group the largest unassigned cell with its nearest cells, until the next would exceed ``capacity``."""
    groups, unassigned = [], sorted(
        cell_sizes, key=lambda cell: (-cell_sizes[cell], cell)
    )
    while unassigned:
        nearest = [
            unassigned[0],
            *sorted(unassigned[1:], key=pivot_dists[unassigned[0]].__getitem__),
        ]
        n_cells = np.searchsorted(
            np.cumsum([cell_sizes[cell] for cell in nearest]), capacity, side="right"
        )
        groups.append(nearest[: max(n_cells, 1)])
        unassigned = [cell for cell in unassigned if cell not in groups[-1]]
    return groups


def _tiles(
    queries: DataFrame,
    data: DataFrame,
    members: DataFrame,
    routes: DataFrame,
    layout: VoronoiLayout,
) -> tuple[GroupedData, GroupedData]:
    """Hash-partition each group's queries and data, and pair every query partition with every data partition.

    This bounds the tile size even when cells are skewed.
    """
    queries = queries.join(members, "cell")
    data = data.join(routes, "cell").filter("distance >= needed_from")

    def count_partitions(rows: DataFrame, size: int, name: str) -> DataFrame:
        return rows.groupBy("group").agg(ceil(F.count("*") / size).alias(name))

    query_parts = count_partitions(queries, layout.tile_queries, "query_parts")
    part_counts = broadcast(
        stage(
            query_parts.join(
                count_partitions(data, layout.tile_rows, "data_parts"), "group"
            )
        )
    )

    def hash_partition(count_col: str) -> Column:
        return pmod(xxhash64("vec_id"), col(count_col))

    def explode_partitions(count_col: str) -> Column:
        return explode(sequence(lit(0), col(count_col) - 1))

    def group_by_tile(
        rows: DataFrame, query_part: Column, data_part: Column
    ) -> GroupedData:
        tile_key = "group", query_part.alias("query_part"), data_part.alias("data_part")
        tiled = rows.join(part_counts, "group").select(*tile_key, "vec_id", "embedding")
        return tiled.groupBy("group", "query_part", "data_part")

    query_tiles = group_by_tile(
        queries, hash_partition("query_parts"), explode_partitions("data_parts")
    )
    return query_tiles, group_by_tile(
        data, explode_partitions("query_parts"), hash_partition("data_parts")
    )


def _search_tile(queries: pa.Table, data: pa.Table, width: int, k: int) -> pa.Table:
    """Return the top ``k + 1`` rows of one tile for each of its queries, minus any self-match."""
    data = data.sort_by("vec_id")
    query_vecs = _to_padded_matrix(queries["embedding"], width)
    data_vecs = _to_padded_matrix(data["embedding"], width)
    score_dtype = query_vecs.dtype
    # Doubles multiply many times faster than longs, and are exact below 2 ** 53.
    if (
        float(np.abs(query_vecs).max(initial=0))
        * float(np.abs(data_vecs).max(initial=0))
        * width
        < 2**53
    ):
        query_vecs = query_vecs.astype(np.float64, copy=False)
        data_vecs = data_vecs.astype(np.float64, copy=False)

    batch_results = [(np.zeros(0, int), np.zeros(0, int), np.zeros(0, score_dtype))]
    for start in range(0, len(query_vecs) if len(data_vecs) else 0, _QUERY_BATCH_SIZE):
        scores = query_vecs[start : start + _QUERY_BATCH_SIZE] @ data_vecs.T
        rows, columns = np.nonzero(_top_k_mask(scores, min(k + 1, len(data_vecs))))
        batch_results.append(
            (rows + start, columns, scores[rows, columns].astype(score_dtype))
        )
    rows, columns, scores = map(np.concatenate, zip(*batch_results))
    hits = pa.table(
        {
            "query_id": queries["vec_id"].take(rows),
            "vec_id": data["vec_id"].take(columns),
            "score": scores,
        }
    )
    return hits.filter(hits["query_id"].to_numpy() != hits["vec_id"].to_numpy())


def _top_k_mask(scores: np.ndarray, count: int) -> np.ndarray:
    """Return a mask of the ``count`` highest scores in each row, breaking ties by the lowest column index."""
    cutoff = np.partition(scores, -count, axis=1)[:, -count, None]
    higher, tied = scores > cutoff, scores == cutoff
    return higher | (
        tied
        & (
            tied.cumsum(axis=1, dtype=np.int32)
            <= count - higher.sum(axis=1, keepdims=True)
        )
    )

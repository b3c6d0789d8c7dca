"""Exact Jaccard similarity self-join of documents on word shingles, using grouped prefix filtering.

1. Shingles are ordered globally by ascending corpus frequency, estimated from hashed counts. Two
   similar sets must share at least one of their leading shingles, called the *prefix*.
2. Documents with identical shingles are deduplicated into one *set*, and sets with the same prefix
   and size form one *group*.
3. Groups that share a prefix shingle become candidate pairs, which are pruned by size, position
   and prefix overlap.
4. The remaining pairs are expanded to their member sets and verified on the full shingle sets.

A prefix shingle that occurs in many sets, as in a large cluster of near-duplicates, is a *hot* key
and generates no candidate pairs. Its sets are partitioned into blocks of bounded size instead. Block
pairs pass the same filters and are verified by a matrix product that returns one row per set, never
one per pair.

When only the connected components are needed, each block is first compared with a single neighbour.
A large number of sets connected this way forms a *cluster* (the ``family`` column). Its members are
still compared with outside sets, but not with each other again, so the cost of a large cluster of
near-duplicates is linear in its size.

The shingle order affects only performance, never which links are found. Shingles are compared by
their 64-bit hashes. See Bouros, Ge and Mamoulis: Spatio-textual similarity joins, 2012.
"""

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    ceil,
    coalesce,
    count,
    explode,
    expr,
    floor,
    greatest,
    inline,
    isnull,
    least,
    lit,
    log2,
    monotonically_increasing_id,
    nullif,
    pmod,
    posexplode,
    struct,
    when,
    xxhash64,
)

from kerbside.llm.batches import (
    Ragged,
    apply_to_texts,
    count_buckets,
    build_struct_array,
)
from kerbside.llm.frames import (
    document_key,
    to_keyed_rows,
    stage,
    staged,
    integer_divide,
    add_column_suffix,
)
from kerbside.llm.hashing import Words, hash_shingles
from kerbside.operators.graphs import connected_components

_MATRIX_COLUMNS = 4096
_NO_CLUSTER = -1


@dataclass(frozen=True)
class JaccardJoin:
    """Join settings. Documents are linked if their ``width``-word shingle sets have similarity >= ``threshold``.

    The other settings affect only how the work is distributed. A prefix shingle is hot if it occurs
    in more than ``crowd`` sets. A block is limited to roughly ``block_sets`` sets and
    ``block_shingles`` shingles. Shingle frequencies are counted in ``counters`` hash buckets, which are
    broadcast at four bytes each; on a larger corpus, more buckets mean fewer false-positive candidates.
    """

    width: int = 5
    threshold: float = 0.8
    crowd: int = 16
    block_sets: int = 512
    block_shingles: int = 1 << 19
    counters: int = 1 << 22

    def __post_init__(self):
        if self.width < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "width must be at least 1, and threshold above 0 and at most 1"
            )

    @property
    def ratio(self) -> tuple[int, int]:
        """The threshold as (numerator, denominator), so that rounding never drops a pair exactly at the threshold."""
        return Fraction(self.threshold).limit_denominator(10**6).as_integer_ratio()

    def links(self, overlap, size_a, size_b):
        """Check whether sets with the given overlap and sizes meet the threshold. Accepts columns or arrays."""
        numerator, denominator = self.ratio
        return overlap * denominator >= (size_a + size_b - overlap) * numerator

    def prefix_length(self, size: int) -> int:
        """Return one plus the maximum number of a set's shingles that can be missing from a linked set."""
        numerator, denominator = self.ratio
        return size * (denominator - numerator) // denominator + 1

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the distinct shingle hashes of each text in ascending order."""
        shingles = hash_shingles(Words.of(pc.ascii_lower(texts)).hashes(), self.width)
        sorted_hashes = (np.sort(hashes.view(np.int64)) for hashes in shingles.lists())
        return [
            np.concatenate([hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]])
            for hashes in sorted_hashes
        ]


def find_similarity_components(
    docs: DataFrame, join: JaccardJoin = JaccardJoin()
) -> DataFrame:
    """Link similar (``doc_id``, ``text``) rows and return the connected component of each input row.

    The output columns are ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in the
    component, including the row's own) and ``n_links`` (the number of other rows directly linked to it).

    Texts are tokenized on ASCII whitespace, and only A to Z are lowercased. A text shorter than the
    shingle width yields one shingle. A null or blank text has no shingles and no links. Duplicate rows
    count as separate copies. Rows with a null id are linked as usual but never supply the component id,
    so ``component_id`` is null if every id in the component is null. Other columns are ignored.
    """
    return _compute_components(docs, join, count_links=True).select(
        "key.doc_id", "n_shingles", "component_id", "n_links"
    )


def drop_near_duplicates(
    docs: DataFrame, join: JaccardJoin = JaccardJoin()
) -> DataFrame:
    """Keep the row with the smallest id in each ``find_similarity_components`` component, with all its columns.

    Null ids sort last. Rows with the same id and text are deduplicated, even if the text is blank.
    """
    retained_keys = (
        _compute_components(docs, join, count_links=False)
        .filter("is_first")
        .select("key")
    )
    return (
        to_keyed_rows(docs)
        .dropDuplicates(["key"])
        .join(retained_keys, "key", "left_semi")
        .select("row.*")
    )


@staged
def _compute_components(
    docs: DataFrame, join: JaccardJoin, count_links: bool
) -> DataFrame:
    texts = docs.select(document_key(), F.col("text").cast("string"))
    signatures = stage(_compute_signatures(texts, join))
    grouped = signatures.filter("size > 0").groupBy("digest", "group", "size")
    sets = stage(
        grouped.agg(
            F.min("row").alias("set"),
            count("*").alias("copies"),
            _min_document_key().alias("key"),
        )
    )

    links = _find_links(texts, signatures, sets, join, count_links)
    components = connected_components(links.select("set", "partner")).withColumnRenamed(
        "node", "set"
    )
    link_counts = links.groupBy("set").agg(F.sum("n_links").alias("n_links"))
    labelled_sets = sets.join(components, "set", "left").join(
        link_counts, "set", "left"
    )
    labelled_sets = stage(
        labelled_sets.withColumn("component", coalesce("component", "set"))
    )
    canonical_keys = stage(
        labelled_sets.groupBy("component").agg(_min_document_key().alias("first"))
    )
    n_links = coalesce("n_links", lit(0)) + F.col("copies") - 1
    by_digest = labelled_sets.join(canonical_keys, "component").select(
        "digest", "first", n_links.alias("n_links")
    )

    canonical_key = coalesce("first", "key")
    return signatures.join(by_digest, "digest", "left").select(
        "key",
        F.col("size").alias("n_shingles"),
        canonical_key["doc_id"].alias("component_id"),
        coalesce("n_links", lit(0)).alias("n_links"),
        (canonical_key == F.col("key")).alias("is_first"),
    )


def _min_document_key() -> Column:
    return F.min(struct(isnull("key.doc_id"), "key"))["key"]


def _compute_signatures(texts: DataFrame, join: JaccardJoin) -> DataFrame:
    """Compute each document's ``row`` id, ``group``, and shingle set ``size``, ``digest`` and ``prefix``."""

    def to_buckets(batch: pa.RecordBatch) -> np.ndarray:
        return np.concatenate(join.shingle_sets(batch["text"])) % join.counters

    counts = count_buckets(texts.select("text"), to_buckets, join.counters)
    broadcast_counts = texts.sparkSession.sparkContext.broadcast(
        counts.astype(np.float32)
    )

    def get_prefix(shingles: np.ndarray) -> np.ndarray:
        frequency_order = np.argsort(
            broadcast_counts.value[shingles % join.counters], kind="stable"
        )
        return shingles[frequency_order[: join.prefix_length(len(shingles))]]

    def build_signatures(batch: pa.Array) -> pa.Array:
        sets = join.shingle_sets(batch)
        return build_struct_array(
            size=pa.array(map(len, sets), pa.int64()),
            digest=pa.array(map(xxhash.xxh3_128_digest, sets), pa.binary()),
            prefix=pa.array(map(get_prefix, sets), pa.list_(pa.int64())),
        )

    signature = apply_to_texts(
        build_signatures, "size long, digest binary, prefix array<long>", F.col("text")
    )
    signatures = texts.select("key", signature.alias("signature")).select(
        "key", "signature.*"
    )
    return signatures.withColumns(
        {"row": monotonically_increasing_id(), "group": xxhash64("size", "prefix")}
    )


@staged
def _find_links(
    texts: DataFrame,
    rows: DataFrame,
    sets: DataFrame,
    join: JaccardJoin,
    count_links: bool,
) -> DataFrame:
    """Return (``set``, ``partner``, ``n_links``) edges that span every component.

    If ``count_links`` is true, ``n_links`` counts each of a set's links exactly once.
    """
    groups = stage(
        sets.groupBy("group", "size").agg(
            F.min("set").alias("row"), count("*").alias("members")
        )
    )
    postings = _build_shared_postings(
        rows.select("row", "prefix").join(groups, "row"), join
    )
    is_hot = F.col("holders") > join.crowd
    hottest_shingle = F.max(struct("holders", "shingle"))["shingle"].alias("home")
    hot_groups = stage(
        postings.filter(is_hot)
        .groupBy("group")
        .agg(count("*").alias("crowded"), hottest_shingle)
    )

    members = _assign_blocks(
        sets.withColumn("family", lit(_NO_CLUSTER)), hot_groups, join
    )
    if (
        not count_links
        and not (cluster_candidates := members.dropna(subset="neighbour")).isEmpty()
    ):
        clustered_sets = sets.join(
            _find_large_clusters(cluster_candidates, texts, join), "set", "left"
        ).fillna({"family": _NO_CLUSTER})
        members = _assign_blocks(clustered_sets, hot_groups, join)
    block_pairs = stage(_find_candidate_block_pairs(postings.filter(is_hot), members))
    self_pairs = groups.filter(F.col("members").between(2, join.crowd)).select(
        "group", "group"
    )
    group_pairs = _find_candidate_group_pairs(
        postings.filter(~is_hot), hot_groups, join
    ).union(self_pairs)
    set_pairs = stage(_expand_group_pairs(group_pairs, members, block_pairs))

    pair_members = members.join(
        set_pairs.select(explode(array("set_a", "set_b")).alias("set")),
        "set",
        "left_semi",
    )
    block_members = members.join(
        block_pairs.select(F.col("block_a").alias("block")), "block", "left_semi"
    )
    whole_sets = stage(
        _with_shingles(pair_members.unionByName(block_members).distinct(), texts, join)
    )
    verified_links = _verify_pairs(set_pairs, whole_sets, join).union(
        _verify_blocks(block_pairs, whole_sets, join)
    )
    return verified_links.union(
        members.filter(F.col("family") != _NO_CLUSTER).select("set", "family", lit(0))
    )


@staged
def _build_shared_postings(groups: DataFrame, join: JaccardJoin) -> DataFrame:
    """Build an inverted index with one row per group and prefix shingle, for shingles shared by multiple sets.

    ``holders`` is the number of sets with the shingle in their prefix. ``reach`` is the maximum size of
    a matching set whose first shared shingle is this one. ``unlisted`` is the group's suffix length,
    the number of shingles after its prefix.
    """
    numerator, denominator = join.ratio
    suffix_length = (F.col("size") - F.size("prefix")).alias("unlisted")
    groups = stage(groups.select("group", "size", "members", "prefix", suffix_length))
    postings = groups.select("*", posexplode("prefix").alias("position", "shingle"))
    shared_shingles = stage(
        postings.groupBy("shingle")
        .agg(F.sum("members").alias("holders"))
        .filter("holders > 1")
    )
    max_match_size = integer_divide(
        F.col("size") * denominator
        - F.col("position").cast("long") * (numerator + denominator),
        numerator,
    )
    shared_postings = postings.join(shared_shingles, "shingle")
    return shared_postings.select(
        "shingle", "holders", "group", "size", "unlisted", max_match_size.alias("reach")
    )


def _passes_size_filter() -> Column:
    return (F.col("size_a") <= F.col("reach_b")) & (F.col("size_b") <= F.col("reach_a"))


def _find_candidate_group_pairs(
    postings: DataFrame, crowds: DataFrame, join: JaccardJoin
) -> DataFrame:
    """Return candidate group pairs for links whose first shared shingle is not hot."""
    n_unindexed = F.col("unlisted") + coalesce("crowded", lit(0))
    postings = postings.join(crowds, "group", "left").withColumn(
        "unlisted", n_unindexed
    )
    size_a, size_b = F.col("size_a"), F.col("size_b")
    matches = add_column_suffix(postings, "a").join(
        add_column_suffix(postings, "b"),
        expr("shingle_a = shingle_b AND group_a < group_b")
        & join.links(least(size_a, size_b), size_a, size_b),
    )
    pairs = matches.groupBy("group_a", "group_b", "size_a", "size_b").agg(
        F.max("reach_a").alias("reach_a"),
        F.max("reach_b").alias("reach_b"),
        # Overlap upper bound: an unmatched indexed shingle in the prefix that ends first cannot be in the other set.
        (count("*") + F.max(greatest("unlisted_a", "unlisted_b"))).alias("most_shared"),
    )
    return pairs.filter(
        _passes_size_filter() & join.links(F.col("most_shared"), size_a, size_b)
    ).select("group_a", "group_b")


def _required_block_count(join: JaccardJoin) -> Column:
    return ceil(
        greatest(count("*") / join.block_sets, F.sum("size") / join.block_shingles)
    ).alias("n_blocks")


@staged
def _assign_blocks(sets: DataFrame, crowds: DataFrame, join: JaccardJoin) -> DataFrame:
    """Assign each set a ``block``, partitioning by size band and by cluster (or hottest shingle if unclustered).

    A set without hot shingles gets its own block. If a partition needs more than ``crowd`` blocks, each
    block gets a ``neighbour``: its parent in a binary tree over those blocks. With fewer blocks,
    pairwise comparison is cheaper than searching for clusters.
    """
    columns = ("set", "key", "group", "copies", "size", "family")
    blocking_key = coalesce(nullif("family", lit(_NO_CLUSTER)), "home").alias("home")
    hot_sets = stage(
        sets.join(crowds, "group").select(
            *columns, blocking_key, floor(log2("size")).alias("band")
        )
    )
    block_counts = stage(
        hot_sets.groupBy("home", "band").agg(_required_block_count(join))
    )
    block_index = pmod(xxhash64("set"), F.col("n_blocks"))
    block, parent = (
        xxhash64("home", "band", index)
        for index in (block_index, integer_divide(block_index, 2))
    )
    block_cols = block.alias("block"), when(
        F.col("n_blocks") > join.crowd, parent
    ).alias("neighbour")
    singletons = sets.join(crowds, "group", "left_anti").select(
        *columns, xxhash64("set").alias("block")
    )
    return (
        hot_sets.join(block_counts, ["home", "band"])
        .select(*columns, *block_cols)
        .unionByName(singletons, allowMissingColumns=True)
    )


@staged
def _find_large_clusters(
    members: DataFrame, texts: DataFrame, join: JaccardJoin
) -> DataFrame:
    """Cluster sets by comparing neighbouring blocks. Return (``set``, ``family``) for clusters exceeding one block."""
    block_cols = ("block", "neighbour")
    neighbour_pairs = members.select(
        least(*block_cols).alias("block_a"), greatest(*block_cols).alias("block_b")
    ).distinct()
    links = _verify_blocks(neighbour_pairs, _with_shingles(members, texts, join), join)
    clustered_sets = connected_components(links.select("set", "partner")).toDF(
        "set", "family"
    )
    clustered_sets = stage(clustered_sets.join(members.select("set", "size"), "set"))
    large_clusters = stage(
        clustered_sets.groupBy("family")
        .agg(_required_block_count(join))
        .filter("n_blocks > 1")
    )
    return clustered_sets.join(large_clusters, "family").select("set", "family")


def _not_same_cluster() -> Column:
    return (F.col("family_a") != F.col("family_b")) | (F.col("family_a") == _NO_CLUSTER)


def _find_candidate_block_pairs(postings: DataFrame, members: DataFrame) -> DataFrame:
    """Return candidate block pairs, in both directions, for new links whose first shared shingle is hot."""
    block_postings = postings.join(
        members.select("group", "family", "block").distinct(), "group"
    )
    bound_aggs = F.min("size").alias("size"), F.max("reach").alias("reach")
    bounds = stage(
        block_postings.groupBy("shingle", "family", "block").agg(*bound_aggs)
    )
    # Join blocks to clusters before expanding those to blocks, so intra-cluster pairs are never generated.
    clusters = add_column_suffix(bounds.select("shingle", "family").distinct(), "b")
    cluster_matches = add_column_suffix(bounds, "a").join(
        clusters, expr("shingle_a = shingle_b") & _not_same_cluster()
    )
    pairs = cluster_matches.join(
        add_column_suffix(bounds, "b"), ["shingle_b", "family_b"]
    ).filter(_passes_size_filter())
    return pairs.select("block_a", "block_b").distinct()


def _expand_group_pairs(
    group_pairs: DataFrame, members: DataFrame, block_pairs: DataFrame
) -> DataFrame:
    """Expand group pairs into set pairs, excluding those within one cluster or already covered by a block pair."""
    pairs = group_pairs.join(add_column_suffix(members, "a"), "group_a").join(
        add_column_suffix(members, "b"), "group_b"
    )
    unique_pairs = pairs.filter(
        expr("group_a != group_b OR set_a < set_b") & _not_same_cluster()
    )
    return unique_pairs.join(block_pairs, ["block_a", "block_b"], "left_anti").select(
        "set_a", "set_b"
    )


def _with_shingles(
    members: DataFrame, texts: DataFrame, join: JaccardJoin
) -> DataFrame:
    def hash_texts(batch: pa.Array) -> pa.Array:
        return pa.array(join.shingle_sets(batch), pa.list_(pa.int64()))

    shingles = apply_to_texts(hash_texts, "array<long>", F.col("text"))
    member_texts = texts.join(members, "key").dropDuplicates(["set"])
    return member_texts.select("set", "block", "copies", shingles.alias("shingles"))


def _verify_pairs(
    set_pairs: DataFrame, whole_sets: DataFrame, join: JaccardJoin
) -> DataFrame:
    pairs = set_pairs.join(add_column_suffix(whole_sets, "a"), "set_a").join(
        add_column_suffix(whole_sets, "b"), "set_b"
    )
    array_cols = (
        array_intersect("shingles_a", "shingles_b"),
        "shingles_a",
        "shingles_b",
    )
    edges = (
        expr(f"struct(set_{src} AS set, set_{dst} AS partner, copies_{dst} AS n_links)")
        for src, dst in ("ab", "ba")
    )
    return pairs.filter(
        join.links(*(F.size(col).cast("long") for col in array_cols))
    ).select(inline(array(*edges)))


def _verify_blocks(
    block_pairs: DataFrame, whole_sets: DataFrame, join: JaccardJoin
) -> DataFrame:
    def compare_tile(tile: pa.Table) -> pa.Table:
        return _compare_blocks(tile, join)

    both_blocks = explode(array_distinct(array("block_a", "block_b")))
    tiles = (
        block_pairs.filter("block_a <= block_b")
        .withColumn("block", both_blocks)
        .join(whole_sets, "block")
    )
    return tiles.groupBy("block_a", "block_b").applyInArrow(
        compare_tile, "set long, partner long, n_links long"
    )


def _compare_blocks(tile: pa.Table, join: JaccardJoin) -> pa.Table:
    """Compare two blocks, or one with itself. Return each linked set's link count and local component root."""
    set_ids = tile["set"].to_numpy()
    copy_counts = tile["copies"].to_numpy()
    left, right = (
        np.flatnonzero(pc.equal(tile["block"], tile[side]))
        for side in ("block_a", "block_b")
    )
    shingles = Ragged.from_arrow(tile["shingles"])
    sizes = shingles.lengths()
    adjacency = join.links(
        _count_shared_shingles(shingles, left, right), sizes[left, None], sizes[right]
    )
    rows, columns = np.nonzero(
        np.triu(adjacency, 1) if np.array_equal(left, right) else adjacency
    )
    src = np.concatenate([left[rows], right[columns]])
    dst = np.concatenate([right[columns], left[rows]])

    n_links = np.zeros(len(set_ids), np.int64)
    np.add.at(n_links, src, copy_counts[dst])
    roots = np.arange(len(set_ids))
    while (roots[src] != roots[dst]).any():
        np.minimum.at(roots, roots[src], roots[dst])
        roots = roots[roots]
    return pa.table(
        {"set": set_ids, "partner": set_ids[roots], "n_links": n_links}
    ).filter(n_links > 0)


def _count_shared_shingles(
    shingles: Ragged, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the matrix of intersection sizes between left and right sets. Not valid for a set paired with itself."""
    _, shingle_ids, frequencies = np.unique(
        shingles.values, return_inverse=True, return_counts=True
    )
    is_shared = frequencies[shingle_ids] > 1
    rows = shingles.owners()[is_shared]
    columns = (np.cumsum(frequencies > 1) - 1)[shingle_ids[is_shared]]
    overlaps = np.zeros((len(left), len(right)), np.int64)
    n_columns = np.count_nonzero(frequencies > 1)
    for start in range(0, n_columns, _MATRIX_COLUMNS):
        in_chunk = (start <= columns) & (columns < start + _MATRIX_COLUMNS)
        incidence = np.zeros(
            (len(shingles.offsets) - 1, min(_MATRIX_COLUMNS, n_columns - start)),
            np.float32,
        )
        incidence[rows[in_chunk], columns[in_chunk] - start] = 1
        overlaps += (incidence[left] @ incidence[right].T).astype(np.int64)
    return overlaps

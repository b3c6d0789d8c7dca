"""Test the grouped prefix-filtering Jaccard join against a brute-force all-pairs comparison."""

import random

import pytest

from kerbside.llm import jaccard
from kerbside.llm.jaccard import (
    JaccardJoin,
    drop_near_duplicates,
    find_similarity_components,
)
from kerbside.llm.queries import jaccard_join, read_table
from tests.llm.corpora import (
    documents,
    generate_text,
    get_shingles,
    replace_random_words,
)
from tests.support import assert_rows, to_sorted_tuples


def brute_force_clusters(rows, width, threshold_percent):
    shingle_sets = [get_shingles(text, width) for _, text in rows]
    neighbours = [[] for _ in rows]
    for i, a in enumerate(shingle_sets):
        for j, b in enumerate(shingle_sets[:i]):
            if (overlap := len(a & b)) and 100 * overlap >= threshold_percent * (
                len(a) + len(b) - overlap
            ):
                neighbours[i].append(j)
                neighbours[j].append(i)
    for index, (doc_id, _) in enumerate(rows):
        visited, frontier = set(), {index}
        while frontier:
            visited |= frontier
            frontier = {
                neighbour for node in frontier for neighbour in neighbours[node]
            } - visited
        member_ids = {rows[node][0] for node in visited} - {None}
        yield doc_id, len(shingle_sets[index]), min(member_ids, default=None), len(
            neighbours[index]
        )


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(5)
    texts = [
        None,
        "",
        " \n",
        "one",
        "ONE",
        "one two",
        "one\x0btwo ",
        "É a b",
        "é a b",
        "a\xa0b c",
        "a b c",
    ]
    for n_words, n_variants in ((60, 70), (25, 12), (200, 3), (12, 5)):
        base_text = generate_text(rng, n_words)
        texts += [
            replace_random_words(
                rng, base_text, rng.choices(["x", "y", generate_text(rng, 1)], k=n % 3)
            )
            for n in range(n_variants)
        ]
    chain_words = generate_text(rng, 80).split()
    texts += [" ".join(chain_words[start : start + 45]) for start in range(0, 35, 2)]
    # Similarities exactly at each threshold and just below it.
    texts += [
        " ".join(f"w{n}" for n in range(n_words)) for n_words in (10, 11, 12, 13, 14)
    ]
    # A two-word vocabulary makes every shingle a hot key and gives many distinct sets the same prefix.
    texts += [" ".join(rng.choices("pq", k=rng.randrange(8, 60))) for _ in range(90)]
    texts += [long_text := generate_text(rng, 60_000), long_text + " the end"]
    rng.shuffle(texts)
    return [
        *enumerate(texts),
        (None, "one"),
        (None, "no id at all"),
        (900, "twice the same"),
        (900, "twice the same"),
    ]


@pytest.mark.parametrize(
    "join",
    [JaccardJoin(3, 0.9), JaccardJoin(5, 0.8, crowd=3, block_sets=7, counters=16)],
    ids=["defaults", "tiny blocks and a useless order"],
)
def test_components_and_neighbour_counts_match_brute_force(spark, rows, join):
    expected = list(brute_force_clusters(rows, join.width, round(100 * join.threshold)))
    assert_rows(find_similarity_components(documents(spark, rows), join), expected)


def test_jaccard_join_query_matches_brute_force_on_full_table(spark, export):
    rows = to_sorted_tuples(
        read_table(spark, export, "documents").select("doc_id", "text")
    )
    assert_rows(jaccard_join(spark, export), brute_force_clusters(rows, 3, 90))


def test_deduplication_keeps_one_document_per_component_and_preserves_schema(spark):
    text = generate_text(random.Random(1), 80)
    expected = [
        (1, text + " more"),
        (4, None),
        (5, None),
        (6, "twice"),
        (None, "alone"),
    ]
    docs_df = documents(
        spark,
        [
            *expected,
            (3, text),
            (2, text.upper()),
            (None, text),
            (6, "twice"),
            (5, None),
        ],
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert_rows(deduplicated_df.select("doc_id", "text"), expected)


def test_large_clusters_avoid_all_pairs_comparison_without_losing_components(
    spark, monkeypatch
):
    rng = random.Random(9)
    words = generate_text(rng, 160).split()
    # Two large near-duplicate clusters bridged by just two texts, plus texts that share their shingles but join neither.
    texts = [
        " ".join([*words[start : start + 100], f"n{n}"])
        for start in (0, 27)
        for n in range(200)
    ]
    texts += [
        " ".join(words[start:end])
        for start, end in ((9, 109), (18, 118), (0, 70), (45, 160))
    ]
    rng.shuffle(texts)
    rows = list(enumerate(texts))
    block_pair_counts = []

    def spy_verify_blocks(block_pairs, *args, verify=jaccard._verify_blocks):
        block_pair_counts.append(block_pairs.filter("block_a <= block_b").count())
        return verify(block_pairs, *args)

    monkeypatch.setattr(jaccard, "_verify_blocks", spy_verify_blocks)
    deduplicated_df = drop_near_duplicates(
        documents(spark, rows), JaccardJoin(crowd=3, block_sets=8)
    )
    expected_ids = {
        (component_id,) for _, _, component_id, _ in brute_force_clusters(rows, 5, 80)
    }
    assert_rows(deduplicated_df.select("doc_id"), expected_ids)
    assert len(expected_ids) == 3
    # An all-pairs comparison of each cluster's 25 blocks would produce 325 pairs.
    assert sum(block_pair_counts) < 200


def test_deduplication_keeps_lowest_id_of_each_brute_force_component(spark, rows):
    deduplicated_df = drop_near_duplicates(
        documents(spark, rows), JaccardJoin(crowd=3, block_sets=7)
    )
    assert_rows(
        deduplicated_df.select("doc_id"),
        {
            (component_id,)
            for _, _, component_id, _ in brute_force_clusters(rows, 5, 80)
        },
    )


def test_empty_input_returns_no_components(spark):
    assert find_similarity_components(documents(spark, [])).collect() == []

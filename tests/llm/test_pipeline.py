"""Tests for each stage of the corpus pipeline, using a corpus with injected defects."""

import hashlib
import random
from collections import Counter

import pytest

import corpus_pipeline
from kerbside.llm.frames import stage
from tests.llm.corpora import (
    INSULTS,
    documents,
    generate_text,
    replace_random_words,
    split_words,
)
from tests.llm.test_bpe import requires_vocabulary
from tests.support import make_df, collect_dicts

pytestmark = requires_vocabulary

FOOTER = "Subscribe to our newsletter"
CLEAN = range(300)
TOXIC = range(300, 360)
BLANK = (500, 501)


def write_corpus(spark, data_dir, rows, labels):
    documents(spark, rows).write.parquet(f"{data_dir}/documents.parquet")
    make_df(spark, "doc_id bigint, quality int, toxic int", labels).write.parquet(
        f"{data_dir}/labels.parquet"
    )
    return str(data_dir)


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    """Return the input DataFrame and the output of each stage, keyed by stage name."""
    rng = random.Random(17)
    texts = {
        doc_id: generate_text(rng, 80) + f"\n{FOOTER}" * (doc_id % 10 == 0)
        for doc_id in CLEAN
    }
    texts |= {
        doc_id: replace_random_words(rng, generate_text(rng, 80), INSULTS)
        for doc_id in TOXIC
    }
    texts |= {
        400: texts[1],
        401: texts[2] + " extra",
        402: FOOTER,
        500: None,
        501: "",
        None: generate_text(rng, 80),
    }
    rows = [
        (doc_id, text, None, ["a", "b", None][(doc_id or 0) % 3])
        for doc_id, text in texts.items()
    ]
    labels = [(doc_id, 1, int(doc_id in TOXIC)) for doc_id in range(0, 360, 2)] + [
        (500, None, None)
    ]
    data_dir = write_corpus(
        spark, tmp_path_factory.mktemp("corpus"), [*rows, rows[3]], labels
    )

    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    stage_outputs = {"input": docs}
    for name, transform in corpus_pipeline.STAGES:
        stage_outputs[name] = docs = stage(transform(spark, docs, data_dir))
    return stage_outputs


def ids(df):
    return Counter(row.doc_id for row in df.select("doc_id").collect())


def test_all_stages_except_last_preserve_schema(results):
    assert [df.dtypes for df in results.values()][:-1] == [results["input"].dtypes] * 5


def test_each_filter_drops_only_its_injected_documents(results):
    input_ids, nontoxic_ids, line_dedup_ids, deduplicated_ids = (
        ids(results[name]) for name in list(results)[:4]
    )
    assert input_ids - nontoxic_ids == Counter(TOXIC)
    assert nontoxic_ids - line_dedup_ids == Counter([402])
    assert deduplicated_ids == Counter([*CLEAN, *BLANK, None])


def test_line_dedup_keeps_first_occurrence(results):
    rows = [row for row in collect_dicts(results["line_dedup"]) if row["text"]]
    assert [row["doc_id"] for row in rows if FOOTER in row["text"]] == [0]
    assert all(row["n_chars"] == len(row["text"]) for row in rows)


def test_sources_are_mixed_in_1_2_3_ratio(results):
    word_counts = Counter()
    for row in collect_dicts(results["source_mix"]):
        word_counts[row["source"]] += len(split_words(row["text"]))
    assert word_counts == pytest.approx({"a": 4014, "b": 8028, None: 12042}, abs=100)


def test_bpe_round_trips_every_mixed_row(results):
    expected_hashes = (
        (row.doc_id, hashlib.sha256(row.text.encode()).hexdigest())
        for row in results["source_mix"].collect()
    )
    encoded_rows = collect_dicts(results["bpe"])
    assert Counter(
        (row["doc_id"], row["decoded_sha256"]) for row in encoded_rows
    ) == Counter(expected_hashes)
    assert all(row["n_tokens"] == len(row["token_ids"]) > 0 for row in encoded_rows)


def test_empty_corpus_passes_through_all_stages(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], [])).collect()
        == []
    )

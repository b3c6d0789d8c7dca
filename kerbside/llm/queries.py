"""Queries that run the corpus operators on full tables with production settings.

Each query takes a Spark session and a directory containing its input tables as ``<table>.parquet``.
"""

import os
from collections.abc import Sequence
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    concat_ws,
    floor,
    length,
    lit,
    sha2,
    size,
    transform,
    when,
)

from kerbside.llm import bpe
from kerbside.llm.extraction import (
    extract_main_text,
    fit_token_weights,
    sample_weakly_labelled_pages,
)
from kerbside.llm.frames import with_exclusive_prefix_sum
from kerbside.llm.jaccard import JaccardJoin, find_similarity_components
from kerbside.llm.language import (
    extract_declared_language,
    fit_text_model,
    identify_languages,
)
from kerbside.llm.line_templates import drop_template_lines
from kerbside.llm.mixing import plan_mix
from kerbside.llm.neighbours import nearest_neighbours
from kerbside.llm.quality import score_quality
from kerbside.llm.toxicity import ToxicityChain, fit_chain, score_toxicity

RANK_FILE = "byte_bpe_multi_50k.tiktoken"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the corpus directory."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def load_multilingual_vocabulary(tokenizer_dir: str | None = None) -> bpe.Vocabulary:
    """Load the BPE vocabulary from ``tokenizer_dir``, defaulting to the ``TOKENIZER_DIR`` environment variable."""
    return bpe.Vocabulary.from_rank_file(
        Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANK_FILE)
    )


def assign_cyclic_weights(
    docs: DataFrame, cycle: Sequence[float] = (1, 2, 3)
) -> DataFrame:
    """Assign the weights in ``cycle`` round-robin to the sources, sorted by code point with nulls last."""
    ranked = with_exclusive_prefix_sum(
        docs.select("source").distinct(), [asc_nulls_last("source")], lit(1), "rank"
    )
    return ranked.select(
        "source",
        lit(list(cycle))[(col("rank") % len(cycle)).cast("int")].alias("weight"),
    )


def fit_moderation_chain(docs: DataFrame, labels: DataFrame) -> ToxicityChain:
    """Fit a classifier chain that predicts ``spam`` (a quality label of 0) and then ``toxic``."""
    return fit_chain(
        docs,
        labels.select("doc_id", (col("quality") == 0).alias("spam"), "toxic"),
        ["spam", "toxic"],
    )


def _with_main_text(pages: DataFrame) -> DataFrame:
    return extract_main_text(
        pages, fit_token_weights(sample_weakly_labelled_pages(pages))
    )


def top_k_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for every 20th id in ``embeddings``, quantized to steps of 1/64."""

    def quantize(value: Column) -> Column:
        return when(F.abs(value) < float("inf"), floor(value.cast("double") * 64))

    vectors = read_table(spark, data_dir, "embeddings").withColumn(
        "embedding", transform("embedding", quantize)
    )
    return nearest_neighbours(vectors.filter(col("vec_id") % 20 == 0), vectors, k=20)


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove recurring template lines from ``documents`` and count the lines dropped per document."""
    cleaned = drop_template_lines(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    return cleaned.select(
        "doc_id",
        "text",
        length("text").cast("long").alias("n_chars"),
        "n_dropped_lines",
    )


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's connected component and degree, at a Jaccard threshold of 0.9 on three-word shingles."""
    return find_similarity_components(
        read_table(spark, data_dir, "documents"), JaccardJoin(width=3, threshold=0.9)
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the language of ``pages`` and ``documents``, training the text model on the document labels.

    Each row has either a ``page_id`` or a ``doc_id``. Documents have no markup or URL.
    """
    docs, pages = (read_table(spark, data_dir, name) for name in ("documents", "pages"))
    pages = _with_main_text(pages).select(
        "page_id",
        "url",
        extract_declared_language(col("html")).alias("declared"),
        "text",
    )
    combined = docs.select("doc_id", "text").unionByName(
        pages, allowMissingColumns=True
    )
    return identify_languages(combined, fit_text_model(docs))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words taken from each document for a corpus-sized mix using ``assign_cyclic_weights``."""
    docs = read_table(spark, data_dir, "documents")
    planned = plan_mix(docs, assign_cyclic_weights(docs)).documents
    return planned.select("doc_id", "size", "source_size", "target", "taken", "source")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on ``labels`` and return each document's toxicity and spam probabilities, with an ``is_toxic`` flag."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    scored = score_toxicity(
        docs, fit_moderation_chain(docs, read_table(spark, data_dir, "labels"))
    )
    p_toxic = col("toxicity.toxic")
    p_spam = col("toxicity.spam")
    return scored.select(
        "doc_id",
        (p_toxic > 0.5).alias("is_toxic"),
        p_toxic.alias("p_toxic"),
        p_spam.alias("p_spam"),
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode ``documents``, returning token counts and SHA-256 digests of the ids and decoded bytes."""
    vocabulary = load_multilingual_vocabulary()
    encoded = bpe.encode(
        read_table(spark, data_dir, "documents"), vocabulary
    ).withColumns(
        {
            "n_tokens": size("token_ids").cast("long"),
            "ids_sha256": sha2(
                concat_ws(",", col("token_ids").cast("array<string>")), 256
            ),
        }
    )
    decoded = bpe.decode(encoded, vocabulary)
    return decoded.select(
        "doc_id", "n_tokens", "ids_sha256", sha2("decoded", 256).alias("decoded_sha256")
    )


def main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's article as plain text, using token weights fitted on pages with article markup."""
    pages = _with_main_text(
        read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    )
    return pages.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Co-train on ``labels`` and return each document's quality probabilities, with a ``keep`` flag."""
    scored = score_quality(
        *(read_table(spark, data_dir, name) for name in ("documents", "labels"))
    )
    return scored.withColumn("keep", col("quality") >= 0.5)

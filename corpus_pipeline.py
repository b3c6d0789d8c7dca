"""Five-stage pipeline that turns raw documents into a tokenized training mix.

Each stage takes a session, the previous stage's output, and the corpus directory. All stages
except the last preserve the input columns.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit, sha2, size, struct, when

from kerbside.llm import bpe
from kerbside.llm.frames import WORD_PATTERN, stage
from kerbside.llm.jaccard import drop_near_duplicates
from kerbside.llm.line_templates import drop_template_lines
from kerbside.llm.mixing import mix_documents
from kerbside.llm.queries import (
    assign_cyclic_weights,
    fit_moderation_chain,
    load_multilingual_vocabulary,
    read_table,
)
from kerbside.llm.toxicity import drop_toxic
from kerbside.session import build_session


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a moderation chain fitted on ``labels``. Null and blank texts are kept."""
    return drop_toxic(
        docs, fit_moderation_chain(docs, read_table(spark, sf_dir, "labels")), "toxic"
    )


def remove_recurring_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove each recurring line template from all but the first document containing it, and update ``n_chars``.

    Documents that lose all their words are dropped. All others are kept, including those that had no words.
    """
    row_without_text = struct("*").withField("text", lit(""))
    cleaned = drop_template_lines(
        docs.select("doc_id", "text", row_without_text.alias("row")), keep_first=True
    )
    is_changed = col("n_dropped_lines") > 0
    n_chars = when(is_changed, length("text")).otherwise(col("row.n_chars"))
    row = col("row").withField("text", col("text")).withField("n_chars", n_chars)
    return (
        cleaned.filter(~is_changed | col("text").rlike(WORD_PATTERN))
        .select(row.alias("row"))
        .select("row.*")
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate cluster (Jaccard threshold of 0.8 on five-word shingles)."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero to three times to match the cyclic source weights 1, 2, 3, 1, 2, 3 and so on."""
    return mix_documents(docs, assign_cyclic_weights(docs))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, ``token_ids``, ``n_tokens`` and the SHA-256 digest of the text decoded from the stored ids."""
    vocabulary = load_multilingual_vocabulary()
    decoded = bpe.decode(stage(bpe.encode(docs, vocabulary)), vocabulary)
    n_tokens = size("token_ids").cast("long")
    digest = sha2("decoded", 256)
    return decoded.select(
        "doc_id",
        "token_ids",
        n_tokens.alias("n_tokens"),
        digest.alias("decoded_sha256"),
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_recurring_lines),
    ("near_duplicates", remove_near_duplicates),
    ("source_mix", mix_sources),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, transform in STAGES:
        docs = stage(transform(spark, docs, sf_dir))
    return docs


def main() -> None:
    """Run the pipeline from a shell or through ``spark-submit``."""
    parser = argparse.ArgumentParser(
        description="Turn a corpus into a tokenized training mix."
    )
    parser.add_argument(
        "corpus", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("out", help="a new Parquet folder for the token ids")
    options = parser.parse_args()
    run(build_session("corpus-pipeline"), options.corpus).write.parquet(options.out)


if __name__ == "__main__":
    main()

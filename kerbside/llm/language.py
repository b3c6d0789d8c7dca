"""Language identification that combines a page's text, declared language and URL.

    P(language | page)  ~  P(text | language) * P(declared | language) * P(language | host)

The text likelihood comes from byte trigram counts over labelled documents. The other two factors
are estimated from the input pages, each of which votes for the language predicted from its text. A
declared language is therefore weighted by how reliable such declarations are in the corpus. Priors
are smoothed hierarchically: host towards domain, domain towards domain suffix, and suffix towards
the whole corpus. All estimates are leave-one-out, so a page's own vote never affects its score.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_position,
    coalesce,
    col,
    collect_list,
    exp,
    greatest,
    isnotnull,
    lit,
    log,
    lower,
    map_from_entries,
    nullif,
    regexp_extract,
    struct,
    transform,
    when,
)

from kerbside.llm.batches import Ragged, apply_to_texts, count_buckets
from kerbside.llm.frames import bind_once, stage, staged
from kerbside.llm.hashing import texts_to_bytes

# The model is sent to every task, at 128 kB per language.
MAX_LANGUAGES = 256
_BUCKET_BITS = 15
_GOLDEN_RATIO = np.uint32(0x9E3779B1)
_LETTER_TRANSLATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalpha() else 32 for byte in range(256)
).lower()
_HOST_LEVELS = ("suffix", "domain", "host")

_HTML_LANG_PATTERN = (
    r"""(?i)<html\s[^<>]*?(?<![\w-])lang\s*=\s*["']?\s*([a-z]{2,3})(?![a-z])"""
)
_META_LANG_PATTERN = r"""(?i)<meta\s(?=[^<>]*?(?:-language|:locale))[^<>]*?\bcontent\s*=\s*["']?([a-z]{2,3})(?![a-z])"""
_HOST_PATTERN = (
    r"^\s*(?:[a-z][a-z0-9+.-]*:(?=//))?(?://)?(?:[^/?#@]*@)?([^/?#:\s]*[^/?#:.\s])"
)
# Matches the top-level domain, or the last two labels for country-code second-level domains such as co.uk.
_SUFFIX_PATTERN = r"(?:(?:ac|co|com|edu|gov|net|org)\.[a-z]{2}|[^.]+)$"


@dataclass(frozen=True)
class TextModel:
    """Trigram language model. ``log_shares`` holds log probabilities by language (rows) and hash bucket (columns)."""

    languages: tuple[str, ...]
    log_shares: np.ndarray

    def log_likelihoods(self, texts: pa.Array) -> pa.Array:
        """Return each text's log likelihood per language, minus the maximum. Texts without letters get all zeros."""
        trigrams = _hash_trigrams(texts)
        text_indices = trigrams.owners()
        scores = np.column_stack(
            [
                np.bincount(text_indices, log_probs[trigrams.values], len(texts))
                for log_probs in self.log_shares
            ]
        )
        # Each byte appears in three trigrams, so divide by 3 to count it once.
        relative_scores = (scores - scores.max(axis=1, keepdims=True)) / 3
        return Ragged.of_lengths(
            relative_scores.ravel(), np.full(len(texts), len(self.languages))
        ).to_arrow()


def _hash_trigrams(texts: pa.Array) -> Ragged:
    """Return the hash bucket of each trigram centred on a letter byte. ASCII non-letters are treated as spaces."""
    content = texts_to_bytes(texts)
    letters = np.frombuffer(
        b" " + content.values.tobytes().translate(_LETTER_TRANSLATION_TABLE) + b" ",
        np.uint8,
    ).astype(np.uint32)
    centres = np.flatnonzero(letters[1:-1] != 32)
    packed = (letters[:-2] << 16 | letters[1:-1] << 8 | letters[2:])[centres]
    buckets = (packed * _GOLDEN_RATIO) >> (32 - _BUCKET_BITS)
    return Ragged(buckets.astype(np.int64), np.searchsorted(centres, content.offsets))


def fit_text_model(docs: DataFrame) -> TextModel:
    """Fit a trigram model on (``text``, ``lang``) rows. Rows with a null or empty language are ignored."""
    labelled_docs = docs.select(
        col("text").cast("string"), lower("lang").alias("lang")
    ).filter("lang != ''")
    languages = [
        row.lang
        for row in labelled_docs.select("lang")
        .distinct()
        .orderBy("lang")
        .take(MAX_LANGUAGES + 1)
    ]
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"the labels name more than {MAX_LANGUAGES} languages")

    def to_buckets(batch: pa.RecordBatch) -> np.ndarray:
        trigrams = _hash_trigrams(batch["text"])
        return (
            np.repeat(batch["language"].to_numpy() << _BUCKET_BITS, trigrams.lengths())
            + trigrams.values
        )

    lang_index = array_position(lit(languages).cast("array<string>"), col("lang")) - 1
    counts = count_buckets(
        labelled_docs.select("text", lang_index.alias("language")),
        to_buckets,
        len(languages) << _BUCKET_BITS,
    )
    counts = counts.reshape(len(languages), 1 << _BUCKET_BITS)
    # Use the same probability floor for all languages, so unseen trigrams don't favour the one with the least data.
    probs = (
        0.99 * counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
        + 0.01 / counts.shape[1]
    )
    return TextModel(tuple(languages), np.log(probs).astype(np.float32))


def extract_declared_language(html: Column) -> Column:
    """Extract the lowercased primary language from a page's ``html`` or ``meta`` tag, or null if there is none."""
    matches = (
        nullif(regexp_extract(html, pattern, 1), lit(""))
        for pattern in (_HTML_LANG_PATTERN, _META_LANG_PATTERN)
    )
    return lower(coalesce(*matches))


@staged
def identify_languages(
    pages: DataFrame, model: TextModel, smoothing: float = 10.0, trust: float = 0.9
) -> DataFrame:
    """Predict the language of each page from its ``text``, ``declared`` and ``url`` columns.

    Drops ``text`` and adds ``language``, ``confidence`` (its posterior probability) and ``text_language``
    (the text-only prediction). All rows and other columns are preserved, and duplicate rows each vote.
    ``smoothing`` is the pseudo-count given to the parent level at each level of the host hierarchy.
    ``trust`` is the prior probability that a declared language is correct.

    Null or empty values and declared languages unknown to the model contribute no evidence. A text
    without letters has a null ``text_language``, and a row without any evidence gets the most common
    language in the corpus. Ties go to the language that sorts first. If the model has no languages,
    the added columns are null.
    """
    if not model.languages:
        output_types = {
            "language": "string",
            "confidence": "double",
            "text_language": "string",
        }
        return pages.drop("text").withColumns(
            {name: lit(None).cast(dtype) for name, dtype in output_types.items()}
        )

    signals = stage(_extract_language_signals(pages, model))
    n_languages = len(model.languages)
    totals = signals.groupBy("vote").agg(
        F.sum("weight"), F.sum(col("weight") * isnotnull("declared").cast("int"))
    )
    corpus_votes = np.zeros(n_languages)
    votes_with_declaration = np.zeros(n_languages)
    for voted_index, *weights in totals.collect():
        corpus_votes[voted_index], votes_with_declaration[voted_index] = weights

    def log_posterior(log_likelihood: Column, lang_index: Column) -> Column:
        own_weight = when(col("vote") == lang_index, col("weight")).otherwise(0.0)

        def smooth(level: str, total: Column, base_prob: Column) -> Column:
            other_votes = greatest(
                col(f"{level}_votes")[lang_index] - own_weight, lit(0.0)
            )
            return (other_votes + smoothing * base_prob) / (total + smoothing)

        prior = (lit(corpus_votes.tolist())[lang_index] - own_weight + 1) / (
            float(corpus_votes.sum()) - col("weight") + n_languages
        )
        for level in _HOST_LEVELS:
            prior = smooth(
                level, coalesce(col(f"{level}_total") - col("weight"), lit(0.0)), prior
            )
        is_declared = lit(list(model.languages))[lang_index] == col("declared")
        declared_prior = when(is_declared, trust).otherwise((1 - trust) / n_languages)
        declared_prob = smooth(
            "declared",
            lit(votes_with_declaration.tolist())[lang_index] - own_weight,
            declared_prior,
        )
        return (
            log_likelihood
            + log(prior)
            + when(isnotnull("declared"), log(declared_prob)).otherwise(0.0)
        )

    enriched = signals.join(_aggregate_host_votes(signals), "host", "left").join(
        _aggregate_votes(signals, "declared"), "declared", "left"
    )
    predictions = enriched.withColumn(
        "best",
        bind_once(transform("log_likelihoods", log_posterior), _most_probable_language),
    )
    lang_codes = lit(list(model.languages))
    output_row = (
        col("row")
        .withField("language", lang_codes[col("best.language")])
        .withField("confidence", col("best.probability"))
        .withField("text_language", when(col("weight") > 0, lang_codes[col("vote")]))
    )
    return predictions.select(output_row.alias("row")).select("row.*")


def _most_probable_language(scores: Column) -> Column:
    """Return a struct of the ``language`` index with the highest log score and its softmax ``probability``."""
    max_score = array_max(scores)
    normalizer = bind_once(
        max_score,
        lambda shift: aggregate(
            scores, lit(0.0), lambda acc, score: acc + exp(score - shift)
        ),
    )
    lang_index = (array_position(scores, max_score) - 1).cast("int")
    return struct(lang_index.alias("language"), (1 / normalizer).alias("probability"))


def _extract_language_signals(pages: DataFrame, model: TextModel) -> DataFrame:
    """Extract each page's host, declared language, text log likelihoods, and text-only ``vote`` and ``weight``."""
    host = nullif(regexp_extract(lower("url"), _HOST_PATTERN, 1), lit(""))
    scored_pages = pages.select(
        struct("*").dropFields("text").alias("row"),
        when(lower("declared").isin(*model.languages), lower("declared")).alias(
            "declared"
        ),
        host.alias("host"),
        apply_to_texts(model.log_likelihoods, "array<double>", col("text")).alias(
            "log_likelihoods"
        ),
        col("text").rlike(r"\p{L}").alias("has_letters"),
    )
    prediction = _most_probable_language(col("log_likelihoods"))
    weight = when(col("has_letters"), prediction["probability"]).otherwise(0.0)
    return scored_pages.withColumns({"vote": prediction["language"], "weight": weight})


def _aggregate_votes(votes: DataFrame, group_col: str) -> DataFrame:
    """Sum the vote weights for each non-null value of ``group_col``, both per language and in total."""
    by_language = (
        votes.dropna(subset=[group_col])
        .groupBy(group_col, "vote")
        .agg(F.sum("weight").alias("weight"))
    )
    vote_map = map_from_entries(collect_list(struct("vote", "weight")))
    return stage(
        by_language.groupBy(group_col).agg(
            vote_map.alias(f"{group_col}_votes"),
            F.sum("weight").alias(f"{group_col}_total"),
        )
    )


def _aggregate_host_votes(signals: DataFrame) -> DataFrame:
    """Return one row per host with votes aggregated at the host, domain and suffix levels."""
    level_cols = {
        "suffix": regexp_extract("host", rf"(?:^|\.)({_SUFFIX_PATTERN})", 1),
        "domain": regexp_extract(
            "host", rf"(?:^|\.)((?:[^.]+\.)?{_SUFFIX_PATTERN})", 1
        ),
    }
    votes = stage(
        signals.groupBy("host", "vote")
        .agg(F.sum("weight").alias("weight"))
        .withColumns(level_cols)
    )
    host_votes = _aggregate_votes(votes, "host").withColumns(level_cols)
    return stage(
        host_votes.join(_aggregate_votes(votes, "domain"), "domain").join(
            _aggregate_votes(votes, "suffix"), "suffix"
        )
    )

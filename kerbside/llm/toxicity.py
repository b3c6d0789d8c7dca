"""Multi-label toxicity classification with a classifier chain (Read, Pfahringer, Holmes and Frank, 2011).

Each category has a logistic regression model whose features are a text's terms and the predicted
probabilities of the preceding categories. Training uses out-of-fold predictions for these, so later
models learn how reliable earlier ones are on unseen text.

The terms are a text's words, their stems and its runs of punctuation. Spark counts them per fold
and selects the most discriminative ones for each category; the models use only these. This keeps
the signal from a few abusive words from being diluted in a long text.
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    desc,
    explode,
    greatest,
    inline,
    lit,
    log,
    lower,
    pmod,
    struct,
    when,
    xxhash64,
)

from kerbside.llm.batches import Ragged, apply_to_texts, build_struct_array
from kerbside.llm.frames import bounded_sample, stage
from kerbside.llm.hashing import WHITESPACE, Words, splitmix64_finalize, hash_shingles
from kerbside.llm.linear import LinearModel, SparseMatrix, fit_logistic
from kerbside.operators.ranking import top_k_per_group
from kerbside.sources.storage import temporary_scratch

_PUNCTUATION = string.punctuation.encode()
_NOT_PUNCTUATION = bytes(byte for byte in range(256) if byte not in _PUNCTUATION)
_STEM_BYTES = (5, 7)
_NO_FOLD = -1
_FEATURE_SCHEMA = "columns array<int>, length double, variety double"


@dataclass(frozen=True)
class ChainTrainingConfig:
    """Classifier chain hyperparameters.

    The chain is fitted on at most ``max_examples`` labelled documents, sampled by a hash of their id.
    Each model uses up to ``max_terms`` terms, ranked by G statistic. A term must be more than
    ``min_lift`` times as common inside the category as outside, with a G statistic of at least
    ``min_evidence``. ``penalty`` is the L2 regularization strength relative to the summed loss.
    """

    max_examples: int = 50_000
    folds: int = 4
    max_terms: int = 1024
    min_lift: float = 3.0
    min_evidence: float = 12.0
    penalty: float = 0.05
    seed: int = 0


@dataclass(frozen=True)
class ToxicityChain:
    """One linear model per category, over a shared, sorted vocabulary of ``terms``."""

    categories: tuple[str, ...]
    terms: np.ndarray
    links: tuple[LinearModel, ...]

    def predict(self, lowercase_texts: pa.Array) -> pa.StructArray:
        """Predict the probability of each category for lowercased texts."""
        features = _build_feature_matrix(
            _extract_features(lowercase_texts, self.terms), len(self.terms)
        )
        predictions = {}
        for category, model in zip(self.categories, self.links):
            predictions[category] = model.probability(features)
            features = features.with_column(predictions[category])
        return build_struct_array(**predictions)

    def probabilities(self, text: Column) -> Column:
        """Return a struct column with the probability of each category, all 0 for a null or blank text."""
        schema = ", ".join(f"`{category}` double" for category in self.categories)
        zero_scores = struct(
            *(lit(0.0).alias(category) for category in self.categories)
        )
        return when(
            text.rlike(r"\S"), apply_to_texts(self.predict, schema, lower(text))
        ).otherwise(zero_scores)


def score_toxicity(docs: DataFrame, chain: ToxicityChain) -> DataFrame:
    """Add a ``toxicity`` struct with the probability of each category for ``text``. No rows are dropped."""
    return docs.withColumn("toxicity", chain.probabilities(col("text")))


def drop_toxic(
    docs: DataFrame, chain: ToxicityChain, category: str, threshold: float = 0.5
) -> DataFrame:
    """Drop rows whose probability for ``category`` exceeds ``threshold``. Null and blank texts are kept."""
    return docs.filter(chain.probabilities(col("text"))[category] <= threshold)


def fit_chain(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    config: ChainTrainingConfig = ChainTrainingConfig(),
) -> ToxicityChain:
    """Fit a chain on (``doc_id``, ``text``) rows. ``labels`` has ``doc_id`` and one binary column per category.

    A null label excludes the example from that category only. Null ids and labels without a matching
    document are ignored. Duplicates and near-duplicates are assigned to the same fold, and those
    with identical labels are deduplicated. A category without labels gets a probability of 0.5.
    """
    with temporary_scratch():
        examples = stage(_sample_training_examples(docs, labels, categories, config))
        selected = _select_discriminative_terms(
            examples, len(categories), config
        ).toArrow()
        category_ids, holdout_folds, term_ids = (
            selected[name].to_numpy() for name in ("category", "held_out", "term")
        )
        terms = np.unique(term_ids)
        features_col = apply_to_texts(
            lambda texts: _extract_features(texts, terms), _FEATURE_SCHEMA, col("text")
        )
        sample = (
            examples.select("family", "fold", "labels", features_col.alias("described"))
            .toArrow()
            .sort_by("family")
        )

    features = _build_feature_matrix(sample["described"].combine_chunks(), len(terms))
    targets = Ragged.from_arrow(sample["labels"]).values.reshape(-1, len(categories))
    folds, models = sample["fold"].to_numpy(), []

    def fit_excluding_fold(fold: int) -> LinearModel:
        feature_mask = np.ones(features.shape[1], bool)
        feature_mask[: len(terms)] = np.isin(
            terms, term_ids[(category_ids == len(models)) & (holdout_folds == fold)]
        )
        return fit_logistic(
            features,
            np.where(folds == fold, np.nan, targets[:, len(models)]),
            config.penalty,
            feature_mask,
        )

    for _ in categories[:-1]:
        fold_predictions = np.array(
            [
                fit_excluding_fold(fold).probability(features)
                for fold in range(config.folds)
            ]
        )
        models.append(fit_excluding_fold(_NO_FOLD))
        features = features.with_column(fold_predictions[folds, np.arange(len(folds))])
    return ToxicityChain(
        tuple(categories), terms, (*models, fit_excluding_fold(_NO_FOLD))
    )


def _sample_training_examples(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    config: ChainTrainingConfig,
) -> DataFrame:
    """Sample rows of lowercased ``text``, ``labels`` (NaN if missing), ``family`` (near-duplicate key) and ``fold``."""
    valid_labels = labels.dropna(subset=["doc_id"]).dropna(
        "all", subset=list(categories)
    )
    label_cols = (
        coalesce((col(name).cast("double") > 0).cast("double"), lit(np.nan))
        for name in categories
    )
    valid_labels = valid_labels.select("doc_id", array(*label_cols).alias("labels"))
    sampled = bounded_sample(valid_labels, config.max_examples, config.seed)
    texts = (
        docs.select("doc_id", "text")
        .join(sampled, "doc_id")
        .select(lower("text").alias("text"), "labels")
    )
    minhashed = texts.withColumn(
        "family", apply_to_texts(_min_shingle_hash, "long", col("text"))
    )
    deduplicated = top_k_per_group(
        minhashed, ["family", "labels"], [xxhash64("text")], 1, "rank"
    ).drop("rank")
    return deduplicated.withColumn(
        "fold", pmod(xxhash64(lit(config.seed), "family"), lit(config.folds))
    )


def _min_shingle_hash(texts: pa.Array) -> pa.Array:
    shingles = hash_shingles(Words.of(texts).hashes(), 5)
    return pa.array(
        (
            hashes.view(np.int64).min() if len(hashes) else 0
            for hashes in shingles.lists()
        ),
        pa.int64(),
    )


def _select_discriminative_terms(
    examples: DataFrame, n_categories: int, config: ChainTrainingConfig
) -> DataFrame:
    """Select the most significantly overrepresented terms per ``category``, with each fold (or none) ``held_out``."""
    splits = [
        (category, fold)
        for category in range(n_categories)
        for fold in range(_NO_FOLD, config.folds)
    ]
    counts = [
        count_if((col("labels")[category] == label) & (col("fold") != fold))
        for category, fold in splits
        for label in (1, 0)
    ]
    totals = examples.agg(array(*counts)).first()[0]
    terms = explode(
        apply_to_texts(
            lambda texts: _hash_terms(texts)[0].to_arrow(), "array<int>", col("text")
        )
    )
    doc_freqs = (
        examples.select("labels", "fold", terms.alias("term"))
        .groupBy("term")
        .agg(array(*counts).alias("n"))
    )

    def score_term(index: int, category: int, fold: int) -> Column:
        (inside, outside), (n_inside, n_outside) = (
            (n[2 * index], n[2 * index + 1]) for n in (col("n"), totals)
        )
        exceeds_min_lift = inside * n_outside > outside * n_inside * config.min_lift
        statistic = when(
            exceeds_min_lift, _g_statistic(inside, outside, n_inside, n_outside)
        )
        return struct(
            lit(category).alias("category"),
            lit(fold).alias("held_out"),
            statistic.alias("evidence"),
        )

    scored = doc_freqs.select(
        "term",
        inline(array(*(score_term(i, *split) for i, split in enumerate(splits)))),
    )
    significant = scored.filter(col("evidence") >= config.min_evidence)
    return top_k_per_group(
        significant,
        ["category", "held_out"],
        [desc("evidence"), "term"],
        config.max_terms,
        "rank",
    )


def _g_statistic(
    inside: Column, outside: Column, n_inside: int, n_outside: int
) -> Column:
    """Compute a term's G-test (likelihood-ratio) statistic from its document counts inside and outside a category."""

    def weighted_entropy(left: Column, right: Column) -> Column:
        xlogx = [
            count * log(greatest(count, lit(1)))
            for count in (left + right, left, right)
        ]
        return xlogx[0] - xlogx[1] - xlogx[2]

    split_entropy = weighted_entropy(inside, outside) + weighted_entropy(
        n_inside - inside, n_outside - outside
    )
    return 2 * (weighted_entropy(lit(n_inside), lit(n_outside)) - split_entropy)


def _hash_terms(texts: pa.Array) -> tuple[Ragged, np.ndarray]:
    """Return each text's distinct terms as 32-bit hashes, and its word count."""
    words = Words.of(texts, WHITESPACE + _PUNCTUATION)
    token_groups = (
        words,
        *(words.stems(length) for length in _STEM_BYTES),
        Words.of(texts, _NOT_PUNCTUATION),
    )
    hashed = (tokens.hashes() for tokens in token_groups)
    pairs = np.concatenate(
        [
            hashes.owners().view(np.uint64) << 32
            | splitmix64_finalize(hashes.values) >> 32
            for hashes in hashed
        ]
    )
    pairs.sort()
    pairs = pairs[np.diff(pairs, prepend=~pairs[:1]) != 0]
    n_terms = np.bincount((pairs >> 32).view(np.int64), minlength=len(texts))
    return Ragged.of_lengths(pairs.astype(np.uint32).view(np.int32), n_terms), np.diff(
        words.offsets
    )


def _extract_features(texts: pa.Array, vocabulary: np.ndarray) -> pa.StructArray:
    """Return each text's term indices in the sorted ``vocabulary``, log word count and log terms per word."""
    terms, n_words = _hash_terms(texts)
    in_vocabulary = np.flatnonzero(
        pc.is_in(terms.values, pa.array(vocabulary, pa.int32()))
    )
    columns = np.searchsorted(vocabulary, terms.values[in_vocabulary]).astype(np.int32)
    return build_struct_array(
        columns=Ragged(
            columns, np.searchsorted(in_vocabulary, terms.offsets)
        ).to_arrow(),
        length=np.log1p(n_words),
        variety=np.log1p(terms.lengths()) - np.log1p(n_words),
    )


def _build_feature_matrix(features: pa.StructArray, n_terms: int) -> SparseMatrix:
    columns = Ragged.from_arrow(features.field("columns"))
    indicators = SparseMatrix(
        columns.owners(),
        columns.values,
        np.ones(len(columns.values)),
        (len(features), n_terms),
    )
    return indicators.with_column(features.field("length").to_numpy()).with_column(
        features.field("variety").to_numpy()
    )

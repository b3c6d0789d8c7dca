"""A document quality classifier trained by co-training (Blum and Mitchell, 1998).

Two logistic regression models use different feature views of a document. The *content* view covers
its characters and words. The *metadata* view covers only what a crawl index would list: source,
language, length, layout and compressed size. In each round, each model pseudo-labels the unlabelled
documents it is most confident about, and these are added to the other model's training set. Finally,
both models are calibrated on held-out labels, and their calibrated log odds are blended.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, exp, when, xxhash64

from kerbside.llm.batches import Ragged, apply_to_texts, build_struct_array
from kerbside.llm.frames import bounded_sample, stage, staged
from kerbside.llm.hashing import Words, hash_shingles, texts_to_bytes
from kerbside.llm.linear import LinearModel, fit_logistic
from kerbside.operators.ranking import top_k_per_group

VIEWS = ("content", "metadata")

_BYTE_BUCKETS = 129
_WORD_LENGTH_BUCKETS = 16
_WORD_BUCKETS = 64
_TAG_BUCKETS = 64
_FEATURE_DIMS = {
    "content": _BYTE_BUCKETS + _WORD_LENGTH_BUCKETS + _WORD_BUCKETS + 2,
    "metadata": 2 * _TAG_BUCKETS + 7,
}
_HOLDOUT_MODULUS = 4


@dataclass(frozen=True)
class CoTrainingConfig:
    """Co-training hyperparameters.

    Training starts from at most ``max_examples`` labelled documents, a quarter of which are held out
    for calibration. In each of the ``rounds``, all unlabelled documents are scored. Each view then
    pseudo-labels at most ``per_round`` of them, matching the class balance of the labels, and only
    those with a predicted class probability of at least ``confidence``.
    """

    max_examples: int = 20_000
    rounds: int = 3
    per_round: int = 1_000
    confidence: float = 0.9
    penalty: float = 0.1
    seed: int = 0


@dataclass(frozen=True)
class QualityModel:
    """Each view's model and calibration, their ``blend``, and how many pseudo-labels each view ``received``."""

    models: dict[str, LinearModel]
    calibrations: dict[str, LinearModel]
    blend: LinearModel
    received: dict[str, int]


@staged
def score_quality(
    docs: DataFrame, labels: DataFrame, training: CoTrainingConfig = CoTrainingConfig()
) -> DataFrame:
    """Train on a corpus and score it by running ``build_feature_views``, ``co_train`` and ``apply_quality``."""
    views = build_feature_views(docs)
    return apply_quality(views, co_train(views, labels, training))


def build_feature_views(docs: DataFrame) -> DataFrame:
    """Extract features from (``doc_id``, ``text``, ``source``, ``lang``) rows, staged so texts are read only once.

    Returns one row per input row, including duplicates and null ids. A null text is treated as
    empty, and a null source or language as a separate category. Other columns are ignored.
    """
    tags = (F.col(name).cast("string") for name in ("source", "lang"))
    views = apply_to_texts(
        _extract_view_features, "content binary, metadata binary", F.col("text"), *tags
    )
    featurized = docs.select(
        "doc_id", xxhash64("text").alias("text_hash"), views.alias("views")
    )
    return stage(featurized.select("doc_id", "text_hash", "views.*"))


def co_train(
    views: DataFrame, labels: DataFrame, training: CoTrainingConfig = CoTrainingConfig()
) -> QualityModel:
    """Fit both views on the output of ``build_feature_views`` and binary (``doc_id``, ``quality``) labels.

    Rows with a null label or id are treated as unlabelled. Texts are deduplicated, so none leaks
    across the calibration split. Ties in confidence are broken by text hash. Without labels,
    every probability is 0.5.
    """
    targets = labels.select(
        "doc_id", (F.col("quality").cast("double") > 0).cast("double").alias("label")
    ).dropna()
    sampled = _deduplicate_by_text(
        views.join(
            bounded_sample(targets, training.max_examples, training.seed), "doc_id"
        )
    )
    sample = sampled.toArrow().sort_by("text_hash")
    is_holdout = sample["text_hash"].to_numpy() % _HOLDOUT_MODULUS == 0
    train_sets = {
        view: sample.filter(~is_holdout).select(["text_hash", "label", view])
        for view in VIEWS
    }
    positive_rate = sample["label"].to_numpy().sum() / max(len(sample), 1)
    quotas = {
        1.0: round(training.per_round * positive_rate),
        0.0: round(training.per_round * (1 - positive_rate)),
    }

    def fit_views() -> dict[str, LinearModel]:
        return {
            view: fit_logistic(
                _unpack_feature_matrix(table[view], view),
                table["label"].to_numpy(),
                training.penalty,
            )
            for view, table in train_sets.items()
        }

    models = fit_views()
    labelled_hashes = views.join(targets, "doc_id", "left_semi").select("text_hash")
    for _ in range(training.rounds):
        pseudo_labels = stage(
            _select_pseudo_labels(
                views, labelled_hashes, models, quotas, training.confidence
            )
        )
        labelled_hashes = labelled_hashes.union(pseudo_labels.select("text_hash"))
        new_examples = (
            _deduplicate_by_text(
                views.join(broadcast(pseudo_labels), "text_hash"), "teacher"
            )
            .toArrow()
            .sort_by("text_hash")
        )
        for view, table in train_sets.items():
            from_other_view = new_examples.filter(
                new_examples["teacher"].to_numpy() != view
            )
            train_sets[view] = pa.concat_tables(
                [table, from_other_view.select(table.column_names).cast(table.schema)]
            )
        models = fit_views()
    pseudo_label_counts = {
        view: len(table) - int((~is_holdout).sum())
        for view, table in train_sets.items()
    }
    return QualityModel(
        models, *_calibrate(models, sample.filter(is_holdout)), pseudo_label_counts
    )


def apply_quality(views: DataFrame, model: QualityModel) -> DataFrame:
    """Return ``doc_id`` and the blended and per-view ``quality`` probabilities for each ``build_feature_views`` row."""

    def apply_linear(linear_model: LinearModel, *inputs: Column) -> Column:
        return sum(
            (
                value * float(weight)
                for value, weight in zip(inputs, linear_model.weights)
            ),
            linear_model.bias,
        )

    calibrated = {
        f"{view}_quality": apply_linear(model.calibrations[view], F.col("raw")[view])
        for view in VIEWS
    }
    log_odds = {
        "quality": apply_linear(model.blend, *calibrated.values()),
        **calibrated,
    }
    scored = views.select("doc_id", _predict_log_odds(model.models).alias("raw"))
    return scored.select(
        "doc_id",
        *((1 / (1 + exp(-logit))).alias(name) for name, logit in log_odds.items()),
    )


def _deduplicate_by_text(df: DataFrame, *extra_keys: str) -> DataFrame:
    return top_k_per_group(
        df, ["text_hash", *extra_keys], ["label", "doc_id", "metadata"], 1, "rank"
    ).drop("rank")


def _predict_log_odds(models: dict[str, LinearModel]) -> Column:
    def predict(*features: pa.Array) -> pa.Array:
        return build_struct_array(
            **{
                view: models[view].log_odds(_unpack_feature_matrix(packed, view))
                for view, packed in zip(VIEWS, features)
            }
        )

    return arrow_udf(predict, "content double, metadata double")(*VIEWS)


def _select_pseudo_labels(
    views: DataFrame,
    excluded: DataFrame,
    models: dict[str, LinearModel],
    quotas: dict[float, int],
    confidence: float,
) -> DataFrame:
    """Return the most confident ``label`` predictions of each view (the ``teacher``), skipping ``excluded`` texts."""
    scored = views.select("text_hash", _predict_log_odds(models).alias("odds")).select(
        "text_hash", "odds.*"
    )
    by_text = scored.groupBy("text_hash").agg(
        *(F.min(view).alias(view) for view in VIEWS)
    )
    preds = by_text.join(excluded.distinct(), "text_hash", "left_anti").unpivot(
        "text_hash", VIEWS, "teacher", "odds"
    )
    confident = preds.filter(
        F.abs("odds") >= float(np.log(confidence / (1 - confidence)))
    )
    confident = confident.withColumn("label", (F.col("odds") > 0).cast("double"))
    ranked = top_k_per_group(
        confident,
        ["teacher", "label"],
        [-F.abs("odds"), "text_hash"],
        max(quotas.values()),
        "rank",
    )
    quota = when(F.col("label") == 1, quotas[1.0]).otherwise(quotas[0.0])
    return ranked.filter(F.col("rank") <= quota).select("text_hash", "teacher", "label")


def _calibrate(
    models: dict[str, LinearModel], holdout: pa.Table
) -> tuple[dict[str, LinearModel], LinearModel]:
    """Fit Platt scaling for each view and a blend of the calibrated views, using Platt's label smoothing."""
    labels = holdout["label"].to_numpy()
    n_positive = labels.sum()
    smoothed_labels = np.where(
        labels == 1,
        (n_positive + 1) / (n_positive + 2),
        1 / (len(labels) - n_positive + 2),
    )
    logits = {
        view: models[view].log_odds(_unpack_feature_matrix(holdout[view], view))[
            :, None
        ]
        for view in VIEWS
    }
    calibrations = {
        view: fit_logistic(logits[view], smoothed_labels, penalty=0.1) for view in VIEWS
    }
    calibrated = np.column_stack(
        [calibrations[view].log_odds(logits[view]) for view in VIEWS]
    )
    return calibrations, fit_logistic(calibrated, smoothed_labels, penalty=1.0)


def _unpack_feature_matrix(packed: pa.Array | pa.ChunkedArray, view: str) -> np.ndarray:
    return (
        np.frombuffer(b"".join(packed.to_pylist()), np.float16)
        .reshape(-1, _FEATURE_DIMS[view])
        .astype(np.float64)
    )


def _extract_view_features(
    texts: pa.Array, sources: pa.Array, languages: pa.Array
) -> pa.StructArray:
    """Return each view's features, packed as float16 bytes."""

    def pack(matrix: np.ndarray) -> pa.Array:
        return pa.array(
            [row.tobytes() for row in matrix.astype(np.float16)], pa.binary()
        )

    return build_struct_array(
        content=pack(_extract_content_features(texts)),
        metadata=pack(_metadata(texts, sources, languages)),
    )


def _extract_content_features(texts: pa.Array) -> np.ndarray:
    """Return the byte, word-length and hashed-word distributions, and the word and trigram duplicate ratios."""
    words = Words.of(texts)
    text_bytes = texts_to_bytes(texts)
    hashes = words.hashes()
    duplicate_ratios = [
        list(map(_duplicate_ratio, ngrams.lists()))
        for ngrams in (hashes, hash_shingles(hashes, 3))
    ]
    return np.column_stack(
        [
            _sqrt_frequencies(
                Ragged(
                    np.minimum(text_bytes.values, _BYTE_BUCKETS - 1), text_bytes.offsets
                ),
                _BYTE_BUCKETS,
            ),
            _sqrt_frequencies(
                Ragged(
                    np.minimum(words.lengths, _WORD_LENGTH_BUCKETS) - 1, words.offsets
                ),
                _WORD_LENGTH_BUCKETS,
            ),
            _sqrt_frequencies(
                Ragged((hashes.values % _WORD_BUCKETS).view(np.int64), words.offsets),
                _WORD_BUCKETS,
            ),
            *duplicate_ratios,
        ]
    )


def _duplicate_ratio(hashes: np.ndarray) -> float:
    sorted_hashes = np.sort(hashes)
    return (
        np.count_nonzero(sorted_hashes[1:] == sorted_hashes[:-1]) / len(hashes)
        if len(hashes)
        else 1.0
    )


def _sqrt_frequencies(buckets: Ragged, n_buckets: int) -> np.ndarray:
    """Return each bucket's relative frequency per text, square-rooted so a linear model can also use rare buckets."""
    lengths = buckets.lengths()
    counts = np.bincount(
        buckets.owners() * n_buckets + buckets.values,
        minlength=len(lengths) * n_buckets,
    )
    return np.sqrt(counts.reshape(-1, n_buckets) / np.maximum(lengths, 1)[:, None])


def _metadata(texts: pa.Array, *tags: pa.Array) -> np.ndarray:
    """Return hashed one-hot encodings of the tags, and log-scaled size, line-length and compression features."""
    compress = zstandard.ZstdCompressor(1).compress
    stats = []
    for content in texts_to_bytes(texts).lists():
        line_lengths = np.diff(
            np.flatnonzero(content == ord("\n")), prepend=-1, append=len(content)
        )
        stats.append(
            (
                len(content),
                len(compress(content)),
                len(line_lengths),
                line_lengths.max(),
                line_lengths.min(),
            )
        )
    log_size, log_compressed_size, log_n_lines, log_max_line, log_min_line = np.log(
        np.reshape(stats, (-1, 5))
    ).T
    # Short texts compress poorly regardless of content; the second feature lets the model correct for that.
    layout = [
        log_compressed_size - log_size,
        10 * np.exp(-log_size / 2),
        log_max_line - log_size,
    ]
    layout += [log_size / 4 - 2, log_n_lines / 4, log_max_line / 4, log_min_line / 4]
    buckets = (
        [
            xxhash.xxh32_intdigest(repr(tag).encode()) % _TAG_BUCKETS
            for tag in col.to_pylist()
        ]
        for col in tags
    )
    return np.column_stack(
        [*(np.eye(_TAG_BUCKETS)[indices] / 4 for indices in buckets), *layout]
    )

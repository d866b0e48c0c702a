"""Score text quality with positive-unlabelled (PU) learning, which needs no negative labels.

The model is trained on trusted positives and the unlabelled corpus, which contains both classes.
Given the class prior (the fraction of good texts), the loss on negatives is the loss on the corpus
minus the prior times the loss on the positives. Clamping that estimate at zero prevents
overfitting: Kiryo et al., "Positive-Unlabeled Learning with Non-Negative Risk Estimator" (2017).
The prior comes from the best-bin estimate of Garg et al., "Mixture Proportion Estimation and PU
Learning" (2021).

The risk and the prior are computed over all unlabelled rows in a few passes. Between passes, a
bounded pilot sample approximates the corpus, corrected by its error in the previous pass.
"""

from __future__ import annotations

import operator
import string
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapmart.llm.corpus import (
    stratified_sample,
    doc_id_column,
    text_column,
    use_small_batches,
)
from snapmart.llm.learning import optimize_adam, sigmoid
from snapmart.sources.scratch import materialize

_BYTE_CLASSES = (
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    b".,;:",
    b"!?",
    b"|\t",
    b"'\"()-",
    b"#$%&*+/<=>@[\\]^_`{}~",
    b" ",
    b"\n",
    bytes(range(128, 256)),
    bytes([*range(9), *range(14, 32), 127]),
)
_NUM_FEATURES = len(_BYTE_CLASSES) + 5
_MIN_SPREAD = 0.03
_SCORE_BINS = 100


@dataclass(frozen=True)
class QualityModel:
    """A logistic model of how far each feature lies above or below its usual range in positives."""

    centre: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    prior: float

    def features(self, raw_features: np.ndarray) -> np.ndarray:
        standardized = (raw_features - self.centre) / self.spread
        excess = np.log1p(np.maximum(np.hstack([standardized, -standardized]) - 1, 0))
        return np.column_stack([np.ones(len(raw_features)), excess])

    def scores(self, raw_features: np.ndarray) -> np.ndarray:
        return sigmoid(self.features(raw_features) @ self.weights) * raw_features.any(
            axis=1
        )

    def score(self, raw_features: Column) -> Column:
        """Return the probability that a text is high quality, given its `text_features`."""

        @F.arrow_udf("double")
        def score_udf(batch: pa.Array) -> pa.Array:
            return pa.array(self.scores(_to_feature_matrix(batch)))

        return score_udf(raw_features)


def text_features(text: Column) -> Column:
    """Extract character-class, repetition and length features from the full text."""

    @F.arrow_udf("array<float>")
    def extract_features_udf(texts: pa.Array) -> pa.Array:
        class_masks = np.array(
            [np.isin(np.arange(256), list(byte_class)) for byte_class in _BYTE_CLASSES]
        )
        compressor = zstandard.ZstdCompressor(level=1)
        rows = (text.as_py() or b"" for text in texts.cast(pa.large_binary()))
        raw_features = [_extract_features(row, class_masks, compressor) for row in rows]
        return pa.array(raw_features, pa.list_(pa.float32()))

    return extract_features_udf(text)


def featurize_documents(documents: DataFrame) -> DataFrame:
    """Materialize each row's `doc_id` and feature vector (`measures`) for training and scoring."""
    use_small_batches(documents.sparkSession)
    raw_features = text_features(text_column(documents)).alias("measures")
    return materialize(
        documents.select(doc_id_column(documents), raw_features), "measures"
    )


def train_quality_model(
    features_df: DataFrame,
    trusted_ids: DataFrame,
    prior: float | None = None,
    max_examples: int = 20_000,
    num_passes: int = 3,
) -> QualityModel:
    """Train on the output of `featurize_documents`, using `trusted_ids` as the positive examples.

    At most `max_examples` trusted rows are used. All rows, trusted or not, form the unlabelled
    corpus, which is scanned once per pass, plus once more unless `prior` is given. Null and
    duplicate ids in `trusted_ids` are ignored. With no positives, every text with words scores 0.5.
    """
    trusted_df = features_df.join(
        trusted_ids.select(doc_id_column(trusted_ids)), "doc_id", "left_semi"
    )
    raw_positives = _sample_features(trusted_df, max_examples)
    weights = np.zeros(2 * _NUM_FEATURES + 1)
    if not len(raw_positives):
        return QualityModel(
            np.zeros(_NUM_FEATURES), np.ones(_NUM_FEATURES), weights, prior or 0.5
        )
    spread = np.maximum(raw_positives.std(axis=0), _MIN_SPREAD)
    model = QualityModel(np.median(raw_positives, axis=0), spread, weights, 0.5)
    positives = model.features(raw_positives)
    pilot_sample = model.features(_sample_features(features_df, max_examples))

    def corpus_mean(statistic: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
        return _compute_corpus_mean(
            features_df, lambda raw_features: statistic(model.features(raw_features))
        )

    prior = (
        _estimate_prior(positives, pilot_sample, corpus_mean)
        if prior is None
        else prior
    )
    weights = _minimize_risk(
        weights, positives, pilot_sample, prior, np.zeros(len(weights) + 1)
    )
    for _ in range(num_passes):
        corpus_stats = corpus_mean(
            lambda features: _mean_score_and_gradient(features, weights)
        )
        weights = _minimize_risk(
            weights,
            positives,
            pilot_sample,
            prior,
            corpus_stats - _mean_score_and_gradient(pilot_sample, weights),
        )
    return replace(model, weights=weights, prior=prior)


def score_quality(features_df: DataFrame, model: QualityModel) -> DataFrame:
    """Return `doc_id` and `score` for every row produced by `featurize_documents`.

    Rows with null or duplicate ids are included. Text that is null or has no words scores 0.
    """
    return features_df.select("doc_id", model.score(F.col("measures")).alias("score"))


def filter_by_quality_score(
    documents: DataFrame, model: QualityModel, threshold: float
) -> DataFrame:
    """Keep rows scoring at least `threshold`, preserving all columns. Requires no shuffle."""
    use_small_batches(documents.sparkSession)
    return documents.filter(
        model.score(text_features(text_column(documents))) >= threshold
    )


def _extract_features(
    text: bytes, class_masks: np.ndarray, compressor: zstandard.ZstdCompressor
) -> np.ndarray:
    words = text.split()
    if not words:
        return np.zeros(_NUM_FEATURES, np.float32)
    class_ratios = (
        class_masks
        @ np.bincount(np.frombuffer(text, np.uint8), minlength=256)
        / len(text)
    )
    adjacent_repeat_ratio = sum(map(operator.eq, words, words[1:])) / len(words)
    type_token_ratio = sum(map(len, map(set, _iter_blocks(words, 100)))) / len(words)
    compression_ratio = min(
        1, sum(map(len, map(compressor.compress, _iter_blocks(text, 2000)))) / len(text)
    )
    log_word_length = np.log(len(text) / len(words)) / 4
    inv_sqrt_word_count = len(words) ** -0.5
    raw_features = [
        *np.sqrt([*class_ratios, adjacent_repeat_ratio]),
        type_token_ratio,
        compression_ratio,
        log_word_length,
        inv_sqrt_word_count,
    ]
    return np.array(raw_features, np.float32)


def _iter_blocks(items: Sequence, size: int) -> Iterator[Sequence]:
    """Split `items` into blocks of `size` so repetition metrics do not grow with text length."""
    return (items[start : start + size] for start in range(0, len(items), size))


def _to_feature_matrix(raw_features: pa.Array) -> np.ndarray:
    return (
        raw_features.flatten().to_numpy().reshape(-1, _NUM_FEATURES).astype(np.float64)
    )


def _sample_features(features_df: DataFrame, limit: int) -> np.ndarray:
    sample_df = stratified_sample(
        features_df.withColumn("label", F.lit(0)), limit
    ).select("measures")
    sample = _to_feature_matrix(sample_df.toArrow()["measures"].combine_chunks())
    return sample[np.lexsort(sample.T)]


def _compute_corpus_mean(
    features_df: DataFrame, statistic: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    """Compute a mean vector over all rows from the per-batch means returned by `statistic`."""

    def compute_batch_means(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            yield pa.record_batch(
                {
                    "rows": [len(batch)],
                    "means": [statistic(_to_feature_matrix(batch[0]))],
                }
            )

    means = (
        features_df.select("measures")
        .mapInArrow(compute_batch_means, "rows long, means array<double>")
        .select("rows", F.posexplode("means").alias("place", "mean"))
        .groupBy("place")
        .agg(F.sum(F.col("rows") * F.col("mean")) / F.sum("rows"))
    )
    return np.array([mean for _, mean in sorted(means.collect())])


def _mean_score_and_gradient(features: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return the mean score (the sigmoid loss for negative labels), followed by its gradient."""
    scores = sigmoid(features @ weights)
    return np.append(scores.mean(), (scores * (1 - scores)) @ features / len(scores))


def _minimize_risk(
    initial_weights: np.ndarray,
    positives: np.ndarray,
    pilot_sample: np.ndarray,
    prior: float,
    pilot_error: np.ndarray,
) -> np.ndarray:
    """Minimize the non-negative PU risk.

    `pilot_error` is the corpus's mean score and gradient minus the pilot's, at `initial_weights`.
    """
    weights = initial_weights.copy()
    weight_decay = 0.02 / len(positives) + 2e-5

    def compute_gradients() -> list[np.ndarray]:
        corpus_stats = _mean_score_and_gradient(pilot_sample, weights) + pilot_error
        corpus_stats[0] += pilot_error[1:] @ (weights - initial_weights)
        true_positive_stats = prior * _mean_score_and_gradient(positives, weights)
        false_positive_stats = corpus_stats - true_positive_stats
        gradient = (
            false_positive_stats[1:] * (false_positive_stats[0] > 0)
            - true_positive_stats[1:]
        )
        return [gradient + weight_decay * weights]

    optimize_adam([weights], compute_gradients, steps=300, rate=0.1)
    return weights


def _estimate_prior(
    positives: np.ndarray, pilot_sample: np.ndarray, corpus_mean: Callable
) -> float:
    """Estimate the class prior as the fraction of the corpus divided by the fraction of positives
    that score above a threshold, using a positive-versus-unlabelled classifier.
    """
    weights = np.zeros(positives.shape[1])

    def compute_gradients() -> list[np.ndarray]:
        corpus_term = sigmoid(pilot_sample @ weights) @ pilot_sample / len(pilot_sample)
        positive_term = sigmoid(-positives @ weights) @ positives / len(positives)
        return [corpus_term - positive_term + 5 * weights / len(positives)]

    optimize_adam([weights], compute_gradients, steps=300, rate=0.1)
    thresholds = (
        np.quantile(positives @ weights, np.arange(_SCORE_BINS) / _SCORE_BINS) - 1e-9
    )

    def compute_tail_fractions(features: np.ndarray) -> np.ndarray:
        return 1 - np.sort(features @ weights).searchsorted(thresholds) / len(features)

    positive_fractions = compute_tail_fractions(positives)
    corpus_fractions = corpus_mean(compute_tail_fractions)
    confidence_margin = 2 * np.sqrt(np.log(4 / 0.1) / (2 * len(positives)))
    best_bin = np.argmin((corpus_fractions + confidence_margin) / positive_fractions)
    return float(min(1, corpus_fractions[best_bin] / positive_fractions[best_bin]))

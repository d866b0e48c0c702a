"""Score texts for toxicity using a support vector machine (SVM) with a subsequence string kernel.

Labels apply to whole sentences or documents rather than individual words, so training uses
multiple-instance learning: every word in a non-toxic text is a negative instance, and the
top-scoring words in a toxic text are positive instances. Training alternates between fitting the
SVM and reselecting the positives. A text's score increases with its toxic word count and density.

Scoring is robust to obfuscation. Normalization lowercases words, strips digits and symbols, and
joins spaced-out letters, while the kernel tolerates inserted letters.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from string import ascii_lowercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapmart.llm.arrays import (
    TokenizedTexts,
    run_start_mask,
    split_words,
    iter_text_chunks,
)
from snapmart.llm.corpus import (
    stratified_sample,
    doc_id_column,
    text_column,
    use_small_batches,
)
from snapmart.llm.learning import fit_logistic, fit_svm, sigmoid
from snapmart.llm.subsequence_kernel import (
    NUM_SUBSEQUENCE_BUCKETS,
    Landmarks,
    feature_maps,
    kernel_sums,
)
from snapmart.llm.word_cache import WordCache

_SHORTEST_SPACED_WORD, _LONGEST_WORD = 4, 500
_OVERLONG_WORD_PATTERN = re.compile(rf"\S{{{_LONGEST_WORD}}}", re.ASCII)

_TRAINING_ROUNDS = 4
_NEGATIVES_PER_ROUND = 2000
_SVM_COST = 4.0

# Non-toxic pseudocount added to each subsequence, which shrinks the scores of rare ones.
_NON_TOXIC_PRIOR_COUNT = 15
# Maximum positive instances (witnesses) per text, and their relative tolerance from its top score.
_WITNESSES_PER_TEXT, _WITNESS_SLACK = 5, 0.5
# Number of synthetic misspellings, and their total weight relative to the real positives.
_DISGUISES, _DISGUISE_WEIGHT = 1000, 0.1
# A word starts contributing to the score at this margin and saturates at this margin plus 1.
_MIN_MARGIN = -0.6
# Added to a text's word count to avoid overestimating toxic word density in very short texts.
_PADDING_WORDS = 50


@dataclass(frozen=True)
class WordClassifier:
    """Word-level SVM decision function. A positive margin indicates a toxic word."""

    subsequences: np.ndarray
    weights: np.ndarray
    bias: float

    def margins(self, words: pa.Array) -> np.ndarray:
        return kernel_sums(words, self.subsequences, self.weights) + self.bias


@dataclass(frozen=True)
class ToxicityModel:
    machine: WordClassifier
    calibration: np.ndarray

    def scores(self, words: TokenizedTexts, margins: np.ndarray) -> np.ndarray:
        return sigmoid(_calibration_features(words, margins) @ self.calibration)


def train_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = 5000,
    landmarks: int = 768,
    seed: int = 0,
) -> ToxicityModel:
    """Train on at most `max_examples` texts, with balanced classes where possible.

    `labels` has columns `doc_id` and `toxic` (0 or 1). Rows with a null in either are dropped, and
    an id with conflicting labels is treated as toxic. Texts are deduplicated. If either class has
    no words, the returned model scores every text close to 0.
    """
    doc_labels = (
        labels.select(doc_id_column(labels), labels["toxic"].cast("int").alias("toxic"))
        .dropna()
        .groupBy("doc_id")
        .agg((F.max("toxic") > 0).alias("label"))
        .join(documents.select(doc_id_column(documents)).distinct(), "doc_id")
    )
    examples = (
        documents.select(doc_id_column(documents), text_column(documents))
        .join(F.broadcast(stratified_sample(doc_labels, max_examples)), "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.min("text").alias("text"))
        .toArrow()
    )
    examples = examples.group_by("text").aggregate([("label", "any")]).sort_by("text")
    is_toxic = examples["label_any"].to_numpy()
    return _fit(
        examples["text"].combine_chunks(),
        is_toxic,
        landmarks,
        np.random.default_rng(seed),
    )


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return `doc_id` and a toxicity `score` in [0, 1] for each row, based on its full text.

    Null texts and texts without letters get the low baseline score. Rows are scored independently,
    without a shuffle, so null and duplicate ids are preserved.
    """
    use_small_batches(documents.sparkSession)
    cache = WordCache(documents.sparkSession.sparkContext)

    def score_chunk(texts: pa.Array) -> np.ndarray:
        words = normalize_words(texts)
        margins = cache.values(
            words.distinct, lambda uncached: pa.array(model.machine.margins(uncached))
        )
        return model.scores(words, margins.to_numpy())

    @F.arrow_udf("double")
    def toxicity(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.concatenate([score_chunk(chunk) for chunk in iter_text_chunks(texts)])
        )

    return documents.select(
        doc_id_column(documents), toxicity(text_column(documents)).alias("score")
    )


def normalize_words(texts: pa.Array) -> TokenizedTexts:
    """Tokenize and lowercase texts, strip non-letters, and join spaced-out letters into words.

    Overlong words are split to bound the kernel's memory use.
    """
    tokens = split_words(texts)
    if pc.utf8_length(tokens.distinct).to_numpy().max(initial=0) > _LONGEST_WORD:
        split_texts = [
            _OVERLONG_WORD_PATTERN.sub(r"\g<0> ", text) for text in texts.to_pylist()
        ]
        tokens = split_words(pa.array(split_texts, texts.type))
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(tokens.distinct), r"[^\pL\pM]+", ""
    )
    lengths = pc.utf8_length(normalized).to_numpy()
    nonempty_indices = np.flatnonzero(lengths[tokens.codes])
    codes = tokens.codes[nonempty_indices]
    bounds = nonempty_indices.searchsorted(tokens.bounds)

    letter_indices = np.flatnonzero(lengths[codes] == 1)
    text_ids = bounds.searchsorted(letter_indices, "right")
    run_starts = np.flatnonzero(
        run_start_mask(letter_indices - np.arange(len(letter_indices)), text_ids)
    )
    letters = normalized.take(codes[letter_indices])
    runs = pa.LargeListArray.from_arrays(
        np.append(run_starts, len(letter_indices)), letters
    )
    is_spaced_word = runs.value_lengths().to_numpy() >= _SHORTEST_SPACED_WORD
    joined = pc.binary_join(runs.filter(is_spaced_word), pa.scalar("", normalized.type))
    codes[letter_indices[run_starts[is_spaced_word]]] = len(normalized) + np.arange(
        len(joined)
    )

    encoded = pa.concat_arrays([normalized, joined]).dictionary_encode()
    return TokenizedTexts(encoded.dictionary, encoded.indices.to_numpy()[codes], bounds)


def _fit(
    texts: pa.Array, is_toxic: np.ndarray, landmarks: int, rng: np.random.Generator
) -> ToxicityModel:
    words = normalize_words(texts)
    vocabulary = words.distinct
    vocab_size = len(words.distinct)
    pair_keys = (
        np.repeat(np.arange(len(texts)) * vocab_size, np.diff(words.bounds))
        + words.codes
    )
    pair_keys.sort()
    text_ids, codes = np.divmod(
        pair_keys[run_start_mask(pair_keys)], max(vocab_size, 1)
    )
    candidate_codes = codes[is_toxic[text_ids]]
    candidate_text_ids = text_ids[is_toxic[text_ids]]
    toxic_counts = np.bincount(candidate_codes, minlength=vocab_size)
    non_toxic_counts = np.bincount(codes, minlength=vocab_size) - toxic_counts
    if not toxic_counts.any() or not non_toxic_counts.any():
        constant_classifier = WordClassifier(np.zeros(0, int), np.zeros(0), -1.0)
        return ToxicityModel(constant_classifier, np.array([-10.0, 0, 0]))

    scores = _initial_word_scores(vocabulary, toxic_counts, non_toxic_counts)
    non_toxic_codes = np.flatnonzero(non_toxic_counts)
    negatives = rng.permutation(non_toxic_codes)[:_NEGATIVES_PER_ROUND]
    for _ in range(_TRAINING_ROUNDS):
        positives, positive_counts = _select_top_scoring_words(
            candidate_codes, candidate_text_ids, scores
        )
        hard_negatives = non_toxic_codes[
            np.argsort(-scores[non_toxic_codes], kind="stable")[:_NEGATIVES_PER_ROUND]
        ]
        negatives = np.union1d(negatives, hard_negatives)
        landmark_codes = np.unique(
            np.append(positives[: landmarks // 2], hard_negatives)[:landmarks]
        )
        classifier = _fit_word_classifier(
            Landmarks(vocabulary.take(landmark_codes)),
            *_augment_with_misspellings(
                vocabulary.take(positives).to_pylist(), positive_counts, rng
            ),
            vocabulary.take(negatives).to_pylist(),
            non_toxic_counts[negatives],
        )
        scores = classifier.margins(vocabulary)
    return ToxicityModel(
        classifier,
        fit_logistic(_calibration_features(words, scores), is_toxic, penalty=0.3),
    )


def _initial_word_scores(
    words: pa.Array, toxic_counts: np.ndarray, non_toxic_counts: np.ndarray
) -> np.ndarray:
    """Score each word as its toxic rate times the highest smoothed rate of its subsequences."""
    doc_counts = (toxic_counts + non_toxic_counts).astype(np.float32)
    bucket_toxic, bucket_total = np.zeros((2, NUM_SUBSEQUENCE_BUCKETS), np.float32)
    for span, rows, subsequences, _ in feature_maps(words):
        np.add.at(
            bucket_toxic, subsequences, toxic_counts[span].astype(np.float32)[rows]
        )
        np.add.at(bucket_total, subsequences, doc_counts[span][rows])
    toxic_rates = bucket_toxic / (bucket_total + _NON_TOXIC_PRIOR_COUNT)
    scores = np.zeros(len(words), np.float32)
    for span, rows, subsequences, _ in feature_maps(words):
        np.maximum.at(scores[span], rows, toxic_rates[subsequences])
    return scores * toxic_counts / np.maximum(doc_counts, 1)


def _select_top_scoring_words(
    codes: np.ndarray, text_ids: np.ndarray, scores: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Select each text's top-scoring words and return codes and counts, most frequent first."""
    ranked_codes = codes[np.lexsort((-scores[codes], text_ids))]
    text_starts = text_ids.searchsorted(text_ids)
    is_top_k = np.arange(len(text_ids)) - text_starts < _WITNESSES_PER_TEXT
    max_scores = scores[ranked_codes[text_starts]]
    is_near_max = scores[ranked_codes] >= max_scores - _WITNESS_SLACK * np.abs(
        max_scores
    )
    selected_codes, counts = np.unique(
        ranked_codes[is_top_k & is_near_max], return_counts=True
    )
    order = np.argsort(-counts, kind="stable")
    return selected_codes[order], counts[order]


def _augment_with_misspellings(
    toxic_words: list[str], weights: np.ndarray, rng: np.random.Generator
) -> tuple[list[str], np.ndarray]:
    """Append down-weighted misspellings of the words, each with one letter doubled or inserted."""
    misspellings = []
    for index in rng.choice(len(toxic_words), _DISGUISES, p=weights / weights.sum()):
        word = toxic_words[index]
        position = rng.integers(1, max(len(word), 2))
        letter = (
            word[position - 1] if rng.random() < 0.5 else rng.choice([*ascii_lowercase])
        )
        misspellings.append(word[:position] + letter + word[position:])
    misspelling_weights = np.full(
        _DISGUISES, _DISGUISE_WEIGHT * weights.sum() / _DISGUISES
    )
    return toxic_words + misspellings, np.append(weights, misspelling_weights)


def _fit_word_classifier(
    landmarks: Landmarks,
    toxic_words: list[str],
    toxic_weights: np.ndarray,
    non_toxic_words: list[str],
    non_toxic_weights: np.ndarray,
) -> WordClassifier:
    coefficients, bias = fit_svm(
        landmarks.embed(pa.array(toxic_words + non_toxic_words)),
        signs=np.repeat([1.0, -1.0], [len(toxic_words), len(non_toxic_words)]),
        costs=_SVM_COST * np.append(toxic_weights, non_toxic_weights),
    )
    return WordClassifier(*landmarks.fold(coefficients), bias)


def _calibration_features(words: TokenizedTexts, margins: np.ndarray) -> np.ndarray:
    """Build per-text features: an intercept and the log-scaled toxic word count and density."""
    soft_counts = words.totals(np.clip(margins - _MIN_MARGIN, 0, 1) ** 2)
    density = soft_counts / (np.diff(words.bounds) + _PADDING_WORDS)
    return np.column_stack(
        [np.ones(len(soft_counts)), np.log1p(soft_counts), np.log1p(100 * density)]
    )

"""Identify the language of texts with a small byte-level convolutional network.

Each text is split into fixed-length windows. Each window passes through a byte embedding,
convolutions of several widths, global max pooling and a softmax layer that outputs language
probabilities. A text's probabilities are the length-weighted mean over all its windows. The
network has a few thousand weights and is trained in NumPy.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapmart.llm.arrays import get_bytes_and_offsets, concat_ranges, iter_text_chunks
from snapmart.llm.corpus import (
    stratified_sample,
    doc_id_column,
    text_column,
    use_small_batches,
)
from snapmart.llm.learning import optimize_adam, softmax

UNDETERMINED = "und"
WINDOW = 128

_WIDTHS = (2, 3, 5)
_FILTERS_PER_WIDTH = 16
_CHANNELS = 8
_MAX_FILTER_WIDTH = max(_WIDTHS)
# This byte never occurs in valid UTF-8, so it is safe to use as padding.
_PADDING_BYTE = 0xFF
_WINDOWS_PER_DOCUMENT = 6
_WINDOWS_PER_STEP = 64
_WINDOWS_IN_CACHE = 256


@dataclass(frozen=True)
class ByteNetwork:
    """Weights of the byte-level CNN. Narrower filters are zero-padded to the maximum width."""

    embedding: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def untrained(cls, num_classes: int, rng: np.random.Generator) -> ByteNetwork:
        num_inputs, num_filters = _build_filter_mask().shape
        weights = (
            rng.normal(0, 0.5, (256, _CHANNELS)),
            rng.normal(0, 0.2, (num_inputs, num_filters)) * _build_filter_mask(),
            np.zeros(num_filters),
            rng.normal(0, 0.05, (num_filters, num_classes)),
            np.zeros(num_classes),
        )
        return cls(*(values.astype(np.float32) for values in weights))

    def weights(self) -> list[np.ndarray]:
        return list(vars(self).values())

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return one row of class probabilities per window."""
        pooled = np.full((len(windows), self.filters.shape[1]), -np.inf, np.float32)
        for chunk_start in range(0, len(windows), _WINDOWS_IN_CACHE):
            chunk = slice(chunk_start, chunk_start + _WINDOWS_IN_CACHE)
            running_max = pooled[chunk]
            embedded = self.embedding.take(windows[chunk], axis=0).reshape(
                len(running_max), -1
            )
            for start in range(0, WINDOW * _CHANNELS, _CHANNELS):
                conv_out = (
                    embedded[:, start : start + _MAX_FILTER_WIDTH * _CHANNELS]
                    @ self.filters
                )
                np.maximum(running_max, conv_out, out=running_max)
        return softmax(
            np.maximum(pooled + self.filter_bias, 0) @ self.output + self.output_bias
        )

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Return the gradients of the mean cross-entropy loss, in the order of `weights`."""
        rows = np.arange(len(windows))
        ngrams = sliding_window_view(windows, _MAX_FILTER_WIDTH, axis=1)
        patches = self.embedding.take(ngrams, axis=0).reshape(len(windows), WINDOW, -1)
        max_indices = (self.filters.T @ patches.transpose(0, 2, 1)).argmax(axis=2)
        max_patches = patches[rows[:, None], max_indices]
        hidden = np.maximum(
            (max_patches * self.filters.T).sum(axis=2) + self.filter_bias, 0
        )
        grad_logits = softmax(hidden @ self.output + self.output_bias)
        grad_logits[rows, labels] -= 1
        grad_logits /= len(windows)
        grad_pooled = (grad_logits @ self.output.T) * (hidden > 0)
        grad_embedded = (grad_pooled[:, :, None] * self.filters.T).reshape(
            -1, _CHANNELS
        )
        byte_ids = ngrams[rows[:, None], max_indices].ravel()
        return [
            np.stack(
                [np.bincount(byte_ids, channel, 256) for channel in grad_embedded.T],
                axis=1,
            ),
            np.einsum("wfi,wf->if", max_patches, grad_pooled) * _build_filter_mask(),
            grad_pooled.sum(axis=0),
            hidden.T @ grad_logits,
            grad_logits.sum(axis=0),
        ]


@dataclass(frozen=True)
class LanguageModel:
    languages: tuple[str, ...]
    network: ByteNetwork

    def identify(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's most likely `lang`, with its probability as `score`."""
        windows, lengths, text_indices = _split_into_windows(texts)
        weighted = self.network.probabilities(windows) * lengths[:, None]
        totals = np.stack(
            [np.bincount(text_indices, probs, len(texts)) for probs in weighted.T], 1
        )
        scores = totals.max(axis=1) / np.maximum(totals.sum(axis=1), 1e-9)
        predictions = pa.array(self.languages).take(totals.argmax(axis=1))
        return pa.StructArray.from_arrays(
            [predictions, pa.array(scores)], ["lang", "score"]
        )


def train_language_model(
    documents: DataFrame, max_documents: int = 8000, steps: int = 1200, seed: int = 0
) -> LanguageModel:
    """Train a `lang` classifier on a few windows from each of at most `max_documents` rows.

    Every language gets an equal share of the sample. Rows with a null `lang` or no letters are
    excluded; if no rows remain, the model always predicts `UNDETERMINED`.
    """
    label = documents["lang"].cast("string").alias("label")
    rows = documents.select(
        doc_id_column(documents), text_column(documents), label
    ).dropna(subset="label")
    examples = _sample_windows(
        stratified_sample(rows, max_documents).filter(_has_letter())
    ).toArrow()
    examples = examples.sort_by([("label", "ascending"), ("crop", "ascending")])
    languages, label_ids = np.unique(examples["label"].to_numpy(), return_inverse=True)
    rng = np.random.default_rng(seed)
    network = ByteNetwork.untrained(max(1, len(languages)), rng)
    if not len(languages):
        return LanguageModel((UNDETERMINED,), network)
    windows, _, _ = _split_into_windows(examples["crop"].combine_chunks())

    def compute_batch_gradients() -> list[np.ndarray]:
        batch_indices = rng.integers(len(windows), size=_WINDOWS_PER_STEP)
        # Randomly truncate about half of the windows so the model also handles short texts.
        ends = rng.integers(8, 2 * WINDOW, size=(_WINDOWS_PER_STEP, 1))
        batch = np.where(
            np.arange(windows.shape[1]) < ends, windows[batch_indices], _PADDING_BYTE
        )
        return network.gradients(batch, label_ids[batch_indices])

    optimize_adam(network.weights(), compute_batch_gradients, steps, rate=0.02)
    return LanguageModel(tuple(languages), network)


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Return `doc_id`, `lang_pred` and a `score` from 0 to 1 for each row, using its full text.

    A text that is null or has no letters is `UNDETERMINED`, with a score of 0. Ties go to the
    language that sorts first. Rows are scored independently, so null and duplicate ids pass through.
    """
    use_small_batches(documents.sparkSession)

    @F.arrow_udf("lang string, score double")
    def identify(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [model.identify(chunk) for chunk in iter_text_chunks(texts)]
        )

    is_identified = F.col("has_letter") & (F.col("guess.lang") != UNDETERMINED)
    return (
        documents.select(doc_id_column(documents), text_column(documents))
        .select(
            "doc_id", _has_letter().alias("has_letter"), identify("text").alias("guess")
        )
        .select(
            "doc_id",
            F.when(is_identified, F.col("guess.lang"))
            .otherwise(UNDETERMINED)
            .alias("lang_pred"),
            F.when(is_identified, F.col("guess.score")).otherwise(0.0).alias("score"),
        )
    )


def _has_letter() -> Column:
    return F.col("text").rlike(r"\p{L}")


def _sample_windows(sample: DataFrame) -> DataFrame:
    """Sample windows at pseudorandom offsets across each text, paired with the row's `label`."""
    num_offsets = F.greatest(F.octet_length("text") - WINDOW + 1, F.lit(1))
    start = F.pmod(F.xxhash64("doc_id", "draw"), num_offsets).cast("int") + 1
    return sample.withColumn(
        "draw", F.explode(F.lit(list(range(_WINDOWS_PER_DOCUMENT))))
    ).select(
        "label", F.substring(F.col("text").cast("binary"), start, WINDOW).alias("crop")
    )


def _build_filter_mask() -> np.ndarray:
    """Return an (inputs, filters) boolean mask of the inputs within each filter's width."""
    widths = np.repeat(_WIDTHS, _FILTERS_PER_WIDTH)
    return np.arange(_MAX_FILTER_WIDTH * _CHANNELS)[:, None] < widths * _CHANNELS


def _split_into_windows(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return padded windows covering all bytes, with each window's length and source text index.

    Each window overlaps the start of the next, so the filters see n-grams that span the boundary.
    """
    data, offsets = get_bytes_and_offsets(texts)
    counts = -(-np.diff(offsets) // WINDOW)
    text_indices = np.repeat(np.arange(len(texts)), counts)
    starts = offsets[text_indices] + WINDOW * concat_ranges(
        np.zeros_like(counts), counts
    )
    remaining_bytes = offsets[text_indices + 1] - starts
    width = WINDOW + _MAX_FILTER_WIDTH - 1
    windows = sliding_window_view(np.pad(data, (0, width)), width)[starts]
    windows[np.arange(width) >= remaining_bytes[:, None]] = _PADDING_BYTE
    return windows, np.minimum(remaining_bytes, WINDOW), text_indices

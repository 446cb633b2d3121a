"""A linear softmax classifier over mean-pooled subword embeddings (Joulin et al., 2016).

Each text is represented as a bag of subwords: its words and their character n-grams. A misspelling
not seen in training therefore still shares most of its embeddings with the correctly spelled word.
"""

from __future__ import annotations

import string
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from birthroll.llm.batches import (
    lengths_to_offsets,
    split_by_size,
    concat_ranges,
    offsets_to_row_indices,
    row_sums,
    find_run_offsets,
    from_string_array,
    estimate_text_sizes,
)
from birthroll.llm.words import WordSpans

SLICE_BYTES = 2 << 20
_NGRAM_LENGTHS = range(3, 7)
_BUCKET_BITS = 22
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_BATCH_SIZE = 128
_LEARNING_RATE = 0.1


class _BagsOfWords:
    """Texts tokenised into lowercase words, with leading and trailing punctuation stripped."""

    def __init__(self, texts: pa.Array) -> None:
        words = WordSpans(texts)
        raw_words = words.strings().dictionary_encode()
        normalised = pc.ascii_trim(
            pc.utf8_lower(raw_words.dictionary), string.punctuation
        )
        delimited = pc.binary_join_element_wise(
            "<", normalised, ">", ""
        ).dictionary_encode()
        self.vocabulary = delimited.dictionary
        self.bounds = words.bounds
        self.words = delimited.indices.to_numpy()[raw_words.indices.to_numpy()]

    def subwords(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield ragged arrays of hash buckets, one row per word: whole words, then n-grams by n."""
        word_buckets = WordSpans(self.vocabulary).hashes() >> 64 - _BUCKET_BITS
        yield word_buckets.astype(np.uint32), np.arange(len(word_buckets) + 1)
        vocabulary_text = from_string_array(self.vocabulary)[0].tobytes().decode()
        code_points = np.frombuffer(vocabulary_text.encode("utf-32-le"), np.uint32)
        lengths = pc.utf8_length(self.vocabulary).to_numpy()
        n_remaining = np.repeat(lengths_to_offsets(lengths)[1:], lengths) - np.arange(
            len(code_points)
        )
        hashes = np.zeros(len(code_points), np.uint32)
        for n in range(1, _NGRAM_LENGTHS.stop):
            last_chars = code_points[n - 1 :]
            hashes = (hashes[: len(last_chars)] + last_chars) * _HASH_MULTIPLIER
            hashes ^= hashes >> 15
            if n in _NGRAM_LENGTHS:
                buckets = (
                    hashes[n_remaining[: len(last_chars)] >= n] >> 32 - _BUCKET_BITS
                )
                yield buckets, lengths_to_offsets(np.maximum(lengths - n + 1, 0))

    def means(self, bucket_values: np.ndarray) -> np.ndarray:
        """Return the mean of ``bucket_values`` over each text's subwords, or 0 if it has none."""
        sums, counts = 0.0, 0
        for buckets, offsets in self.subwords():
            sums = sums + row_sums(bucket_values[buckets], offsets)
            counts = counts + np.diff(offsets)
        bag_sizes = row_sums(counts[self.words], self.bounds)
        return row_sums(sums[self.words], self.bounds) / np.maximum(bag_sizes, 1)


@dataclass(frozen=True)
class SubwordModel:
    """Softmax classifier over mean ``embeddings``. Hash buckets not in ``buckets`` embed to zero."""

    buckets: np.ndarray
    embeddings: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return the probability of label 1 for each text, or 0 for a text with no words."""
        bags = _BagsOfWords(texts)
        margin = bags.means(self._margins) + self.bias[1] - self.bias[0]
        return np.where(
            np.diff(bags.bounds) > 0, np.exp(-np.logaddexp(0, -margin)), 0.0
        )

    @cached_property
    def _margins(self) -> np.ndarray:
        # The logits are linear in the mean embedding, so each bucket's margin can be precomputed.
        margins = np.zeros(1 << _BUCKET_BITS, np.float32)
        margins[self.buckets] = self.embeddings @ (
            self.weights[:, 1] - self.weights[:, 0]
        )
        return margins


def fit_subword_model(
    texts: pa.Array,
    labels: np.ndarray,
    *,
    n_subwords: int = 4096,
    dimensions: int = 16,
    steps: int = 600,
    seed: int = 0,
) -> SubwordModel:
    """Jointly train the embeddings and softmax layer with Adam on ``steps`` class-balanced batches.

    Label 1 is assumed to indicate the presence of something, such as insults. A few words determine
    the label, while other subwords only cause overfitting on a small sample. The vocabulary is
    therefore pruned to the ``n_subwords`` with the strongest evidence for label 1, and each one's
    learning rate grows with that evidence (following Wang and Manning, 2012). If either class is
    absent, the model predicts the smoothed prior of label 1 for every text.
    """
    rng = np.random.default_rng(seed)
    rows_by_label = [np.flatnonzero(labels == label) for label in (0, 1)]
    weights = rng.normal(0, 1, (dimensions, 2))
    bias = np.log([len(rows) + 1.0 for rows in rows_by_label])
    if not all(map(len, rows_by_label)):
        return SubwordModel(
            np.empty(0, np.int64), np.empty((0, dimensions)), weights, bias
        )

    slices = list(split_by_size(estimate_text_sizes(texts), SLICE_BYTES))
    buckets, log_ratios = _select_positive_features(
        (_BagsOfWords(texts[rows]), labels[rows]) for rows in slices
    )
    top_idx = np.argsort(-log_ratios, stable=True)[:n_subwords]
    buckets, log_ratios = buckets[top_idx], log_ratios[top_idx]
    feature_chunks = [
        _compute_bucket_frequencies(_BagsOfWords(texts[rows]), buckets)
        for rows in slices
    ]
    counts, columns, frequencies = map(np.concatenate, zip(*feature_chunks))
    offsets = lengths_to_offsets(counts)

    embeddings = np.zeros((len(buckets), dimensions), np.float32)
    update_embeddings = _Adam(embeddings, _LEARNING_RATE * log_ratios[:, None] ** 2)
    update_weights = _Adam(weights, _LEARNING_RATE)
    update_bias = _Adam(bias, _LEARNING_RATE / 5)
    targets = np.repeat(np.eye(2), _BATCH_SIZE // 2, axis=0)
    for _ in range(steps):
        rows = np.concatenate(
            [rng.choice(rows, _BATCH_SIZE // 2) for rows in rows_by_label]
        )
        entry_idx = concat_ranges(offsets[rows], counts[rows])
        features = np.zeros((_BATCH_SIZE, len(buckets)), np.float32)
        features[
            np.repeat(np.arange(_BATCH_SIZE), counts[rows]), columns[entry_idx]
        ] = frequencies[entry_idx]
        mean_embeddings = features @ embeddings
        logits = mean_embeddings @ weights + bias
        grad_logits = (
            np.exp(logits - np.logaddexp(*logits.T)[:, None]) - targets
        ) / _BATCH_SIZE
        update_embeddings(features.T @ grad_logits.astype(np.float32) @ weights.T)
        update_weights(mean_embeddings.T @ grad_logits)
        update_bias(grad_logits.sum(axis=0))
    return SubwordModel(buckets, embeddings, weights, bias)


class _Adam:
    """Adam optimiser. Each call updates ``parameters`` in place using the given gradient."""

    def __init__(
        self, parameters: np.ndarray, learning_rate: np.ndarray | float
    ) -> None:
        self.parameters = parameters
        self.rate = learning_rate
        self.mean = np.zeros_like(parameters)
        self.square = np.zeros_like(parameters)

    def __call__(self, gradient: np.ndarray) -> None:
        self.mean += 0.1 * (gradient - self.mean)
        self.square += 0.01 * (gradient**2 - self.square)
        self.parameters -= self.rate * self.mean / (np.sqrt(self.square) + 1e-12)


def _select_positive_features(
    labelled_batches: Iterable[tuple[_BagsOfWords, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    """Return buckets significantly more frequent in label 1, and their log-ratio lower bounds."""
    bucket_counts = np.zeros((2, 1 << _BUCKET_BITS), np.float32)
    for bags, labels in labelled_batches:
        # Count each word at most once per text.
        row_word_keys = np.sort(offsets_to_row_indices(bags.bounds) << 32 | bags.words)
        row, word_idx = np.divmod(
            row_word_keys[find_run_offsets(row_word_keys)[:-1]], 1 << 32
        )
        word_counts = np.zeros((2, len(bags.vocabulary)), np.float32)
        np.add.at(word_counts, (labels[row], word_idx), np.float32(1))
        for buckets, offsets in bags.subwords():
            for label in (0, 1):
                np.add.at(
                    bucket_counts[label],
                    buckets,
                    np.repeat(word_counts[label], np.diff(offsets)),
                )
    # The square root of a Poisson count has a standard error of 0.5, so these confidence bounds
    # are two standard errors from the estimate.
    buckets = np.flatnonzero(bucket_counts[1] > 1)
    totals = bucket_counts.sum(axis=1) + 1
    pos_lower = (np.sqrt(bucket_counts[1, buckets]) - 1) ** 2 / totals[1]
    neg_upper = (np.sqrt(bucket_counts[0, buckets] + 1) + 1) ** 2 / totals[0]
    return (
        buckets[pos_lower > neg_upper],
        np.log(pos_lower / neg_upper)[pos_lower > neg_upper],
    )


def _compute_bucket_frequencies(
    bags: _BagsOfWords, selected_buckets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Compute the relative frequency of each selected bucket in each text.

    The result is a sparse matrix, given as entry counts per row, column indices and values.
    """
    bucket_to_column = np.full(1 << _BUCKET_BITS, -1, np.int32)
    bucket_to_column[selected_buckets] = np.arange(len(selected_buckets))
    word_rows = offsets_to_row_indices(bags.bounds)
    bag_sizes = 0
    entry_keys = []
    for buckets, offsets in bags.subwords():
        columns = bucket_to_column[buckets]
        n_selected = row_sums(columns >= 0, offsets)
        selected_columns = columns[columns >= 0][
            concat_ranges(
                lengths_to_offsets(n_selected)[bags.words], n_selected[bags.words]
            )
        ]
        entry_keys.append(
            np.repeat(word_rows, n_selected[bags.words]) << 32 | selected_columns
        )
        bag_sizes += row_sums(np.diff(offsets)[bags.words], bags.bounds)
    entry_keys, counts = np.unique(np.concatenate(entry_keys), return_counts=True)
    row, column = np.divmod(entry_keys, 1 << 32)
    frequencies = (counts / bag_sizes[row]).astype(np.float32)
    return (
        np.bincount(row, minlength=len(bag_sizes)),
        column.astype(np.int32),
        frequencies,
    )

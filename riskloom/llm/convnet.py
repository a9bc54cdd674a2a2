"""A convolutional text classifier in NumPy: hashed embeddings, multi-width filters, max pooling."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from riskloom.llm.arrays import (
    GOLDEN_RATIO_64,
    slice_by_size,
    offsets,
    segment_ids,
    concat_ranges,
    find_runs,
)
from riskloom.llm.text import ALPHANUMERIC_WORDS, TextBytes, text_slices

# A word's embedding is the sum of its feature embeddings: the full word and its prefixes of these
# lengths. The prefixes let words with the same stem share weights.
STEM_LENGTHS = (4, 5, 6, 7)
FEATURES = 1 + len(STEM_LENGTHS)
MAX_BATCH_WORDS = 100_000


@dataclass(frozen=True)
class TrainingConfig:
    """Network architecture and training hyperparameters."""

    slot_bits: int = 18
    dimensions: int = 8
    widths: Sequence[int] = (1, 2, 3)
    filters_per_width: int = 8
    epochs: int = 3
    least_steps: int = 150
    batch_texts: int = 32
    learning_rate: float = 0.01
    embedding_rate: float = 0.02
    seed: int = 0


class WordFeatures(NamedTuple):
    """Tokenized texts, with 32-bit `hashes[feature, word]` for each distinct word.

    `words` holds the concatenated word ids of all texts; `counts[i]` is the word count of text `i`.
    """

    hashes: np.ndarray
    words: np.ndarray
    counts: np.ndarray


@dataclass
class ConvNet:
    """The classifier's weights and forward pass.

    A feature's hash selects its slot in `embeddings`. `tenants` stores the hash of the feature that
    owns each slot. Any other feature maps to the zero vector in the last row, so a benign word
    never picks up another word's embedding through a slot collision. `kernels[offset]` maps the
    word at that offset to all filters, with zero weights beyond each filter's width.
    """

    tenants: np.ndarray
    embeddings: np.ndarray
    kernels: np.ndarray
    biases: np.ndarray
    output: np.ndarray
    intercept: np.ndarray

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return the probability of label 1 for each text, without truncating it."""
        scores = np.empty(len(texts))
        for rows in text_slices(texts):
            *_, activations, text_starts = self.convolve(
                extract_word_features(texts[rows])
            )
            scores[rows] = self.probabilities(self.pool(activations, text_starts))
        return scores

    def slots(self, features: np.ndarray) -> np.ndarray:
        """Return the row index in `embeddings` for each feature hash."""
        slots = (features & np.uint32(len(self.tenants) - 1)).view(np.int32)
        return np.where(
            self.tenants.take(slots) == features, slots, np.int32(len(self.tenants))
        )

    def convolve(self, features: WordFeatures) -> tuple[np.ndarray, ...]:
        """Return padded word ids, their vectors, `activations[filter, position]` and text offsets.

        Padding tokens (id -1) prevent filters from spanning two texts.
        """
        max_width = len(self.kernels)
        text_starts = offsets(features.counts + 2 * max_width)
        padded = np.full(text_starts[-1] + max_width, -1, np.int32)
        padded[concat_ranges(text_starts[:-1] + max_width, features.counts)] = (
            features.words
        )
        embedded = sum(
            self.embeddings.take(slots, axis=0) for slots in self.slots(features.hashes)
        )
        vectors = np.vstack([embedded, np.zeros_like(self.embeddings[0])]).take(
            padded, axis=0
        )
        windows = np.hstack(
            [vectors[offset : offset + text_starts[-1]] for offset in range(max_width)]
        )
        activations = self.kernels.reshape(windows.shape[1], -1).T @ windows.T
        return padded, vectors, activations, text_starts[:-1]

    def pool(self, activations: np.ndarray, text_starts: np.ndarray) -> np.ndarray:
        """Max-pool each filter over each text, then apply the bias and ReLU."""
        return np.maximum(
            np.maximum.reduceat(activations, text_starts, axis=1).T + self.biases, 0
        )

    def probabilities(self, pooled: np.ndarray) -> np.ndarray:
        """Apply the sigmoid output layer."""
        return 0.5 + 0.5 * np.tanh(
            (pooled @ self.output + self.intercept).astype(float) / 2
        )


def extract_word_features(texts: pa.Array) -> WordFeatures:
    """Hash each word and its prefixes. Words are runs of letters and digits, with A-Z lowercased."""
    text_bytes = TextBytes.of(texts, ALPHANUMERIC_WORDS)
    starts, lengths, counts = text_bytes.word_ranges()
    encoded = pa.array(text_bytes.hash_ranges(starts, lengths)).dictionary_encode()
    word_hashes = encoded.dictionary.to_numpy()
    word_ids = encoded.indices.to_numpy()
    occurrence_idx = np.empty(len(word_hashes), np.int64)
    occurrence_idx[word_ids] = np.arange(len(word_ids))
    starts, lengths = starts[occurrence_idx], lengths[occurrence_idx]

    char_offsets = np.flatnonzero(text_bytes.data & 0xC0 != 0x80)
    first_char = np.searchsorted(char_offsets, starts)
    stem_sizes = (
        np.minimum(char_offsets[first_char + count] - starts, lengths)
        for count in STEM_LENGTHS
    )
    hashes = np.array(
        [word_hashes, *(text_bytes.hash_ranges(starts, size) for size in stem_sizes)]
    )
    hashes += np.arange(FEATURES, dtype=np.uint64)[:, None] * GOLDEN_RATIO_64
    return WordFeatures(hashes.astype(np.uint32), word_ids, counts)


def train_network(
    texts: pa.Array, labels: np.ndarray, config: TrainingConfig = TrainingConfig()
) -> ConvNet:
    """Train a binary classifier by backpropagation of the log loss.

    With fewer than two classes, return a constant model that predicts the only label present,
    or 0 if there are no labels.
    """
    rng = np.random.default_rng(config.seed)
    net, kernel_mask = _init_network(config, rng)
    if len(np.unique(labels)) < 2:
        net.output[:], net.intercept[:] = 0, 10 if labels.any() else -10
        return net

    chunks = [extract_word_features(texts[rows]) for rows in text_slices(texts)]
    _seed_embeddings(net, chunks, labels)
    hashes, word_ids, counts = _concat_features(chunks)
    text_starts = offsets(counts)[:-1]
    optimizer = _Adam(
        [net.kernels, net.biases, net.output, net.intercept], config.learning_rate
    )
    for batch in _batches(counts, config, rng):
        batch_words = word_ids[concat_ranges(text_starts[batch], counts[batch])]
        features = WordFeatures(
            hashes.take(batch_words, axis=1), np.arange(len(batch_words)), counts[batch]
        )
        dense_grads, (rows, embedding_grads) = compute_gradients(
            net, features, labels[batch]
        )
        dense_grads[0] *= kernel_mask
        optimizer.step(dense_grads)
        np.subtract.at(net.embeddings, rows, config.embedding_rate * embedding_grads)
        net.embeddings[-1] = 0
    return net


def compute_gradients(
    net: ConvNet, features: WordFeatures, labels: np.ndarray
) -> tuple:
    """Return mean log loss gradients for kernels, biases, output, intercept and embedding rows."""
    padded, vectors, activations, text_starts = net.convolve(features)
    pooled = net.pool(activations, text_starts)
    argmax_idx = [
        segment.argmax(axis=1)
        for segment in np.split(activations, text_starts[1:], axis=1)
    ]
    # Input positions of each filter's maximum activation, indexed as [offset, text, filter].
    positions = (
        np.array(argmax_idx)
        + text_starts[:, None]
        + np.arange(len(net.kernels))[:, None, None]
    )

    errors = ((net.probabilities(pooled) - labels) / len(labels)).astype(pooled.dtype)
    activation_grads = errors[:, None] * net.output * (pooled > 0)
    kernel_grads = np.einsum("otfd,tf->odf", vectors[positions], activation_grads)
    vector_grads = np.einsum("odf,tf->otfd", net.kernels, activation_grads).reshape(
        positions.size, -1
    )
    dense_grads = [
        kernel_grads,
        activation_grads.sum(axis=0),
        errors @ pooled,
        errors.sum(keepdims=True),
    ]
    word_ids = padded[positions.ravel()]
    rows = net.slots(features.hashes[:, word_ids[word_ids >= 0]])
    return dense_grads, (
        rows.ravel(),
        np.tile(vector_grads[word_ids >= 0], (FEATURES, 1)),
    )


def _concat_features(chunks: Sequence[WordFeatures]) -> WordFeatures:
    vocab_offsets = offsets([chunk.hashes.shape[1] for chunk in chunks]).tolist()
    return WordFeatures(
        np.hstack([chunk.hashes for chunk in chunks]),
        np.concatenate(
            [chunk.words + offset for chunk, offset in zip(chunks, vocab_offsets)]
        ),
        np.concatenate([chunk.counts for chunk in chunks]),
    )


def _init_network(
    config: TrainingConfig, rng: np.random.Generator
) -> tuple[ConvNet, np.ndarray]:
    """Return a network with small random weights and a mask of each filter's valid offsets.

    The first filter of each width initially reads only the first (seeded) embedding dimension.
    """
    widths = np.repeat(config.widths, config.filters_per_width)
    kernel_mask = np.arange(widths.max())[:, None, None] < widths
    embeddings = rng.normal(0, 0.02, (2**config.slot_bits + 1, config.dimensions))
    embeddings[-1] = embeddings[:, 0] = 0
    kernels = rng.normal(0, 0.2, (widths.max(), config.dimensions, len(widths)))
    output = rng.normal(0, 0.2, len(widths))
    first_filters = slice(None, None, config.filters_per_width)
    kernels[:, :, first_filters], output[first_filters] = 0, 8 / len(config.widths)
    kernels[:, 0, first_filters] = 2
    weights = (
        embeddings,
        kernels * kernel_mask,
        np.zeros(len(widths)),
        output,
        np.array([-4.0]),
    )
    slot_keys = np.zeros(2**config.slot_bits, np.uint32)
    return (
        ConvNet(slot_keys, *(param.astype(np.float32) for param in weights)),
        kernel_mask,
    )


def _seed_embeddings(
    net: ConvNet, chunks: Sequence[WordFeatures], labels: np.ndarray
) -> None:
    """Assign slots to features that occur in multiple texts and seed their first dimension.

    Max pooling propagates the gradient to one position per filter, so random weights are slow to
    find a few predictive words among thousands. The seed is the probability that a feature alone
    causes label 1, estimated by expectation maximisation for a noisy-OR model. Features that only
    co-occur with a predictive one are explained away, and a prior of a few negative examples
    suppresses features seen only once.
    """
    features = np.empty(0, np.uint32)
    doc_freq = np.empty(0, np.int32)
    positives = []
    for (hashes, word_ids, counts), first_row in zip(
        chunks, offsets([len(chunk.counts) for chunk in chunks])
    ):
        pairs = np.sort(
            (segment_ids(counts) + first_row) << 32 | hashes.take(word_ids, axis=1),
            axis=None,
        )
        pairs = pairs[find_runs(pairs)[0]]
        features, doc_freq = _update_value_counts(
            features, doc_freq, pairs.astype(np.uint32)
        )
        pairs = pairs[labels[pairs >> 32] == 1]
        positives.append((pairs.astype(np.uint32), find_runs(pairs >> 32)))
    for feature_ids, _ in positives:
        feature_ids[:] = np.searchsorted(features, feature_ids)

    feature_probs = np.full(len(features), 0.001)
    for _ in range(40):
        log_complements = np.log1p(-feature_probs)
        inverse_prob_sums = np.zeros(len(features))
        for feature_ids, (starts, counts) in positives:
            positive_probs = 1 - 0.999 * np.exp(
                np.add.reduceat(log_complements[feature_ids], starts)
            )
            np.add.at(
                inverse_prob_sums, feature_ids, np.repeat(1 / positive_probs, counts)
            )
        feature_probs *= inverse_prob_sums / (doc_freq + 2)

    # The last write wins on a slot collision, so sort by predictive strength, then by frequency.
    ranked = np.lexsort((doc_freq, np.where(feature_probs > 0.01, feature_probs, 0)))
    ranked = ranked[doc_freq[ranked] > 1]
    slots = features[ranked] & np.uint32(len(net.tenants) - 1)
    net.tenants[slots], net.embeddings[slots, 0] = (
        features[ranked],
        feature_probs[ranked],
    )


def _update_value_counts(
    existing: np.ndarray, counts: np.ndarray, batch: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Merge `batch` into the existing counts and return the sorted distinct values and counts."""
    batch_values, batch_counts = np.unique_counts(batch)
    values = np.concatenate([existing, batch_values])
    order = np.argsort(values, kind="stable")
    starts, _ = find_runs(values[order])
    counts = np.concatenate([counts, batch_counts], dtype=counts.dtype)
    return values[order[starts]], np.add.reduceat(
        counts[order], starts, dtype=counts.dtype
    )


def _batches(counts: np.ndarray, config: TrainingConfig, rng) -> Iterator[np.ndarray]:
    """Yield the text indices of each mini-batch. Batches with long texts contain fewer texts."""
    cost = np.maximum(counts, MAX_BATCH_WORDS // config.batch_texts)
    min_epochs = -(-config.least_steps // (len(counts) // config.batch_texts + 1))
    for _ in range(max(config.epochs, min_epochs)):
        order = rng.permutation(len(counts))
        yield from (
            order[batch] for batch in slice_by_size(cost[order], MAX_BATCH_WORDS)
        )


class _Adam:
    """Adam optimizer that updates arrays in place."""

    def __init__(self, weights: list[np.ndarray], learning_rate: float):
        self.weights = weights
        self.rate = learning_rate
        self.steps = 0
        self.moments = [np.zeros((2, *param.shape), param.dtype) for param in weights]

    def step(self, grads: list[np.ndarray]) -> None:
        self.steps += 1
        step_size = self.rate * (1 - 0.999**self.steps) ** 0.5 / (1 - 0.9**self.steps)
        for weights, (first_moment, second_moment), grad in zip(
            self.weights, self.moments, grads
        ):
            first_moment += 0.1 * (grad - first_moment)
            second_moment += 0.001 * (grad * grad - second_moment)
            weights -= step_size * first_moment / (np.sqrt(second_moment) + 1e-6)

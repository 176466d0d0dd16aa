"""A small byte-level convolutional text classifier, implemented in NumPy.

Each text is split into overlapping chunks. For each chunk, the byte embeddings pass through a
convolution, max pooling and a hidden layer to produce a logit. The text's probability is the
sigmoid of its mean chunk logit, so all parts of the text are weighted equally.
"""

from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from ratemill.llm.ragged import (
    lengths_to_offsets,
    concat_ranges,
    offsets_to_row_indices,
)

CHUNK_BYTES = 128
_KERNEL_WIDTH = 6
_EMBEDDING_DIM = 6
_NUM_FILTERS = 32
_HIDDEN_DIM = 32
# Pads texts shorter than one chunk. This byte never occurs in valid UTF-8.
_PADDING_BYTE = 0xFF
_CHUNKS_PER_BATCH = 512


def compute_chunk_starts(offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and start offset of every chunk.

    Chunks overlap so that every kernel-width window is fully contained in some chunk. Each text has
    at least one chunk, and its last chunk is aligned with the end of the text.
    """
    stride = CHUNK_BYTES - _KERNEL_WIDTH + 1
    last_starts = np.maximum(np.diff(offsets) - CHUNK_BYTES, 0)
    counts = -(-last_starts // stride) + 1
    rows = offsets_to_row_indices(lengths_to_offsets(counts))
    relative_starts = np.minimum(
        concat_ranges(np.zeros_like(counts), counts) * stride, last_starts[rows]
    )
    return rows, offsets[rows] + relative_starts


def extract_chunks(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return one row of bytes per chunk, padded past the end of its text."""
    chunks = sliding_window_view(
        np.append(data, np.zeros(CHUNK_BYTES, np.uint8)), CHUNK_BYTES
    )[starts]
    (short_indices,) = np.nonzero(ends - starts < CHUNK_BYTES)
    is_text = np.arange(CHUNK_BYTES) < (ends - starts)[short_indices, None]
    chunks[short_indices] = np.where(is_text, chunks[short_indices], _PADDING_BYTE)
    return chunks


class ByteNetwork(NamedTuple):
    """Network weights. Activations use chunks as their last axis, so each layer is one matmul."""

    embedding: np.ndarray
    filters: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    def probabilities(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the probability of label 1 for each text in a ragged byte array."""
        rows, starts = compute_chunk_starts(offsets)
        chunks = extract_chunks(data, starts, offsets[rows + 1])
        logits = np.empty(len(chunks))
        for batch_start in range(0, len(chunks), _CHUNKS_PER_BATCH):
            batch_slice = slice(batch_start, batch_start + _CHUNKS_PER_BATCH)
            windows = self._windows(chunks[batch_slice])
            pooled = self.filters @ windows[0]
            for window in windows[1:]:
                np.maximum(pooled, self.filters @ window, out=pooled)
            logits[batch_slice] = self._votes(pooled)[0]
        return _sigmoid(np.bincount(rows, logits) / np.bincount(rows))

    def gradient(self, chunks: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Compute the gradient of the mean log loss. All texts must have equally many `chunks`."""
        windows = self._windows(chunks)
        feature_maps = self.filters @ windows
        max_positions = feature_maps.argmax(axis=0)
        pooled = np.take_along_axis(feature_maps, max_positions[None], axis=0)[0]
        logits, hidden = self._votes(pooled)
        errors = _sigmoid(logits.reshape(len(labels), -1).mean(axis=1)) - labels

        d_logits = np.repeat(errors, len(chunks) // len(labels)).astype(
            pooled.dtype
        ) / len(chunks)
        d_hidden = np.outer(self.output, d_logits) * (1 - hidden**2)
        d_pooled = self.hidden.T @ d_hidden
        # Max pooling backpropagates only through each filter's argmax window.
        input_bytes = sliding_window_view(chunks, _KERNEL_WIDTH, axis=1)[
            np.arange(len(chunks)), max_positions
        ]
        inputs = self.embedding.T[input_bytes].reshape(*max_positions.shape, -1)
        d_inputs = (d_pooled[:, :, None] * self.filters[:, None, :]).reshape(
            -1, _EMBEDDING_DIM
        )
        return [
            np.stack(
                [np.bincount(input_bytes.ravel(), column, 256) for column in d_inputs.T]
            ),
            (d_pooled[:, None, :] @ inputs)[:, 0],
            d_hidden @ pooled.T,
            d_hidden.sum(axis=1),
            hidden @ d_logits,
            d_logits.sum(keepdims=True),
        ]

    def _windows(self, chunks: np.ndarray) -> np.ndarray:
        """Return a sliding-window view of the embeddings with shape (position, input, chunk)."""
        by_position = chunks.T.astype(np.intp, order="C")
        embedded = np.stack(
            [dimension.take(by_position) for dimension in self.embedding], axis=1
        )
        flattened = embedded.reshape(CHUNK_BYTES * _EMBEDDING_DIM, len(chunks))
        windows = sliding_window_view(
            flattened, _KERNEL_WIDTH * _EMBEDDING_DIM, axis=0
        )[::_EMBEDDING_DIM]
        return windows.transpose(0, 2, 1)

    def _votes(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hidden = np.tanh(self.hidden @ pooled + self.hidden_bias[:, None])
        return self.output @ hidden + self.output_bias, hidden


def init_network(rng: np.random.Generator) -> ByteNetwork:
    """Initialize random weights with a zero output layer, so every text starts at probability 0.5."""
    weights = (
        rng.normal(0, 0.5, (_EMBEDDING_DIM, 256)),
        rng.normal(
            0,
            (_KERNEL_WIDTH * _EMBEDDING_DIM) ** -0.5,
            (_NUM_FILTERS, _KERNEL_WIDTH * _EMBEDDING_DIM),
        ),
        rng.normal(0, 0.5 * _NUM_FILTERS**-0.5, (_HIDDEN_DIM, _NUM_FILTERS)),
        np.zeros(_HIDDEN_DIM),
        np.zeros(_HIDDEN_DIM),
        np.zeros(1),
    )
    return ByteNetwork(*(weight.astype(np.float32) for weight in weights))


def fit_network(
    chunks: np.ndarray,
    offsets: np.ndarray,
    labels: np.ndarray,
    *,
    steps: int,
    seed: int,
    texts_per_step: int = 48,
    chunks_per_text: int = 4,
    learning_rate: float = 0.01,
) -> ByteNetwork:
    """Train the network with Adam. Text `i` consists of `chunks[offsets[i]:offsets[i + 1]]`.

    Each step estimates the mean logit of each text in the minibatch from a random sample of chunks.
    """
    rng = np.random.default_rng(seed)
    network = init_network(rng)
    first_moments, second_moments = (
        [np.zeros_like(weight) for weight in network] for _ in range(2)
    )
    for step in range(1, steps + 1 if len(labels) else 0):
        text_indices = rng.integers(len(labels), size=texts_per_step)
        chunk_rows = np.repeat(text_indices, chunks_per_text)
        sampled_chunks = chunks[
            rng.integers(offsets[chunk_rows], offsets[chunk_rows + 1])
        ]
        grads = network.gradient(sampled_chunks, labels[text_indices])
        bias_correction = np.sqrt(1 - 0.99**step) / (1 - 0.9**step)
        step_size = learning_rate * bias_correction * min(1, 2 * (1 - step / steps))
        for weight, grad, first_moment, second_moment in zip(
            network, grads, first_moments, second_moments
        ):
            first_moment += 0.1 * (grad - first_moment)
            second_moment += 0.01 * (grad**2 - second_moment)
            weight -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
    return network


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * logits)

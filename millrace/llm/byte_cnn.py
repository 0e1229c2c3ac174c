"""Training and inference for a small byte-level CNN text classifier.

Each text is split into overlapping chunks, whose bytes are embedded, convolved and max-pooled per filter. The results
are mean- and max-pooled across chunks and fed to a single logistic unit: the mean captures the overall content of the
text, while the max captures patterns that occur anywhere in it.

A filter cannot compare two bytes, so it would have to learn repetition separately for each word. Each byte therefore
carries a repeat flag that indicates whether it equals the byte at the same position in the previous word.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from millrace.llm.batches import iter_byte_windows, flatten_utf8, lengths_to_offsets

EMBEDDING_SIZE = 6
FILTER_BYTES = 6
N_FILTERS = 16
CHUNK_BYTES = 128
# Chunks overlap just enough for every filter window to fit entirely within a chunk.
CHUNK_STEP = CHUNK_BYTES - FILTER_BYTES + 1
# Token id used to pad texts shorter than one chunk.
PADDING_ID = 256
# Added to a byte's token id when its repeat flag is set.
REPEAT_OFFSET = PADDING_ID + 1

# Chunks per convolution batch, sized so that the feature maps fit in the CPU cache.
_CHUNKS_PER_BATCH = 128
_TEXTS_PER_BATCH = 16
_LEARNING_RATE = 0.02
# Weight decay on the embeddings, to avoid overfitting to the words of a small training set.
_EMBEDDING_DECAY = 0.001
# Approximate total bytes to train on. The resulting epoch count is clamped to _EPOCH_BOUNDS.
_TRAINING_BUDGET = 16 * 2**20
_EPOCH_BOUNDS = (3, 60)


class ByteCnn(NamedTuple):
    """The network parameters, or their gradients."""

    embedding: np.ndarray
    echo: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    head: np.ndarray
    bias: np.ndarray


def init_network(seed: int = 0) -> ByteCnn:
    """Initialize random embeddings and filters with a zero head, so every text starts at probability 0.5."""
    rng = np.random.default_rng(seed)
    fan_in = FILTER_BYTES * EMBEDDING_SIZE
    return ByteCnn(
        rng.normal(0, 0.3, (REPEAT_OFFSET, EMBEDDING_SIZE)).astype(np.float32),
        rng.normal(0, 0.3, EMBEDDING_SIZE).astype(np.float32),
        rng.normal(0, fan_in**-0.5, (N_FILTERS, fan_in)).astype(np.float32),
        *(np.zeros(size, np.float32) for size in (N_FILTERS, 2 * N_FILTERS, 1)),
    )


def _repeat_mask(data: np.ndarray, byte_offsets: np.ndarray) -> np.ndarray:
    """Flag bytes equal to the byte n positions earlier in the same text, where n is the previous word's length."""
    is_text_start = np.zeros(len(data) + 1, bool)
    is_text_start[byte_offsets] = True
    starts = np.flatnonzero(is_text_start | np.append(True, data <= ord(" ")))
    previous_lengths = np.roll(np.diff(starts), 1) * ~is_text_start[starts[:-1]]
    is_repeat = np.empty(len(data), bool)
    for start, stop in iter_byte_windows(len(data)):
        first = np.searchsorted(starts, start, "right") - 1
        end = np.searchsorted(starts, stop)
        distances = np.repeat(
            previous_lengths[first:end],
            np.diff(starts[first : end + 1].clip(start, stop)),
        )
        is_repeat[start:stop] = (distances > 0) & (
            data[start:stop] == data[np.arange(start, stop) - distances]
        )
    return is_repeat


def _embedding_table(network: ByteCnn) -> np.ndarray:
    return np.vstack([network.embedding, network.embedding + network.echo])


def chunk_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Split texts into chunks, returning one chunk per row and the row offsets of each text.

    Every text produces at least one chunk. The last chunk is shifted back to align with the end of the text.
    """
    data, byte_offsets = flatten_utf8(texts)
    lengths = np.diff(byte_offsets)
    last_starts = np.maximum(lengths - CHUNK_BYTES, 0)
    offsets = lengths_to_offsets(1 - (-last_starts // CHUNK_STEP))
    text_ids = np.repeat(np.arange(len(texts)), np.diff(offsets))
    starts = np.minimum(
        (np.arange(len(text_ids)) - offsets[text_ids]) * CHUNK_STEP,
        last_starts[text_ids],
    )
    tokens = np.concatenate(
        [
            data + np.int16(REPEAT_OFFSET) * _repeat_mask(data, byte_offsets),
            np.zeros(CHUNK_BYTES, np.int16),
        ]
    )
    chunks = sliding_window_view(tokens, CHUNK_BYTES)[byte_offsets[text_ids] + starts]
    chunks[np.arange(CHUNK_BYTES) >= lengths[text_ids, None]] = PADDING_ID
    return chunks, offsets


def _convolve(network: ByteCnn, chunks: np.ndarray) -> Iterator[np.ndarray]:
    """Yield feature maps with axes (position, filter, chunk) for each batch of chunks.

    With chunks on the last axis, each window is a contiguous range of rows and does not need to be copied.
    """
    table = _embedding_table(network)
    for start in range(0, len(chunks), _CHUNKS_PER_BATCH):
        batch = chunks[start : start + _CHUNKS_PER_BATCH]
        embedded = (
            table.take(batch.T, axis=0).transpose(0, 2, 1).reshape(-1, len(batch))
        )
        windows = sliding_window_view(embedded, FILTER_BYTES * EMBEDDING_SIZE, axis=0)[
            ::EMBEDDING_SIZE
        ]
        yield network.filters @ windows.transpose(0, 2, 1)


def _pool(
    network: ByteCnn, chunk_maxima: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ReLU activations per chunk and filter, and the mean- and max-pooled features per text."""
    activations = np.maximum(chunk_maxima + network.filter_bias, 0).astype(np.float64)
    means = np.add.reduceat(activations, offsets[:-1]) / np.diff(offsets)[:, None]
    return activations, np.hstack(
        [means, np.maximum.reduceat(activations, offsets[:-1])]
    )


def _predict_from_features(network: ByteCnn, features: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh((features @ network.head + network.bias) / 2)


def probabilities(network: ByteCnn, texts: pa.Array) -> np.ndarray:
    """Return the positive-class probability for each text, using all of its chunks."""
    chunks, offsets = chunk_texts(texts)
    chunk_maxima = np.concatenate(
        [conv_out.max(axis=0).T for conv_out in _convolve(network, chunks)]
    )
    return _predict_from_features(network, _pool(network, chunk_maxima, offsets)[1])


def compute_gradients(
    network: ByteCnn, texts: pa.Array, labels: np.ndarray, sample_weights: np.ndarray
) -> ByteCnn:
    """Compute the gradients of the weighted cross-entropy loss, summed over the texts."""
    chunks, offsets = chunk_texts(texts)
    pooled_batches = [
        (conv_out.max(axis=0).T, conv_out.argmax(axis=0).T)
        for conv_out in _convolve(network, chunks)
    ]
    chunk_maxima, max_indices = map(np.concatenate, zip(*pooled_batches))
    activations, features = _pool(network, chunk_maxima, offsets)
    grad_logits = sample_weights * (_predict_from_features(network, features) - labels)

    text_ids = np.repeat(np.arange(len(texts)), np.diff(offsets))
    is_max = activations == features[text_ids, N_FILTERS:]
    max_weights = is_max / np.add.reduceat(is_max, offsets[:-1], dtype=int)[text_ids]
    grad_pool = (
        network.head[:N_FILTERS] / np.diff(offsets)[text_ids, None]
        + network.head[N_FILTERS:] * max_weights
    )
    grad_maxima = grad_logits[text_ids, None] * grad_pool * (activations > 0)

    # Only the argmax windows receive gradients. Accumulate them by filter, window position and token id.
    windows = chunks[
        np.arange(len(chunks))[:, None, None],
        max_indices[:, :, None] + np.arange(FILTER_BYTES),
    ]
    bins = (
        np.arange(N_FILTERS * FILTER_BYTES).reshape(N_FILTERS, -1) * 2 * REPEAT_OFFSET
        + windows
    )
    grad_sums = np.bincount(
        bins.ravel(),
        grad_maxima.repeat(FILTER_BYTES),
        N_FILTERS * FILTER_BYTES * 2 * REPEAT_OFFSET,
    )
    grad_sums = grad_sums.reshape(-1, 2 * REPEAT_OFFSET)
    grad_base, grad_repeat = np.split(
        grad_sums.T @ network.filters.reshape(-1, EMBEDDING_SIZE), 2
    )
    return ByteCnn(
        grad_base + grad_repeat,
        grad_repeat.sum(axis=0),
        (grad_sums @ _embedding_table(network)).reshape(N_FILTERS, -1),
        grad_maxima.sum(axis=0),
        grad_logits @ features,
        grad_logits.sum(keepdims=True),
    )


def train(texts: pa.Array, labels: np.ndarray, seed: int = 0) -> ByteCnn:
    """Train a network with Adam and balanced class weights. Both labels, 0 and 1, must be present."""
    network = init_network(seed)
    rng = np.random.default_rng(seed)
    sample_weights = len(labels) / 2 / np.bincount(labels)[labels] / _TEXTS_PER_BATCH
    epochs = int(np.clip(_TRAINING_BUDGET // texts.nbytes, *_EPOCH_BOUNDS))
    n_batches = math.ceil(len(labels) / _TEXTS_PER_BATCH)
    batches = [
        batch
        for _ in range(epochs)
        for batch in np.array_split(rng.permutation(len(labels)), n_batches)
    ]
    moments = [(np.zeros(param.shape), np.zeros(param.shape)) for param in network]
    for step, batch in enumerate(batches, start=1):
        lr = (
            _LEARNING_RATE
            * min(1, 2 - 2 * (step - 1) / len(batches))
            * (1 - 0.99**step) ** 0.5
            / (1 - 0.9**step)
        )
        grads = compute_gradients(
            network, texts.take(batch), labels[batch], sample_weights[batch]
        )
        grads = grads._replace(
            embedding=grads.embedding + _EMBEDDING_DECAY * network.embedding
        )
        for param, grad, (exp_avg, exp_avg_sq) in zip(network, grads, moments):
            exp_avg += 0.1 * (grad - exp_avg)
            exp_avg_sq += 0.01 * (grad**2 - exp_avg_sq)
            param -= lr * exp_avg / (np.sqrt(exp_avg_sq) + 1e-8)
    return network

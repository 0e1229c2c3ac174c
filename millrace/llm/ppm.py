"""Byte-level prediction by partial matching (PPM) with a static model.

Escapes follow method C with exclusion (Moffat, "Implementing the PPM Data Compression Scheme", 1990): a context seen
n times with d distinct successors encodes a successor with probability count / (n + d) and escapes with probability
d / (n + d). After an escape, the successors of the longer context are excluded from the shorter one.

Each context tree node is an n-gram of up to eight bytes, packed into an integer with its last byte least significant.
Each tree level is a sorted array of these integers, so many positions can be looked up by vectorised binary search.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from millrace.llm.batches import iter_byte_windows, flatten_utf8

MAX_ORDER = 7
# The 256 byte values plus one symbol that is never encoded, so exclusion never empties the alphabet on the last escape.
_ALPHABET_SIZE = 257
# Pads the context before the start of a text. This byte never occurs in UTF-8.
_START_SYMBOL = 0xFF
_BITS_PER_BYTE = np.uint64(8)


def pack_byte_ngrams(
    texts: pa.Array, order: int, start: int = 0, stop: int | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Pack each byte with the preceding ``order`` bytes. Return the n-grams and each text's offset into them.

    ``start`` and ``stop`` select a window of the texts' concatenated bytes.
    """
    data, offsets = flatten_utf8(texts)
    overlap = min(start, order)
    data = data[start - overlap : stop]
    offsets = (offsets - start + overlap).clip(0, len(data))
    ngrams = data.astype(np.uint64)
    for lag in range(1, order + 1):
        lagged = np.roll(data, lag)
        pad_indices = (offsets[:-1, None] + np.arange(lag)).ravel()
        lagged[pad_indices[pad_indices < len(data)]] = _START_SYMBOL
        ngrams |= lagged.astype(np.uint64) << np.uint64(8 * lag)
    return ngrams[overlap:], (offsets - overlap).clip(0)


def _last_bytes(ngrams: np.ndarray, count: int) -> np.ndarray:
    return ngrams & np.uint64(256**count - 1)


def _look_up(
    keys: np.ndarray, values: np.ndarray, queries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    indices = np.searchsorted(keys, queries).clip(max=len(keys) - 1)
    return keys[indices] == queries, values[indices]


@dataclass(frozen=True)
class _ContextLevel:
    """Contexts of one length and their successor n-grams, with code lengths in bits for escapes and successors."""

    contexts: np.ndarray
    escape_bits: np.ndarray
    grams: np.ndarray
    gram_bits: np.ndarray


@dataclass(frozen=True)
class ContextTree:
    """PPM model for one language, with levels ordered from the empty context to the longest."""

    depths: list[_ContextLevel]

    @classmethod
    def of(
        cls, max_order_ngrams: np.ndarray, max_order_counts: np.ndarray, order: int
    ) -> "ContextTree":
        """Build the tree from the counts of n-grams of ``order + 1`` bytes. Requires at least one n-gram.

        Every successor of a context also follows its suffix, so the excluded symbols depend only on the escaping
        context. Exclusion therefore rescales the remaining probabilities by one factor, included in the escape cost.
        """
        levels, prev_counts, prev_totals = [], None, None
        for length in range(order + 1):
            ngrams, ngram_indices = np.unique(
                _last_bytes(max_order_ngrams, length + 1), return_inverse=True
            )
            counts = np.bincount(ngram_indices, max_order_counts)
            contexts, context_indices, num_successors = np.unique(
                ngrams >> _BITS_PER_BYTE, return_inverse=True, return_counts=True
            )
            totals = np.bincount(context_indices, counts) + num_successors
            if levels:
                suffix_counts = prev_counts[
                    np.searchsorted(levels[-1].grams, _last_bytes(ngrams, length))
                ]
                suffix_totals = prev_totals[
                    np.searchsorted(
                        levels[-1].contexts, _last_bytes(contexts, length - 1)
                    )
                ]
                remaining_mass = (
                    1 - np.bincount(context_indices, suffix_counts) / suffix_totals
                )
            else:
                remaining_mass = 1 - num_successors / _ALPHABET_SIZE
            escape_bits = -np.log2(num_successors / totals / remaining_mass)
            levels.append(
                _ContextLevel(
                    contexts,
                    escape_bits,
                    ngrams,
                    -np.log2(counts / totals[context_indices]),
                )
            )
            prev_counts, prev_totals = counts, totals
        return cls(levels)

    def code_lengths(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the code length in bits of each n-gram's last byte, given the preceding bytes."""
        bits = np.zeros(len(ngrams))
        pending = np.arange(len(ngrams))
        for length, level in reversed(list(enumerate(self.depths))):
            suffixes = _last_bytes(ngrams[pending], length + 1)
            has_ngram, ngram_bits = _look_up(level.grams, level.gram_bits, suffixes)
            bits[pending[has_ngram]] += ngram_bits[has_ngram]
            pending = pending[~has_ngram]
            has_context, escape_bits = _look_up(
                level.contexts,
                level.escape_bits,
                suffixes[~has_ngram] >> _BITS_PER_BYTE,
            )
            bits[pending[has_context]] += escape_bits[has_context]
        bits[pending] += np.log2(_ALPHABET_SIZE)
        return bits


def text_code_lengths(trees: list[ContextTree], texts: pa.Array) -> np.ndarray:
    """Return the total code length in bits of each text (rows) under each tree (columns).

    Totals are accumulated window by window, and each distinct n-gram in a window is looked up once per tree.
    """
    bits = np.zeros((len(texts), len(trees)))
    for start, stop in iter_byte_windows(len(flatten_utf8(texts)[0])):
        ngrams, offsets = pack_byte_ngrams(texts, len(trees[0].depths) - 1, start, stop)
        encoded = pa.array(ngrams).dictionary_encode()
        has_bytes = np.diff(offsets) > 0
        distinct_ngrams = encoded.dictionary.to_numpy()
        indices = encoded.indices.to_numpy().astype(np.intp)
        for tree_index, tree in enumerate(trees):
            bits[has_bytes, tree_index] += np.add.reduceat(
                tree.code_lengths(distinct_ngrams)[indices], offsets[:-1][has_bytes]
            )
    return bits

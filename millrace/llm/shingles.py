"""Vectorised word shingling, with shingles represented as 64-bit hashes.

Texts are split on ASCII whitespace, and only ASCII letters are lowercased. A text with fewer words than the shingle
width produces a single shingle of all its words. A text with no words produces no shingles.
"""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from millrace.llm.batches import lengths_to_offsets

# The odd multiplier of the SplitMix64 finaliser.
_HASH_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of word hashes and each text's offset into it."""
    tokens = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    words = tokens.flatten().cast(pa.binary())
    is_word = pc.binary_length(words).to_numpy() > 0
    encoded = words.filter(is_word).dictionary_encode()
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, encoded.dictionary.to_numpy(False)), np.uint64
    )
    return (
        hashes[encoded.indices.to_numpy()],
        lengths_to_offsets(is_word)[
            lengths_to_offsets(tokens.value_lengths().to_numpy())
        ],
    )


def build_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of shingle hashes, sorted and deduplicated per text, and each text's offset into it."""
    word_hashes, offsets = _hash_words(texts)
    # Zero-pad each text so that a text shorter than the shingle width still produces one shingle.
    padded = np.insert(word_hashes, np.repeat(offsets[1:], width), 0)
    hashes = np.zeros(len(padded) - width + 1, np.uint64)
    for shift in range(width):
        hashes += padded[shift : shift + len(hashes)]
        hashes *= _HASH_MULTIPLIER
        hashes ^= hashes >> np.uint64(31)

    keep_mask = np.zeros(len(hashes), bool)
    for start, stop in pairwise((offsets + np.arange(len(offsets)) * width).tolist()):
        if n_words := stop - start - width:
            text_slice = slice(start, start + max(n_words - width + 1, 1))
            hashes[text_slice].sort()
            keep_mask[text_slice] = True
    keep_mask[1:] &= ~keep_mask[:-1] | (hashes[1:] != hashes[:-1])
    return (
        hashes[keep_mask],
        lengths_to_offsets(keep_mask)[
            np.minimum(offsets + np.arange(len(offsets)) * width, len(hashes))
        ],
    )

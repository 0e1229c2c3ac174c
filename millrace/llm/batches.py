"""Handing texts to numpy code inside tasks, a bounded number of bytes at a time."""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

# Working arrays take some tens of bytes for each byte of a slice. A longer text is a slice of its own.
SLICE_BYTES = 2**21
# Code that can stop in the middle of a text goes through a slice in windows of this size. Most slices are one window.
WINDOW_BYTES = 2 * SLICE_BYTES


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each of some consecutive runs starts, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def iter_bounded_slices(values: pa.Array, limit: int = SLICE_BYTES) -> Iterator[slice]:
    """Consecutive rows of texts or lists that hold about ``limit`` bytes or elements together."""
    lengths = (
        pc.list_value_length(values)
        if pa.types.is_nested(values.type)
        else pc.binary_length(values)
    )
    ends = np.cumsum(lengths.to_numpy() + 1, dtype=np.int64)
    starts = np.flatnonzero(np.diff(ends // limit, prepend=-1)).tolist()
    return (slice(start, stop) for start, stop in pairwise([*starts, len(values)]))


def iter_byte_windows(n_bytes: int) -> Iterator[tuple[int, int]]:
    """The start and stop of each of the windows that cover so many bytes."""
    return pairwise([*range(0, n_bytes, WINDOW_BYTES), n_bytes])


def flatten_utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of texts without nulls, end to end, and the offsets of the texts in them."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def apply_in_slices(
    compute: Callable[[pa.Array], pa.Array], values: Column, result_type: str
) -> Column:
    """A column computed from one without nulls, by a function from Arrow array to Arrow array."""

    @F.arrow_udf(result_type)
    def in_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for rows in iter_bounded_slices(batch):
                yield compute(batch[rows])

    return in_slices(values)

"""Vectorised byte-pair encoding (BPE) merges for batches of words, applied in rounds over flat arrays."""

import heapq
from dataclasses import dataclass
from functools import lru_cache

import numpy as np

from millrace.llm.batches import lengths_to_offsets

# Each merge takes one round, so the cost is quadratic in word length. Longer words are rare and use a heap instead.
LONGEST_ROUND_WORD = 512
_PAIR_CACHE_SIZE = 2**16
_PLACE_BITS = 32
_NO_RANK = 2**30
_TOMBSTONE = -1


@dataclass(frozen=True)
class MergeTable:
    """Sorted lookup table from mergeable symbol pairs to their rank and merged symbol.

    The last entry is a sentinel with the lowest priority that represents all other pairs.
    """

    pairs: np.ndarray
    ranks: np.ndarray
    results: np.ndarray

    @classmethod
    def of(cls, merges: list[tuple[int, int, int, int]]) -> "MergeTable":
        """Build a table from (left symbol, right symbol, rank, result) tuples. Different pairs may share a rank."""
        left, right, ranks, results = np.array(
            [*sorted(merges), (2**30, 0, _NO_RANK, _TOMBSTONE)], np.int64
        ).T
        return cls(left << 32 | right, ranks.copy(), results.copy())

    @property
    def no_merge(self) -> int:
        """Index of the sentinel entry for pairs that cannot be merged."""
        return len(self.pairs) - 1

    def find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the table index of each pair, or ``no_merge`` if it is not in the table."""
        pair_keys = left << 32 | right
        entries = np.searchsorted(self.pairs, pair_keys)
        return np.where(self.pairs[entries] == pair_keys, entries, self.no_merge)


def _merge_in_rounds(
    symbols: np.ndarray, lengths: np.ndarray, table: MergeTable
) -> np.ndarray:
    """Return the merged symbols, each at the position of its first character, with ``_TOMBSTONE`` elsewhere.

    Each round selects every word's best pair with a segmented minimum over (rank, position), so ties go to the
    leftmost pair, and merges them all at once. Merged right symbols and finished words are then dropped.
    """
    merged = np.full(len(symbols), _TOMBSTONE)
    positions = np.arange(len(symbols))
    entries = table.find(symbols, np.roll(symbols, -1))
    while len(lengths):
        offsets = lengths_to_offsets(lengths)
        entries[offsets[1:] - 1] = table.no_merge
        best_pairs = np.minimum.reduceat(
            table.ranks[entries] << _PLACE_BITS | np.arange(len(symbols)), offsets[:-1]
        )
        has_merge = best_pairs >> _PLACE_BITS != _NO_RANK
        merge_indices = best_pairs[has_merge] & (2**_PLACE_BITS - 1)
        symbols[merge_indices] = table.results[entries[merge_indices]]

        is_active = np.repeat(has_merge, lengths)
        merged[positions[~is_active]] = symbols[~is_active]
        is_active[merge_indices + 1] = False
        symbols = symbols[is_active]
        entries = entries[is_active]
        positions = positions[is_active]
        lengths = lengths[has_merge] - 1

        merge_indices += lengths_to_offsets(lengths)[:-1] - offsets[:-1][has_merge]
        stale_indices = np.concatenate([merge_indices - 1, merge_indices])
        entries[stale_indices] = table.find(
            symbols[stale_indices], symbols.take(stale_indices + 1, mode="clip")
        )
    return merged


def _merge_long_word(word: np.ndarray, table: MergeTable) -> np.ndarray:
    """Merge a single word in O(n log n), with the same output as ``_merge_in_rounds``.

    Each pair is queued as a packed (rank, position) integer and skipped as stale if the rank at its position has since
    changed. The initial pairs are sorted once, so only pairs created by merges accumulate in the heap.
    """
    word, length = word.astype(np.int64), len(word)
    initial_entries = np.append(table.find(word[:-1], word[1:]), table.no_merge)
    sorted_pairs = np.sort(
        table.ranks[initial_entries] << _PLACE_BITS | np.arange(length)
    )
    symbols, entries, ranks, results = map(
        memoryview, (word, initial_entries, table.ranks, table.results)
    )
    prev_pos = memoryview(np.arange(-1, length))
    next_pos = memoryview(np.arange(1, length + 1))
    find_entry = lru_cache(_PAIR_CACHE_SIZE)(
        lambda left, right: int(table.find(left, right))
    )
    no_merge = table.no_merge
    heap: list[int] = []

    def enqueue_pair(pos: int) -> None:
        entries[pos] = (
            find_entry(symbols[pos], symbols[next_pos[pos]])
            if next_pos[pos] < length
            else no_merge
        )
        if entries[pos] != no_merge:
            heapq.heappush(heap, ranks[entries[pos]] << _PLACE_BITS | pos)

    for pair in memoryview(sorted_pairs):
        while heap and heap[0] < pair:
            rank, pos = divmod(heapq.heappop(heap), 1 << _PLACE_BITS)
            if ranks[entries[pos]] == rank:
                right = next_pos[pos]
                symbols[pos], symbols[right], entries[right] = (
                    results[entries[pos]],
                    _TOMBSTONE,
                    no_merge,
                )
                next_pos[pos], prev_pos[next_pos[right]] = next_pos[right], pos
                enqueue_pair(pos)
                if pos:
                    enqueue_pair(prev_pos[pos])
        if pair >> _PLACE_BITS == _NO_RANK:
            break
        heapq.heappush(heap, pair)
    return word


def merge_words(
    symbols: np.ndarray, lengths: np.ndarray, table: MergeTable
) -> tuple[np.ndarray, np.ndarray]:
    """Apply merges to concatenated non-empty words until none remain. Return the merged symbols and word offsets."""
    offsets = lengths_to_offsets(lengths)
    is_long = lengths > LONGEST_ROUND_WORD
    in_short_word = np.repeat(~is_long, lengths)
    merged = np.empty(len(symbols), np.int64)
    merged[in_short_word] = _merge_in_rounds(
        symbols[in_short_word].astype(np.int64), lengths[~is_long], table
    )
    for start, stop in zip(offsets[:-1][is_long], offsets[1:][is_long]):
        merged[start:stop] = _merge_long_word(symbols[start:stop], table)
    is_live = merged != _TOMBSTONE
    return merged[is_live], lengths_to_offsets(is_live)[offsets]

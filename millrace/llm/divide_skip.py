"""T-occurrence search: find the sets that appear in at least T of a query's posting lists.

Implements DivideSkip from Li, Lu and Lu, "Efficient Merging and Filtering Algorithms for Approximate String Searches",
ICDE 2008. Posting lists are split into long and short lists. The short lists are merged with a heap, and each
candidate that could still reach T is looked up in the long lists by binary search.
"""

import math
from bisect import bisect_left
from collections.abc import Sequence
from fractions import Fraction
from heapq import heapify, heappop, heappush

import numpy as np

from millrace.llm.batches import lengths_to_offsets

# Cost of a binary search relative to a merge step, from the paper. Determines how many lists are treated as long.
_PROBE_COST = 0.0085
# Posting lists of at least this length that contain more than half of the sets are stored as their complement.
DENSE_LIST = 32


def merge_skip(
    set_ids: Sequence[int], list_ranges: list[tuple[int, int]], min_count: int
) -> dict[int, int]:
    """Return occurrence counts for the sets that appear in at least ``min_count`` posting lists.

    Each list is a sorted, non-empty range of ``set_ids``. When the smallest id on the heap has too few occurrences,
    no id below the head of the ``min_count``-th list can qualify, so the preceding lists skip ahead to that id.
    """
    heap = [(set_ids[pos], pos, stop) for pos, stop in list_ranges]
    heapify(heap)
    counts = {}
    while len(heap) >= min_count:
        min_id, popped = heap[0][0], []
        while heap and heap[0][0] == min_id:
            popped.append(heappop(heap))
        if len(popped) >= min_count:
            counts[min_id], target = len(popped), min_id + 1
        else:
            popped += [heappop(heap) for _ in range(min_count - 1 - len(popped))]
            target = heap[0][0]
        for _, pos, stop in popped:
            if (pos := bisect_left(set_ids, target, pos, stop)) < stop:
                heappush(heap, (set_ids[pos], pos, stop))
    return counts


class InvertedIndex:
    """Maps each token to a sorted posting list of set ids. Token and set ids are zero-based."""

    def __init__(self, tokens: np.ndarray, set_ids: np.ndarray, n_sets: int):
        self._n_sets = n_sets
        self._postings = np.sort(tokens * n_sets + set_ids)
        self._members = memoryview(self._postings % n_sets)
        self._tokens = tokens[np.argsort(set_ids, kind="stable")]
        self.sizes = np.bincount(set_ids, minlength=n_sets)
        self._offsets = lengths_to_offsets(self.sizes)

    def search(
        self, query_id: int, min_overlap: int, candidate_mask: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and overlap counts of sets sharing at least ``min_overlap`` tokens with set ``query_id``.

        ``candidate_mask`` selects the eligible sets and is indexed by set id, starting at 0.
        """
        base_keys = (
            self._tokens[self._offsets[query_id] : self._offsets[query_id + 1]]
            * self._n_sets
        )
        starts, stops = np.searchsorted(
            self._postings, [base_keys, base_keys + len(candidate_mask)]
        )
        lengths = stops - starts
        longest_first = np.argsort(-lengths)[: np.count_nonzero(lengths)]
        if len(longest_first) < min_overlap:
            return np.empty(0, np.int64), np.empty(0, np.int64)

        n_long = min(
            min_overlap - 1,
            int(min_overlap / (_PROBE_COST * math.log2(lengths.max()) + 1)),
        )
        long = longest_first[:n_long]
        short = longest_first[n_long:]
        counts = merge_skip(
            self._members,
            list(zip(starts[short].tolist(), stops[short].tolist())),
            min_overlap - n_long,
        )
        set_ids = np.fromiter(counts, np.int64)
        overlaps = np.fromiter(counts.values(), np.int64)
        set_ids, overlaps = (
            set_ids[candidate_mask[set_ids]],
            overlaps[candidate_mask[set_ids]],
        )

        probes = base_keys[long, None] + set_ids
        overlaps += (
            self._postings.take(np.searchsorted(self._postings, probes), mode="clip")
            == probes
        ).sum(axis=0)
        return set_ids[overlaps >= min_overlap], overlaps[overlaps >= min_overlap]


class JaccardIndex:
    """Finds the sets whose Jaccard similarity to another indexed set meets a threshold.

    In a large cluster of near-duplicates, almost every posting list contains almost every set. These dense lists are
    stored as their complements, which shortens them while preserving the symmetric difference between any two sets.
    The required overlap is adjusted for each pair to account for the complemented lists.
    """

    def __init__(self, shingles: np.ndarray, sizes: np.ndarray, threshold: Fraction):
        n_sets = len(sizes)
        set_ids = np.repeat(np.arange(n_sets), sizes)
        _, tokens, lengths = np.unique(
            shingles, return_inverse=True, return_counts=True
        )
        is_dense = (lengths >= DENSE_LIST) & (2 * lengths > n_sets)
        dense_tokens = np.flatnonzero(is_dense)
        in_dense = is_dense[tokens]
        is_absent = np.ones((len(dense_tokens), n_sets), bool)
        is_absent[
            np.searchsorted(dense_tokens, tokens[in_dense]), set_ids[in_dense]
        ] = False
        dense_idx, absent_ids = np.nonzero(is_absent)
        self._lists = InvertedIndex(
            np.concatenate([tokens[~in_dense], dense_tokens[dense_idx]]),
            np.concatenate([set_ids[~in_dense], absent_ids]),
            n_sets,
        )
        self._sizes, self._threshold = sizes, threshold
        self._hidden = sizes - self._lists.sizes

    def similar(self, query_id: int, candidate_mask: np.ndarray) -> np.ndarray:
        """Return the ids of sets similar to set ``query_id``, filtered by ``candidate_mask`` (indexed by set id)."""
        numerator, denominator = self._threshold.as_integer_ratio()
        query_size = self._sizes[query_id]
        sizes = self._sizes[: len(candidate_mask)]
        min_overlap = -(-numerator * (query_size + sizes) // (numerator + denominator))
        adjusted_min_overlap = (
            min_overlap
            - (self._hidden[query_id] + self._hidden[: len(candidate_mask)]) // 2
        )
        is_feasible = candidate_mask & (min_overlap <= np.minimum(query_size, sizes))
        is_similar = is_feasible & (adjusted_min_overlap <= 0)
        if (needs_search := is_feasible & ~is_similar).any():
            set_ids, overlaps = self._lists.search(
                query_id, int(adjusted_min_overlap[needs_search].min()), needs_search
            )
            is_similar[set_ids[overlaps >= adjusted_min_overlap[set_ids]]] = True
        return np.flatnonzero(is_similar)

"""Candidate blocking for the Jaccard join, with no false negatives.

Two exact filters run in sequence. The first prunes texts with too many unshared shingles to be similar to any other
text, which eliminates most of the input. The second is a prefix filter: it assigns the remaining texts to blocks by
their shortest posting lists, at least one of which any two similar texts must share (Chaudhuri, Ganti and Kaushik,
ICDE 2006). A passage common to many texts has long posting lists, so it only groups texts that contain little else.
"""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from millrace.llm.batches import iter_bounded_slices
from millrace.llm.shingles import build_shingle_sets
from millrace.plans.joins import with_group_aggregates
from millrace.session import get_shuffle_partitions

# Bit width of text IDs. It leaves one value free as a sentinel for keys owned by multiple texts.
ID_BITS = 63
_MULTIPLE_OWNERS = np.iinfo(np.int64).max
# Number of postings a task sorts at a time, at 12 bytes each.
_POSTINGS_PER_BUCKET = 1_000_000
# Only part of the hash range is searched for unshared shingles: this multiple of the fraction needed to prune a text.
_SEARCH_MARGIN = 1.7
_PACKED_BUCKET_SCHEMA = "bucket bigint, owners array<bigint>, values array<int>"


def _find_unique_owners(
    keys: np.ndarray, owners: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct keys and the ID of the text that owns each, or ``_MULTIPLE_OWNERS`` for shared keys."""
    order = np.argsort(keys)
    keys, owners = keys[order], owners[order]
    starts = np.flatnonzero(np.diff(keys, prepend=~keys[:1]))
    min_owners = np.minimum.reduceat(owners, starts)
    max_owners = np.maximum.reduceat(owners, starts)
    return keys[starts], np.where(
        min_owners == max_owners, min_owners, _MULTIPLE_OWNERS
    )


def _pack_buckets(
    buckets: np.ndarray, owners: np.ndarray, values: np.ndarray
) -> pa.RecordBatch:
    """Pack owners and values into list columns, one row per bucket. Sorting by owner improves compression."""
    order = np.lexsort((owners, buckets))
    bucket_ids, starts = np.unique(buckets[order], return_index=True)
    offsets = np.append(starts, len(order))
    list_arrays = [
        pa.ListArray.from_arrays(offsets, column[order])
        for column in (owners, values.astype(np.int32))
    ]
    return pa.record_batch([bucket_ids, *list_arrays], ["bucket", "owners", "values"])


def _unpack_buckets(packed: pa.Table) -> list[np.ndarray]:
    return [
        packed[name].combine_chunks().flatten().to_numpy()
        for name in ("owners", "values")
    ]


def count_unshared_shingles(
    texts: DataFrame, width: int, threshold: Fraction, n_shingles: int
) -> DataFrame:
    """Return ``n_private``, a lower bound on the number of shingles unique to each ``text_id``, omitting zero counts.

    ``texts`` has ``text_id`` and ``text`` and may contain duplicates; ``n_shingles`` is the total over distinct texts.
    Postings are pre-aggregated within each slice of texts and shuffled as one packed row per bucket, using 32-bit
    fingerprints; the counts are shuffled back to their texts the same way. A skipped shingle or a fingerprint collision
    lowers the bound, which at worst keeps a text as a candidate.
    """
    sample_fraction = min(1.0, max(0.05, _SEARCH_MARGIN * float(1 - threshold)))
    max_hash = np.uint64(min(int(sample_fraction * 2**64), 2**64 - 1))
    n_partitions = get_shuffle_partitions(texts.sparkSession)
    n_buckets = max(
        n_partitions, int(n_shingles * sample_fraction) // _POSTINGS_PER_BUCKET
    )

    def emit_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in iter_bounded_slices(batch["text"]):
                shingles, offsets = build_shingle_sets(batch["text"][rows], width)
                owners = np.repeat(batch["text_id"][rows].to_numpy(), np.diff(offsets))
                shingles, owners = _find_unique_owners(
                    shingles[is_sampled := shingles <= max_hash], owners[is_sampled]
                )
                yield _pack_buckets(
                    (shingles >> np.uint64(32)).astype(np.int64) % n_buckets,
                    owners,
                    shingles,
                )

    def count_unshared(postings: pa.Table) -> pa.Table:
        owners, fingerprints = _unpack_buckets(postings)
        _, owners = _find_unique_owners(fingerprints, owners)
        owners, counts = np.unique(
            owners[owners != _MULTIPLE_OWNERS], return_counts=True
        )
        return pa.table(_pack_buckets(owners % n_buckets, owners, counts))

    def sum_counts(partial_counts: pa.Table) -> pa.Table:
        owners, counts = _unpack_buckets(partial_counts)
        owners, owner_indices = np.unique(owners, return_inverse=True)
        return pa.table(
            {
                "text_id": owners,
                "n_private": np.bincount(owner_indices, counts).astype(np.int64),
            }
        )

    partial_counts = (
        texts.mapInArrow(emit_postings, _PACKED_BUCKET_SCHEMA)
        .groupBy("bucket")
        .applyInArrow(count_unshared, _PACKED_BUCKET_SCHEMA)
    )
    return partial_counts.groupBy("bucket").applyInArrow(
        sum_counts, "text_id bigint, n_private bigint"
    )


def assign_blocks(shingle_sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return ``block``, ``text_id`` and ``n_shingles`` rows such that any two similar sets share a block.

    ``shingle_sets`` is a checkpointed table of ``text_id``, ``n_shingles`` and ``shingles``. Each set's posting lists
    are ordered by length, and its prefix is the shortest one that leaves less than the required overlap after it.
    The set is assigned to the blocks of the lists in that prefix. Lists with the same minimum ``text_id`` form one
    block, so near duplicates that share hundreds of lists still share only one or two blocks.
    """
    postings = shingle_sets.select("text_id", F.explode("shingles").alias("shingle"))
    list_counts = (
        with_group_aggregates(
            postings, ["shingle"], "length", min_size=2, block=F.min("text_id")
        )
        .groupBy("text_id", "length", "block")
        .count()
        .join(shingle_sets.select("text_id", "n_shingles").hint("merge"), "text_id")
    )
    suffix_size = F.sum("count").over(
        Window.partitionBy("text_id").orderBy(F.desc("length"), F.desc("block"))
    )
    in_prefix = (
        suffix_size * threshold.denominator >= F.col("n_shingles") * threshold.numerator
    )
    return (
        list_counts.withColumn("is_short", in_prefix)
        .filter("is_short")
        .select("block", "text_id", "n_shingles")
        .distinct()
    )

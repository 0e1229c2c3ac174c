"""Extract and count word n-grams, either within each text or across the concatenated texts.

Functions that work across texts take an ``order``: sort columns that together uniquely identify a row.
"""

import math
from collections.abc import Iterator, Sequence
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from millrace.functions.arrays import first_items, last_items
from millrace.functions.labels import sortable_count
from millrace.functions.text import (
    WORD_PATTERN,
    validate_ngram_size,
    first_words,
    has_word,
    last_words,
    ngrams,
    token_windows,
    window_ngram,
    words,
)
from millrace.plans.checkpoints import checkpoint_with_metrics, attach_observation
from millrace.plans.joins import Lookup
from millrace.plans.ranking import Order, number_rows
from millrace.plans.scans import (
    checkpoint_with_span,
    items_after,
    position_span,
    scan,
    sum_before,
)
from millrace.session import get_input_bytes, get_shuffle_partitions

# Arrow batches a task aggregates at once: a million n-grams at Spark's default batch size.
_BATCHES_AT_ONCE = 100
# Each bucket is aggregated in memory. This much input yields about a million distinct n-grams.
_INPUT_BYTES_PER_BUCKET = 2 << 20
# Buckets are hash-partitioned, so each task needs several to balance the load.
_MIN_BUCKETS_PER_TASK = 4
_MAX_BUCKETS_PER_TASK = 16
# A bigram is a hot key if the n-grams that start with it could fill 5% of a bucket.
_COMMON_PAIR_COUNT = 50_000
# Sample fraction for detecting hot bigrams. Sampling passages weights each text by its length.
_PROBED_SHARE = 0.01
_PASSAGE_CHARACTERS = 1_000


def word_windows(texts: DataFrame, column: str, n: int) -> DataFrame:
    """Return one row per word, with the sliding window that starts at it as ``token1`` to ``token<n>``."""
    return texts.select(words(column).alias("words")).select(
        F.inline(token_windows(F.col("words"), n))
    )


def _explode_by_size(df: DataFrame, values_by_size: dict[int, Column]) -> DataFrame:
    """Explode into one (``n``, ``ngram``) row per size, dropping null values."""
    structs = [
        F.struct(F.lit(n).alias("n"), value.alias("ngram"))
        for n, value in values_by_size.items()
    ]
    return df.select(F.inline(F.array(*structs))).filter(F.col("ngram").isNotNull())


def ngrams_within_texts(
    texts: DataFrame, column: str, sizes: Sequence[int]
) -> DataFrame:
    """Return ``n`` and ``ngram`` for every n-gram of the given sizes within a text, tokenizing it only once."""
    validate_ngram_size(min(sizes))
    return _explode_by_size(
        word_windows(texts, column, max(sizes)), {n: window_ngram(n) for n in sizes}
    )


def _with_position(
    texts: DataFrame, order: Sequence[str], *columns: Column
) -> DataFrame:
    """Select ``columns`` and an integer ``_position`` that follows ``order``."""
    if len(order) == 1 and isinstance(texts.schema[order[0]].dataType, IntegralType):
        return texts.select(F.col(order[0]).alias("_position"), *columns)
    return number_rows(texts.select(*order, *columns), order, name="_position").drop(
        *order
    )


def ngrams_across_texts(
    texts: DataFrame, column: str, order: Sequence[str], sizes: Sequence[int]
) -> DataFrame:
    """Return ``n`` and ``ngram`` for every n-gram of the given sizes in the concatenated texts.

    Full texts are not shuffled. Only the first and last few words of each are sorted,
    to produce the n-grams that cross text boundaries.
    """
    inner_ngrams = ngrams_within_texts(texts, column, sizes)
    overlap = max(sizes) - 1
    if overlap == 0:
        return inner_ngrams
    head = first_words(column, overlap).alias("head")
    tail = last_words(column, overlap).alias("tail")
    text_ends, observation = attach_observation(
        _with_position(texts.filter(has_word(column)), order, head, tail),
        texts=F.count("*"),
    )
    text_ends, span = checkpoint_with_span(text_ends, "_position")
    folds = {"following": items_after(F.col("head"), overlap)}
    boundaries = scan(
        text_ends, "_position", [], folds, span=span, row_count=observation.get["texts"]
    )

    def build_ngrams(n: int) -> Column:
        return ngrams(
            F.concat(
                last_items(F.col("tail"), n - 1), first_items(F.col("following"), n - 1)
            ),
            n,
        )

    boundary_ngrams = _explode_by_size(
        boundaries, {n: build_ngrams(n) for n in sizes if n > 1}
    ).withColumn("ngram", F.explode("ngram"))
    return inner_ngrams.unionByName(boundary_ngrams)


def ngram_sequence(
    texts: DataFrame, column: str, order: Sequence[str], n: int = 2
) -> DataFrame:
    """Return every ``ngram`` in the concatenated texts with ``pos``, the one-based position of its first word."""
    validate_ngram_size(n)
    length = F.regexp_count(column, F.lit(WORD_PATTERN)).alias("length")
    head = first_words(column, n - 1).alias("head")
    indexed = _with_position(texts, order, F.col(column), length, head)
    folds = {
        "words_before": sum_before(F.col("length")),
        "following": items_after(F.col("head"), n - 1),
    }
    return (
        scan(
            indexed.filter(has_word(column)),
            "_position",
            [],
            folds,
            span=position_span(indexed, "_position"),
        )
        .select("words_before", F.concat(words(column), "following").alias("words"))
        .select(
            "words_before",
            F.posexplode(token_windows(F.col("words"), n)).alias("index", "window"),
        )
        .select((F.col("words_before") + F.col("index") + 1).alias("pos"), "window.*")
        .filter(F.col(f"token{n}").isNotNull())
        .select("pos", window_ngram(n).alias("ngram"))
    )


def _leading_bigram_hash() -> Column:
    return F.xxhash64(F.substring_index("ngram", " ", 2)).alias("pair")


def find_hot_bigrams(texts: DataFrame, column: str) -> Lookup:
    """Sample the texts and return the hash (``pair``) of each bigram likely to skew a ``count_ngrams`` bucket."""
    starts = F.sequence(F.lit(1), F.length(column) + 1, F.lit(_PASSAGE_CHARACTERS))
    sampled_passages = (
        texts.select(column, F.explode(starts).alias("_start"))
        .sample(_PROBED_SHARE, seed=0)
        .select(F.substring(column, F.col("_start"), _PASSAGE_CHARACTERS).alias(column))
    )
    counts = (
        ngrams_within_texts(sampled_passages, column, [2])
        .groupBy(_leading_bigram_hash())
        .count()
    )
    return Lookup.of(
        counts.filter(F.col("count") > _COMMON_PAIR_COUNT * _PROBED_SHARE).select(
            "pair"
        )
    )


def _with_bucket(
    occurrences: DataFrame, num_buckets: int, hot_bigrams: Lookup | None
) -> DataFrame:
    """Add a ``bucket`` by hashing the leading bigram if it is known not to be hot, or else the full n-gram.

    Hashing only the leading bigram would let a hot key like "of the" grow its bucket without bound.
    """
    bucket_key = F.xxhash64("ngram")
    if hot_bigrams is not None and hot_bigrams.is_small:
        hot_keys = F.broadcast(hot_bigrams.rows.withColumn("is_common", F.lit(True)))
        occurrences = occurrences.select("n", "ngram", _leading_bigram_hash()).join(
            hot_keys, "pair", "left"
        )
        bucket_key = F.when(F.col("is_common"), bucket_key).otherwise(F.col("pair"))
    return occurrences.select(
        F.pmod(bucket_key, num_buckets).alias("bucket"), F.col("n").cast("int"), "ngram"
    )


def _pack_partial_counts(occurrences: DataFrame) -> DataFrame:
    """Pre-aggregate each chunk of occurrences and pack its partial counts into a row per ``bucket``.

    N-grams are stored as newline-delimited, compressed ``text`` of ``size`` uncompressed bytes. ``n`` and ``cnt`` are
    run-length encoded, with the run lengths in ``lines``. The stored ``n`` has the n-gram's space count subtracted,
    so an n-gram sorts next to the longer ones it is a prefix of, which improves compression.
    """
    batches_per_chunk = _BATCHES_AT_ONCE

    # Nested functions are pickled by value, so executors do not need this package installed.
    def mark_boundaries(values: pa.Array) -> np.ndarray:
        return np.r_[True, np.diff(values.to_numpy(zero_copy_only=False)) != 0, True]

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        while chunk := list(islice(batches, batches_per_chunk)):
            groups = pa.Table.from_batches(chunk).group_by(
                ["bucket", "n", "ngram"], use_threads=False
            )
            counts = groups.aggregate([([], "count_all")])
            encoded_n = pc.subtract(
                counts["n"], pc.count_substring(counts["ngram"], " ").fill_null(0)
            )
            # Sort by bucket first: string comparisons are much faster when a bucket's strings are contiguous.
            counts = (
                counts.drop_columns("n").append_column("n", encoded_n).sort_by("bucket")
            )
            counts = counts.sort_by(
                [(name, "ascending") for name in ("bucket", "n", "count_all", "ngram")]
            )
            bucket, n, ngram, cnt = (
                counts[name].combine_chunks()
                for name in ("bucket", "n", "ngram", "count_all")
            )
            # A value that is null or contains a newline is packed in its own row.
            needs_own_row = (
                pc.match_substring(ngram, "\n")
                .fill_null(True)
                .to_numpy(zero_copy_only=False)
            )
            is_boundary = (
                mark_boundaries(bucket)
                | np.r_[needs_own_row, True]
                | np.r_[True, needs_own_row]
            )
            row_bounds = np.flatnonzero(is_boundary)
            run_bounds = np.flatnonzero(
                is_boundary | mark_boundaries(n) | mark_boundaries(cnt)
            )
            runs = {
                "n": n.take(run_bounds[:-1]),
                "cnt": cnt.take(run_bounds[:-1]),
                "lines": pa.array(np.diff(run_bounds)),
            }
            offsets = np.searchsorted(run_bounds, row_bounds)
            lists = {
                name: pa.ListArray.from_arrays(offsets, items.cast(pa.int32()))
                for name, items in runs.items()
            }
            texts = pc.binary_join(
                pa.ListArray.from_arrays(row_bounds, ngram), pa.scalar("\n", ngram.type)
            )
            packed = [
                (
                    pa.compress(text.as_buffer(), "zstd", asbytes=True)
                    if text.is_valid
                    else None
                )
                for text in texts
            ]
            payload = {
                "text": pa.array(packed, pa.binary()),
                "size": pc.binary_length(texts).cast(pa.int64()),
            }
            yield pa.record_batch(
                {"bucket": bucket.take(row_bounds[:-1]), **lists, **payload}
            )

    schema = "bucket bigint, n array<int>, cnt array<int>, lines array<int>, text binary, size bigint"
    return occurrences.mapInArrow(pack, schema)


def _merge_packed_counts(packed_counts: DataFrame) -> DataFrame:
    """Unpack and sum each bucket's partial counts, returning ``n``, ``ngram`` and ``cnt``."""

    def unpack(
        payload: bytes | None, size: int | None, run_lengths: list[int]
    ) -> pa.Array:
        max_splits = sum(run_lengths) - 1
        values = (
            [None]
            if payload is None
            else pa.decompress(payload, size, "zstd", asbytes=True).split(
                b"\n", max_splits
            )
        )
        return pa.array(values, pa.binary()).view(pa.string())

    def aggregate_bucket(bucket: pa.Table) -> pa.Table:
        packed_columns = (
            bucket[name].to_pylist() for name in ("text", "size", "lines")
        )
        n, cnt, run_lengths = (
            pc.list_flatten(bucket[name]) for name in ("n", "cnt", "lines")
        )
        run_indices = np.repeat(np.arange(len(run_lengths)), run_lengths.to_numpy())
        ngram = pa.concat_arrays(map(unpack, *packed_columns))
        decoded_n = pc.add(
            n.take(run_indices), pc.count_substring(ngram, " ").fill_null(0)
        )
        counts = pa.table(
            {"n": decoded_n, "ngram": ngram, "cnt": cnt.take(run_indices)}
        )
        totals = counts.group_by(["n", "ngram"], use_threads=False).aggregate(
            [("cnt", "sum")]
        )
        # Output sorted by n-gram compresses better when written.
        return totals.sort_by("ngram").rename_columns({"cnt_sum": "cnt"})

    return packed_counts.groupBy("bucket").applyInArrow(
        aggregate_bucket, "n int, ngram string, cnt bigint"
    )


def count_ngrams(
    occurrences: DataFrame, hot_bigrams: Lookup | None = None
) -> DataFrame:
    """Count n-gram occurrences, returning ``n``, ``ngram`` and ``cnt``.

    Most n-grams are rare, so a plain ``groupBy`` would buffer nearly all of a task's input and shuffle a row for each.
    Instead, they are pre-aggregated in bounded chunks and shuffled as packed rows. Bucket count scales with input size.

    Given ``hot_bigrams`` from ``find_hot_bigrams``, n-grams that start with any other bigram are packed together, so
    their shared prefix is stored only once. This helps when counting several sizes and does not affect the counts.
    """
    min_buckets = math.ceil(get_input_bytes(occurrences) / _INPUT_BYTES_PER_BUCKET)
    num_tasks = max(
        get_shuffle_partitions(occurrences.sparkSession),
        math.ceil(min_buckets / _MAX_BUCKETS_PER_TASK),
    )
    packed_counts = _pack_partial_counts(
        _with_bucket(
            occurrences,
            max(min_buckets, num_tasks * _MIN_BUCKETS_PER_TASK),
            hot_bigrams,
        )
    )
    return _merge_packed_counts(packed_counts.repartition(num_tasks, "bucket"))


def ngram_counts(
    texts: DataFrame, column: str, order: Sequence[str], n: int = 2
) -> DataFrame:
    """Count the n-grams in the concatenated texts, returning ``ngram`` and ``cnt``."""
    return count_ngrams(ngrams_across_texts(texts, column, order, [n])).drop("n")


def fill_missing_sizes(stats: DataFrame, sizes: Sequence[int]) -> DataFrame:
    """Add a row of zeros for each size missing from a table of statistics per ``n``."""
    stat_columns = stats.drop("n").columns
    zeros = stats.sparkSession.range(0, 1, 1, 1).select(
        F.explode(F.lit(list(sizes))).alias("n"),
        *[F.lit(0).alias(name) for name in stat_columns],
    )
    return (
        stats.unionByName(zeros)
        .groupBy("n")
        .agg(*[F.sum(name).alias(name) for name in stat_columns])
    )


def corpus_stats(
    texts: DataFrame, column: str, order: Sequence[str], sizes: Sequence[int]
) -> DataFrame:
    """Compute exact ``total`` and ``n_distinct`` n-gram counts per size ``n`` for the concatenated texts."""
    counts = count_ngrams(ngrams_across_texts(texts, column, order, sizes))
    stats = counts.groupBy("n").agg(
        F.sum("cnt").alias("total"), F.count("*").alias("n_distinct")
    )
    return fill_missing_sizes(stats, sizes)


def report_order() -> Order:
    """Return sort keys matching reverse-sorted report lines: count, then n-gram, both descending."""
    return [F.desc("cnt"), F.desc("ngram")]


def report_line() -> Column:
    """Format the zero-padded count and the n-gram as a tab-separated line."""
    return F.concat_ws("\t", sortable_count(F.col("cnt")), "ngram").alias("report_line")


def ngram_report(counts: DataFrame) -> DataFrame:
    """Add ``pos`` and ``report_line`` to n-gram counts."""
    return number_rows(counts, report_order()).select("*", report_line())


def next_word_counts(texts: DataFrame, column: str) -> DataFrame:
    """Count (``word``, ``next_word``) transitions within texts. ``next_word`` is null for a text's last word."""
    transitions = word_windows(texts, column, 2).toDF("word", "next_word")
    return transitions.groupBy("word", "next_word").agg(F.count("*").alias("cnt"))


def collocations(texts: DataFrame, column: str, min_count: int = 5) -> DataFrame:
    """Return bigrams that occur at least ``min_count`` times, with their pointwise mutual information (``pmi``)."""
    is_bigram = F.col("next_word").isNotNull()
    transition_counts, totals = checkpoint_with_metrics(
        next_word_counts(texts, column),
        words=F.sum("cnt"),
        bigrams=F.sum(F.when(is_bigram, F.col("cnt"))),
    )
    # A word is at least as frequent as any bigram containing it, so words below min_count are never looked up.
    unigram_probs = Lookup.of(
        transition_counts.groupBy("word")
        .agg(F.sum("cnt").alias("cnt"))
        .filter(F.col("cnt") >= min_count)
        .select("word", (F.col("cnt") / totals["words"]).alias("share"))
    )
    bigrams = transition_counts.filter(is_bigram & (F.col("cnt") >= min_count)).toDF(
        "word1", "word2", "cnt"
    )
    for suffix in "12":
        bigrams = unigram_probs.renamed(f"word{suffix}", f"share{suffix}").join_to(
            bigrams, [f"word{suffix}"]
        )
    pmi = F.ln(F.col("cnt") / totals["bigrams"] / (F.col("share1") * F.col("share2")))
    return bigrams.select("word1", "word2", "cnt", pmi.alias("pmi"))

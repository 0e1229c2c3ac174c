"""Approximate aggregations using fixed-size sketches, where exact results would need a large shuffle."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.operators.costars import count_cast_credits
from millrace.operators.ngrams import ngrams_within_texts, word_windows
from millrace.plans.checkpoints import checkpoint
from millrace.plans.joins import lookup_join

# 2**14 registers give a distinct count with a standard error of 0.8%.
HLL_BITS = 14
# Each movie's cast needs its own sketch, so use only 2**12 registers, for a standard error of 1.6%.
_CAST_HLL_BITS = 12
# Per-task sketches are first merged in this many groups, so no single task has to merge them all.
_MERGE_GROUPS = 256


def _merge_group() -> Column:
    return (F.spark_partition_id() % _MERGE_GROUPS).alias("merge_group")


def distinct_ngrams(texts: DataFrame, column: str, sizes: Sequence[int]) -> DataFrame:
    """Return the exact ``total`` and the ``approx_distinct`` count of n-grams within texts for each size ``n``.

    A single pass over the words adds hashes to one sketch per size, without building n-gram strings.
    """

    def build_sketch(n: int) -> Column:
        tokens = [F.col(f"token{position}") for position in range(1, n + 1)]
        sketch = F.hll_sketch_agg(
            F.when(tokens[-1].isNotNull(), F.xxhash64(*tokens)), HLL_BITS
        )
        return F.struct(
            F.count(tokens[-1]).alias("total"), sketch.alias("sketch")
        ).alias(f"size{n}")

    def merge_sketches(n: int) -> Column:
        total = F.coalesce(F.sum(f"size{n}.total"), F.lit(0))
        estimate = F.hll_sketch_estimate(F.hll_union_agg(f"size{n}.sketch"))
        return F.struct(
            F.lit(n).alias("n"), total.alias("total"), estimate.alias("approx_distinct")
        )

    sketches = (
        word_windows(texts, column, max(sizes))
        .groupBy(_merge_group())
        .agg(*map(build_sketch, sizes))
    )
    return sketches.agg(F.array(*map(merge_sketches, sizes)).alias("figures")).select(
        F.inline("figures")
    )


def frequent_ngrams(
    texts: DataFrame, column: str, n: int = 3, support: float = 0.001
) -> DataFrame:
    """Return the n-grams that make up at least ``support`` of the ``total``, with their ``approx_cnt``.

    N-grams below half the support are never returned. A frequent-items sketch with m counters has an error
    of at most 3.5 / m of the total, so m is chosen to keep the error under a quarter of the support, and
    the threshold is set midway between ``support / 2`` and ``support``.
    """
    num_counters = math.ceil(16 / support)
    max_candidates = math.ceil(2 / support)
    sketches = (
        ngrams_within_texts(texts, column, [n])
        .select("ngram", _merge_group())
        .groupBy("merge_group")
        .agg(
            F.count("*").alias("total"),
            F.expr(f"approx_top_k_accumulate(ngram, {num_counters})").alias("sketch"),
        )
    )
    heavy_hitters = F.expr(
        f"approx_top_k_estimate(approx_top_k_combine(sketch, {num_counters}), {max_candidates})"
    )
    return (
        sketches.groupBy(F.lit(n).alias("n"))
        .agg(F.sum("total").alias("total"), heavy_hitters.alias("leaders"))
        .select(F.inline("leaders").alias("ngram", "approx_cnt"), "total")
        .filter(F.col("approx_cnt") >= 0.75 * support * F.col("total"))
    )


def distinct_costars(credits: DataFrame) -> DataFrame:
    """Return each star's exact number of ``movies`` and estimated distinct co-stars (``approx_costars``).

    Builds one sketch per movie cast and merges the sketches per star, without generating co-star pairs.
    """
    cast = checkpoint(count_cast_credits(credits).drop("credits"))
    sketches = cast.groupBy("movie").agg(
        F.hll_sketch_agg(F.xxhash64("star"), _CAST_HLL_BITS).alias("sketch")
    )
    costar_count = F.hll_sketch_estimate(F.hll_union_agg("sketch")) - 1
    return (
        lookup_join(cast, sketches, ["movie"])
        .groupBy("star")
        .agg(
            F.count("*").alias("movies"),
            F.greatest(costar_count, F.lit(0)).alias("approx_costars"),
        )
    )


def rating_quantiles(
    ratings: DataFrame,
    percentiles: Sequence[int] = (25, 50, 75, 90, 99),
    accuracy: int = 1000,
) -> DataFrame:
    """Estimate vote and score quantiles per title type, with a relative rank error of at most ``1 / accuracy``."""
    values = ratings.select(
        "title_type", F.col("votes").cast("double"), "score"
    ).unpivot("title_type", ["votes", "score"], "metric", "value")
    quantiles = F.percentile_approx(
        "value", [percentile / 100 for percentile in percentiles], accuracy
    )
    return (
        values.filter(F.col("value").isNotNull())
        .groupBy("title_type", "metric")
        .agg(F.count("*").alias("n"), quantiles.alias("quantiles"))
        .select(
            "*",
            F.inline(F.arrays_zip(F.lit(list(percentiles)), "quantiles")).alias(
                "pct", "approx_value"
            ),
        )
        .select("title_type", "metric", "pct", "n", "approx_value")
    )

"""Boilerplate removal: drop lines that appear on many distinct sites.

Distinct sites per line hash are estimated with a HyperLogLog sketch. Sketches merge during partial aggregation, so even
a line on a third of all pages shuffles only one small sketch per task. Only lines whose estimate is near the threshold
are counted exactly.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions.arrays import let
from millrace.llm.corpus import (
    WHITESPACE_CHARS,
    pack_rows_with_key,
    row_key,
    text_or_empty,
)
from millrace.plans.checkpoints import checkpoint_as_table
from millrace.plans.joins import Lookup
from millrace.plans.skew import FAIR_SLICE, HotKeys

MIN_SITES = 10
# A sketch has up to 2**SKETCH_BITS registers and a relative standard error of 1.04 / sqrt(2**SKETCH_BITS).
SKETCH_BITS = 12
# Estimates more than this many standard errors from the threshold are accepted without an exact count.
_SKETCH_ERROR_MARGIN = 6


def _build_line_occurrences(docs: DataFrame, site_col: str) -> DataFrame:
    """Return a checkpointed table of ``row_key``, ``site``, ``place`` and ``line_hash`` for every non-blank line."""
    keyed_docs = docs.select(
        row_key(), F.col(site_col).cast("string"), text_or_empty()
    ).toDF("row_key", "site", "text")
    lines = keyed_docs.select(
        "row_key", "site", F.posexplode(F.split("text", "\n")).alias("place", "line")
    )
    trimmed = F.btrim("line", F.lit(WHITESPACE_CHARS))
    hashed = lines.filter(trimmed != "").withColumn(
        "line_hash", F.unhex(F.md5(trimmed))
    )
    return checkpoint_as_table(hashed.drop("line"), "lines")


def _filter_occurrences(occurrences: DataFrame, lines: DataFrame) -> DataFrame:
    """Semi-join ``occurrences`` with ``lines`` on ``line_hash``, using the ``n_lines`` counts to detect hot keys."""
    line_lookup = Lookup.of(lines.select("line_hash", "n_lines"))
    if line_lookup.is_small:
        return line_lookup.join_to(occurrences, ["line_hash"], "left_semi")
    hot_keys = HotKeys.among(line_lookup.rows, ["line_hash"], "n_lines", FAIR_SLICE)
    return hot_keys.join(occurrences, line_lookup.rows, "left_semi")


def _find_boilerplate_lines(
    occurrences: DataFrame, min_sites: int, sketch_bits: int
) -> DataFrame:
    """Return ``line_hash`` and ``n_lines`` for the lines that appear on at least ``min_sites`` sites."""
    margin = math.ceil(
        min_sites * _SKETCH_ERROR_MARGIN * 1.04 / math.sqrt(2**sketch_bits)
    )
    n_sites = F.hll_sketch_estimate(F.hll_sketch_agg("site", sketch_bits))
    line_stats = occurrences.groupBy("line_hash").agg(
        n_sites.alias("n_sites"), F.count("*").alias("n_lines")
    )
    line_stats = checkpoint_as_table(
        line_stats.filter(F.col("n_sites") >= min_sites - margin), "spread"
    )
    is_above_margin = F.col("n_sites") > min_sites + margin
    exact_counts = (
        _filter_occurrences(occurrences, line_stats.filter(~is_above_margin))
        .groupBy("line_hash")
        .agg(F.count_distinct("site").alias("n_sites"), F.count("*").alias("n_lines"))
    )
    return line_stats.filter(is_above_margin).unionByName(
        exact_counts.filter(F.col("n_sites") >= min_sites)
    )


def remove_boilerplate(
    docs: DataFrame,
    site_col: str = "source",
    min_sites: int = MIN_SITES,
    sketch_bits: int = SKETCH_BITS,
) -> DataFrame:
    """Remove lines found on at least ``min_sites`` sites from every ``text``, and add ``n_removed_lines``.

    Lines are split on line feeds and compared after trimming whitespace. Blank lines are always kept. Each site counts
    once per line; null sites are not counted, but their rows are still cleaned. A text duplicated across ``min_sites``
    or more sites becomes empty, so deduplicate documents first to keep one copy.

    All rows are returned, including duplicates and rows with a null ID. Other columns pass through, except that an
    existing ``n_removed_lines`` is overwritten. Lines and texts are never truncated. Null and empty texts are
    unchanged, and empty input returns no rows.
    """
    if min_sites < 1:
        raise ValueError("min_sites must be at least 1")
    occurrences = _build_line_occurrences(docs, site_col)
    boilerplate = _filter_occurrences(
        occurrences, _find_boilerplate_lines(occurrences, min_sites, sketch_bits)
    )
    positions_to_remove = Lookup.of(
        boilerplate.groupBy("row_key").agg(F.collect_set("place").alias("places"))
    )
    joined = positions_to_remove.join_to_even(
        pack_rows_with_key(docs), ["row_key"], "left"
    )

    def concat_remaining_lines(lines: Column) -> Column:
        positions_to_keep = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), "places"
        )
        return F.concat_ws("\n", F.transform(positions_to_keep, lambda i: lines[i]))

    text = F.col("row.text").cast("string")
    cleaned = F.when(F.col("places").isNull(), text).otherwise(
        let(F.split(text, "\n"), concat_remaining_lines)
    )
    n_removed = F.coalesce(F.array_size("places"), F.lit(0)).cast("long")
    row = (
        F.col("row").withField("text", cleaned).withField("n_removed_lines", n_removed)
    )
    return joined.select(row.alias("row")).select("row.*")

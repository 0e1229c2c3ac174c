"""Detect bursts: periods in which many of a topic's records contain a keyword."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.functions.text import contains_any_keyword
from millrace.operators.tweets import QUAKE_KEYWORDS
from millrace.plans.scans import checkpoint_with_span, last_before, scan

# Ten-minute windows that slide every five minutes.
WINDOW_SECONDS = 600
SLIDE_SECONDS = 300
# Minimum match count and match rate for a window to be flagged as a burst.
BURST_MIN_MATCHES = 3
BURST_MIN_SHARE = 0.25


def compute_window_match_rates(
    records: DataFrame,
    keywords: Sequence[str] = QUAKE_KEYWORDS,
    min_matches: int = BURST_MIN_MATCHES,
    min_match_rate: float = BURST_MIN_SHARE,
) -> DataFrame:
    """Compute the record count, match count and match rate per event-time window, marking bursts as ``flagged``.

    Supports both batch and streaming DataFrames.
    """
    match_rate = F.col("n_matches") / F.col("n_records")
    return (
        records.withColumn("matches", contains_any_keyword("msg_value", keywords))
        .groupBy(
            F.window(
                "event_ts", f"{WINDOW_SECONDS} seconds", f"{SLIDE_SECONDS} seconds"
            )
        )
        .agg(F.count("*").alias("n_records"), F.count_if("matches").alias("n_matches"))
        .select(
            F.col("window.start").alias("window_start"),
            "n_records",
            "n_matches",
            match_rate.alias("match_share"),
        )
        .withColumn(
            "flagged",
            (F.col("n_matches") >= min_matches) & (match_rate >= min_match_rate),
        )
    )


def merge_burst_windows(match_rates: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent flagged windows into one row per burst."""
    start = F.col("start_second")
    is_new_period = F.coalesce(
        start - F.col("previous_start") > WINDOW_SECONDS, F.lit(True)
    )
    flagged = match_rates.filter("flagged").withColumn(
        "start_second", F.unix_seconds("window_start")
    )
    flagged, span = checkpoint_with_span(
        flagged.withColumn("slide", F.floor(start / SLIDE_SECONDS)), "slide"
    )
    passes = {"previous_start": last_before(start)}, {
        "opened": last_before(F.when(is_new_period, start))
    }
    scanned = scan(flagged, "slide", [], *passes, span=span)
    period_start = F.timestamp_seconds(
        F.when(is_new_period, start).otherwise(F.col("opened"))
    )
    return scanned.groupBy(period_start.alias("period_start")).agg(
        F.timestamp_seconds(F.max(start) + WINDOW_SECONDS).alias("period_end"),
        F.count("*").alias("windows"),
        F.max("n_matches").alias("peak_matches"),
        F.max("match_share").alias("peak_share"),
    )

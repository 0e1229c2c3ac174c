"""Streaming jobs over tweet records. Each returns a snapshot of its stored output.

No job sets a watermark, because arbitrarily late records must still be counted. The windowed jobs
keep one small state row per window, regardless of tweet volume.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.functions.text import matched_keywords
from millrace.operators.bursts import (
    BURST_MIN_MATCHES,
    BURST_MIN_SHARE,
    compute_window_match_rates,
)
from millrace.operators.dumps import get_latest_accounts
from millrace.operators.sketches import HLL_BITS
from millrace.operators.tweets import (
    QUAKE_KEYWORDS,
    match_keywords,
    record_author,
    record_text,
)
from millrace.operators.words import merge_counts, word_counts
from millrace.plans.checkpoints import checkpoint
from millrace.plans.joins import Lookup, lookup_join
from millrace.sources import schemas
from millrace.sources.stored import TableSpec, merge_latest_by
from millrace.streaming.sinks import (
    ROCKSDB_STATE_SETTINGS,
    append_files,
    merge_batches,
    upsert_aggregate,
)

WORD_COUNTS = TableSpec(schemas.WORD_COUNTS, merge_counts)
# A window's count increases monotonically, so it serves as the version column for upserts.
KEYWORD_COUNTS = TableSpec(
    "window_start timestamp, keyword string, cnt bigint",
    merge_latest_by("cnt", "window_start", "keyword"),
)
WINDOW_SHARES = TableSpec(
    "window_start timestamp, n_records bigint, n_matches bigint, match_share double, flagged boolean",
    merge_latest_by("n_records", "window_start"),
)
HOURLY_AUTHORS = TableSpec(
    "window_start timestamp, n_matches bigint, approx_authors bigint",
    merge_latest_by("n_matches", "window_start"),
)
AUTHORED_RECORDS = TableSpec(
    "topic string, partition_no bigint, msg_offset bigint, event_ts timestamp, "
    "user_id string, screen_name string, followers string, home_place string"
)


def drop_resent_records(
    records: DataFrame, output: str, every: str | None = None
) -> DataFrame:
    """Append records deduplicated by key, value and event time, however late they or their duplicates arrive.

    The state store is on disk and holds a 32-byte digest per record instead of the full text.
    """
    content = F.to_json(F.struct("msg_key", "msg_value"))
    hashed = records.select(
        "msg_key",
        "msg_value",
        "event_ts",
        F.unhex(F.sha2(content, 256)).alias("digest"),
    )
    deduplicated = hashed.dropDuplicates(["digest", "event_ts"]).drop("digest")
    return append_files(deduplicated, output, every, settings=ROCKSDB_STATE_SETTINGS)


def count_words(records: DataFrame, output: str, every: str | None = None) -> DataFrame:
    """Maintain running word counts over tweet text."""
    table = WORD_COUNTS.at(records.sparkSession, output)
    return merge_batches(
        records, lambda batch_df: word_counts(batch_df, record_text()), table, every
    )


def count_keywords(
    records: DataFrame,
    output: str,
    every: str | None = None,
    keywords: Sequence[str] = QUAKE_KEYWORDS,
) -> DataFrame:
    """Count the records matching each keyword per 10-minute event-time window."""
    counts = (
        match_keywords(records, "msg_value", keywords)
        .select(
            "event_ts",
            F.explode(matched_keywords("msg_value", keywords)).alias("keyword"),
        )
        .groupBy(F.window("event_ts", "10 minutes"), "keyword")
        .agg(F.count("*").alias("cnt"))
        .withColumn("window_start", F.col("window.start"))
    )
    return upsert_aggregate(
        counts, KEYWORD_COUNTS.at(records.sparkSession, output), every
    )


def flag_bursts(
    records: DataFrame,
    output: str,
    every: str | None = None,
    keywords: Sequence[str] = QUAKE_KEYWORDS,
    min_matches: int = BURST_MIN_MATCHES,
    min_share: float = BURST_MIN_SHARE,
) -> DataFrame:
    """Upsert the results of ``compute_window_match_rates`` and return the windows flagged as bursts.

    Every window is stored with its flag, so late records can set or clear it.
    """
    match_rates = compute_window_match_rates(records, keywords, min_matches, min_share)
    stored = upsert_aggregate(
        match_rates, WINDOW_SHARES.at(records.sparkSession, output), every
    )
    return stored.filter("flagged").drop("flagged")


def count_authors(
    records: DataFrame,
    output: str,
    every: str | None = None,
    keywords: Sequence[str] = QUAKE_KEYWORDS,
) -> DataFrame:
    """Count records matching a keyword and estimate their distinct authors per hourly event-time window."""
    approx_authors = F.hll_sketch_estimate(F.hll_sketch_agg(record_author(), HLL_BITS))
    hourly_counts = (
        match_keywords(records, "msg_value", keywords)
        .groupBy(F.window("event_ts", "1 hour"))
        .agg(F.count("*").alias("n_matches"), approx_authors.alias("approx_authors"))
        .withColumn("window_start", F.col("window.start"))
    )
    return upsert_aggregate(
        hourly_counts, HOURLY_AUTHORS.at(records.sparkSession, output), every
    )


def enrich_with_authors(
    records: DataFrame,
    users: DataFrame,
    output: str,
    every: str | None = None,
    keywords: Sequence[str] = QUAKE_KEYWORDS,
) -> DataFrame:
    """Append records matching a keyword, enriched with author details from the cleaned ``users`` table.

    If the accounts table is too large to broadcast, it is first filtered to each micro-batch's authors
    to avoid shuffling the full table for every batch.
    """
    accounts = Lookup.of(
        get_latest_accounts(users, "screen_name", "followers", "home_place")
    )

    def enrich_batch(batch_df: DataFrame) -> DataFrame:
        if accounts.is_small:
            return accounts.join_to(batch_df, ["user_id"], "left")
        batch_df = checkpoint(batch_df)
        authors = lookup_join(
            accounts.rows,
            batch_df.select("user_id").distinct(),
            ["user_id"],
            "left_semi",
        )
        return lookup_join(batch_df, authors, ["user_id"], "left")

    matched_records = match_keywords(records, "msg_value", keywords).withColumn(
        "user_id", record_author()
    )
    table = AUTHORED_RECORDS.at(records.sparkSession, output)
    return merge_batches(
        matched_records.drop("msg_key", "msg_value"), enrich_batch, table, every
    )

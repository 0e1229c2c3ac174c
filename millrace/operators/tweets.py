"""Convert tweets to topic records and aggregate earthquake reports.

Keyword matching, record conversion and log formatting are stateless and also accept streaming DataFrames.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions.fields import field_at, field_count
from millrace.functions.text import contains_any_keyword
from millrace.functions.times import epoch_millis, parse_timestamp_utc
from millrace.operators.dumps import present
from millrace.plans.checkpoints import checkpoint
from millrace.plans.joins import lookup_join, many_to_many_join
from millrace.plans.scans import max_before, scan

# Keywords that identify earthquake-related tweets.
QUAKE_KEYWORDS = ("terremoto", "temblor", "sismo", "quake")

# Zero-based field indexes in a cleaned tweet line.
TIME_FIELD = 0
TWEET_ID_FIELD = 2
AUTHOR_FIELD = 3
TEXT_FIELD = 6

# Rejection reasons for cleaned lines that cannot be published.
SHORT_LINE = "short_line"
BAD_DATE = "bad_date"


def record_text() -> Column:
    """Return a record's tweet text, or null if the record is truncated."""
    return field_at("msg_value", TEXT_FIELD)


def record_author() -> Column:
    """Return a record's user id, or null if it is missing."""
    return present(field_at("msg_value", AUTHOR_FIELD))


def match_keywords(
    df: DataFrame, column: str, keywords: Sequence[str] = QUAKE_KEYWORDS
) -> DataFrame:
    """Filter to rows whose text contains any keyword. Multiple matches do not duplicate a row."""
    return df.filter(contains_any_keyword(column, keywords))


def lines_to_records(
    lines: DataFrame, time_field: int = TIME_FIELD, key_field: int = TWEET_ID_FIELD
) -> DataFrame:
    """Replace ``line_text`` with ``msg_key``, ``msg_value`` (the full line) and ``event_ts``.

    ``reason`` is null unless the time or key field is missing or the date is invalid, in which case ``date_text``
    holds the invalid date, if any.
    """
    line = F.col("msg_value")
    raw_date = field_at("msg_value", time_field)
    is_short = field_count(line) <= max(time_field, key_field)
    has_invalid_date = F.col("event_ts").isNull()
    return (
        lines.withColumnRenamed("line_text", "msg_value")
        .withColumns(
            {
                "msg_key": field_at(line, key_field),
                "event_ts": parse_timestamp_utc(raw_date),
            }
        )
        .withColumn(
            "reason", F.when(is_short, SHORT_LINE).when(has_invalid_date, BAD_DATE)
        )
        .withColumn("date_text", F.when(F.col("reason") == BAD_DATE, raw_date))
    )


def describe_records(records: DataFrame) -> DataFrame:
    """Return each record's topic, partition and offset with a one-line ``description`` for logging."""
    id_columns = ("topic", "partition_no", "msg_offset")
    description = F.format_string(
        '%s [%d] offset=%d, key=%s, value="%s"', *id_columns, "msg_key", "msg_value"
    )
    return records.select(*id_columns, description.alias("description"))


def record_lateness(records: DataFrame) -> DataFrame:
    """Compute ``records``, ``late_records`` and ``longest_delay_ms`` for each topic partition.

    A record's delay is how far its event time lags behind the maximum event time at earlier offsets.
    The longest delay is the lateness that a watermark on that partition would have to allow.
    """
    partition_keys = ["topic", "partition_no"]
    event_ms = F.col("millis")
    event_times = records.select(
        *partition_keys, "msg_offset", epoch_millis(F.col("event_ts")).alias("millis")
    )
    delay_ms = F.greatest(F.col("newest") - event_ms, F.lit(0))
    return (
        scan(
            event_times, "msg_offset", partition_keys, {"newest": max_before(event_ms)}
        )
        .groupBy(*partition_keys)
        .agg(
            F.count("*").alias("records"),
            F.count_if(delay_ms > 0).alias("late_records"),
            F.max(delay_ms).alias("longest_delay_ms"),
        )
    )


def quake_reports_by_place(
    tweets: DataFrame,
    geo: DataFrame,
    users: DataFrame,
    keywords: Sequence[str] = QUAKE_KEYWORDS,
) -> DataFrame:
    """Count distinct earthquake ``tweets``, ``authors`` and ``verified_authors`` by ``country`` and ``place``.

    The inputs are the three cleaned exports. Each is filtered and deduplicated before it is joined.
    """
    tweet_id, user_id = (
        present(F.col(name)).alias(name) for name in ("tweet_id", "user_id")
    )
    reports = match_keywords(tweets, "tweet_text", keywords).select(tweet_id, user_id)
    places = geo.select(
        tweet_id, "country", present(F.col("place")).alias("place")
    ).dropna()
    verified_users = users.filter(F.col("verified") == "1").select(
        "user_id", F.lit(True).alias("is_verified")
    )
    geotagged_reports = many_to_many_join(
        checkpoint(reports.distinct()), checkpoint(places.distinct()), ["tweet_id"]
    )
    return (
        lookup_join(geotagged_reports, verified_users.distinct(), ["user_id"], "left")
        .groupBy("country", "place")
        .agg(
            F.count_distinct("tweet_id").alias("tweets"),
            F.count_distinct("user_id").alias("authors"),
            F.count_distinct(F.when(F.col("is_verified"), F.col("user_id"))).alias(
                "verified_authors"
            ),
        )
    )

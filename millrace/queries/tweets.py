"""Queries over tweet exports and the tweet topic. ``millrace.jobs.tweets`` runs these on files and topics.

Each streaming query processes its entire input table and returns the stored output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.text import contains_any_keyword
from millrace.functions.times import epoch_millis
from millrace.models.quake_tweets import QuakeTweetModel, split_tweets
from millrace.operators import bursts, dumps, tweets
from millrace.plans.checkpoints import scratch_path
from millrace.sources.folders import spread
from millrace.sources.lines import write_lines
from millrace.sources.tables import read_table, stream_table
from millrace.streaming import tweets as streams
from millrace.streaming.publisher import TweetPublisher
from millrace.streaming.sinks import append_files
from millrace.streaming.topics import read_topic, read_stored_records

_PRODUCERS = 2


def _read_dump_with_field_counts(
    spark: SparkSession, folder: str, dump: str
) -> DataFrame:
    return dumps.with_field_counts(read_table(spark, folder, dump))


def _read_records(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "tweet_topic")


def _stream_topic(spark: SparkSession, folder: str) -> DataFrame:
    return stream_table(spark, folder, "tweet_topic")


def _publish_cleaned_tweets(
    spark: SparkSession, folder: str, topic: str
) -> TweetPublisher:
    cleaned_path = scratch_path(spark, "cleaned")
    publisher = TweetPublisher(spark, topic, scratch_path(spark, "producer"))
    write_lines(
        dumps.format_tweet_lines(
            _read_dump_with_field_counts(spark, folder, "tweet_dump")
        ).select("line_text"),
        cleaned_path,
    )
    publisher.follow(cleaned_path)
    return publisher


def clean_tweets(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the eight core fields from well-formed lines in the tweet export.

    A line is well-formed if its field count matches its file's first line. Values are trimmed but not validated.
    """
    return dumps.clean_tweets(_read_dump_with_field_counts(spark, folder, "tweet_dump"))


def clean_users(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the thirteen core fields from well-formed lines in the account export.

    Accounts are not deduplicated, because later lines contain updated values.
    """
    return dumps.clean_users(_read_dump_with_field_counts(spark, folder, "user_dump"))


def clean_geo(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the timestamps, ID and geo fields from geotagged tweets.

    A line is treated as having no geo data if exactly five of its eight fields are missing.
    """
    return dumps.clean_geo(_read_dump_with_field_counts(spark, folder, "tweet_dump"))


def uneven_line_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report the lines in both exports whose field count differs from their file's expected count.

    Cleaning drops these lines, because an embedded tab or line break has shifted their fields.
    """
    return dumps.report_field_count_mismatches(
        {
            dump: _read_dump_with_field_counts(spark, folder, dump)
            for dump in ("tweet_dump", "user_dump")
        }
    )


def quake_tweets_by_place(spark: SparkSession, folder: str) -> DataFrame:
    """Count earthquake tweets and their authors by place.

    Distinct and verified author counts are included, because one account can post many tweets.
    """
    lines_with_field_counts = _read_dump_with_field_counts(spark, folder, "tweet_dump")
    return tweets.quake_reports_by_place(
        dumps.clean_tweets(lines_with_field_counts),
        dumps.clean_geo(lines_with_field_counts),
        clean_users(spark, folder),
    )


def quake_periods(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the topic's burst windows into one period per detected earthquake, with its peak activity."""
    return bursts.merge_burst_windows(
        bursts.compute_window_match_rates(_read_records(spark, folder))
    )


def record_lateness(spark: SparkSession, folder: str) -> DataFrame:
    """Measure record lateness in each topic partition, to help choose a safe watermark."""
    return tweets.record_lateness(_read_records(spark, folder))


def publish_tweets_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Write cleaned tweets to files, publish them to a topic and return the topic's records.

    Records are keyed by tweet ID and use the tweet's timestamp as event time. Tweets with invalid dates are skipped.
    """
    topic = scratch_path(spark, "tweets")
    _publish_cleaned_tweets(spark, folder, topic)
    epoch_ms = epoch_millis(F.col("event_ts")).alias("epoch_ms")
    return read_stored_records(spark, topic).select(
        "msg_key", "msg_value", "event_ts", epoch_ms
    )


def unpublished_tweets_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Return the cleaned tweet lines that the publisher rejected, each with the reason.

    A rejected line has too few fields or an invalid date, which is reported. All other lines are published.
    """
    return _publish_cleaned_tweets(
        spark, folder, scratch_path(spark, "tweets")
    ).rejected()


def topic_round_trip_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the raw exports split across two producers, then consume the topic and flag earthquake mentions.

    Each record includes its partition, its offset and the tweet's timestamp.
    """
    topic = scratch_path(spark, "tweets")
    exports = read_table(spark, folder, "tweet_dump")
    for producer_id in range(_PRODUCERS):
        assigned_exports = exports.filter(
            F.crc32("file_name") % _PRODUCERS == producer_id
        )
        TweetPublisher(spark, topic, scratch_path(spark, "producer")).publish_exports(
            assigned_exports, batch=0
        )
    flagged_records = read_topic(spark, topic).withColumn(
        "mentions_quake", contains_any_keyword("msg_value", tweets.QUAKE_KEYWORDS)
    )
    return append_files(flagged_records.drop("topic"), scratch_path(spark, "watched"))


def quake_tweets_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Filter the topic to records that contain an earthquake keyword.

    Keywords are matched as case-insensitive substrings of the value. Each matching record is emitted once.
    """
    return append_files(
        tweets.match_keywords(_stream_topic(spark, folder), "msg_value"),
        scratch_path(spark, "quakes"),
    )


def describe_records_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Format each record in the topic as a log line.

    Use this to inspect a topic's raw contents. A missing key or value is rendered as ``null``.
    """
    return append_files(
        tweets.describe_records(_stream_topic(spark, folder)),
        scratch_path(spark, "descriptions"),
    )


def dedupe_tweets_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate the records in the topic.

    Duplicates have the same key, value and event time. They are dropped no matter how late they arrive.
    """
    return streams.drop_resent_records(
        _stream_topic(spark, folder), scratch_path(spark, "distinct-records")
    )


def word_count_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Compute running word counts over the tweet text.

    Only the text field is counted, and records are not deduplicated.
    """
    records = spread(_stream_topic(spark, folder), _read_records(spark, folder))
    return streams.count_words(records, scratch_path(spark, "tweet-words"))


def quake_keyword_counts_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Count mentions of each earthquake keyword in ten-minute tumbling windows.

    Windows use event time, so a late record updates the window that it belongs to.
    """
    return streams.count_keywords(
        _stream_topic(spark, folder), scratch_path(spark, "keyword-counts")
    )


def quake_bursts_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Detect windows in which earthquake tweets make up a large share of the topic.

    A ten-minute window is flagged if it has at least three matching records and a match rate of at least 25%.
    """
    return streams.flag_bursts(
        _stream_topic(spark, folder), scratch_path(spark, "bursts")
    )


def quake_authors_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Enrich each earthquake tweet with its author's account details.

    Details come from the account's last line in the export, and are null for unknown authors.
    """
    return streams.enrich_with_authors(
        _stream_topic(spark, folder),
        clean_users(spark, folder),
        scratch_path(spark, "authors"),
    )


def approx_quake_authors_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the number of distinct accounts reporting an earthquake in each hour.

    Many matches from few accounts suggest a high-volume account rather than an earthquake.
    """
    return streams.count_authors(
        _stream_topic(spark, folder), scratch_path(spark, "hourly-authors")
    )


def quake_tweet_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the probability that each held-out tweet is about an earthquake.

    Keywords provide the labels but are excluded from the features, so the model can detect tweets without them.
    """
    train_tweets, test_tweets = split_tweets(_read_records(spark, folder))
    predictions = QuakeTweetModel.fit(train_tweets).score(test_tweets)
    return predictions.select(
        "topic", "partition_no", "msg_offset", "has_keyword", "p_quake"
    )

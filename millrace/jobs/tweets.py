"""Jobs for tweet exports, account exports and tweet streams.

A topic is either ``kafka://host:port/name`` or a directory. Streaming jobs process the available data and exit,
unless ``every`` sets a trigger interval. Rerunning a job with the same output resumes where it stopped.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from millrace.jobs.reports import (
    Report,
    quarantine_rows,
    export_and_report,
    write_parquet,
)
from millrace.models.classification import area_under_roc
from millrace.models.quake_tweets import QuakeTweetModel, split_tweets
from millrace.operators import dumps
from millrace.operators.lines import FILE_ORDER
from millrace.operators.tweets import (
    QUAKE_KEYWORDS,
    describe_records,
    match_keywords,
    record_text,
)
from millrace.sources.delimited import write_tsv
from millrace.sources.lines import read_first_lines, read_numbered_lines
from millrace.streaming import tweets as streams
from millrace.streaming.publisher import TweetPublisher
from millrace.streaming.sinks import append_files
from millrace.streaming.topics import EARLIEST, read_topic, read_stored_records


def _read_with_field_counts(spark: SparkSession, source: str) -> DataFrame:
    return dumps.with_field_counts(
        read_numbered_lines(spark, source), read_first_lines(spark, source, 1)
    )


def _clean_export(
    spark: SparkSession,
    source: str,
    output: str,
    cleaner: Callable[[DataFrame], DataFrame],
) -> Report:
    lines_df = _read_with_field_counts(spark, source)
    n_written = write_tsv(cleaner(lines_df).drop(*FILE_ORDER), output, gzip=True)
    return {
        "lines_written": n_written,
        "uneven_lines": quarantine_rows(dumps.uneven_lines(lines_df), output),
    }


def clean_tweets(spark: SparkSession, source: str, output: str) -> Report:
    """Write eight tweet fields as gzipped TSV. Ragged rows are quarantined with their expected field count."""
    return _clean_export(spark, source, output, dumps.clean_tweets)


def clean_users(spark: SparkSession, source: str, output: str) -> Report:
    """Write thirteen account fields as gzipped TSV. Ragged rows are quarantined with their expected field count."""
    return _clean_export(spark, source, output, dumps.clean_users)


def clean_geo(spark: SparkSession, source: str, output: str) -> Report:
    """Write the timestamps, id and geo fields of geotagged tweets as gzipped TSV. Ragged rows are quarantined."""
    return _clean_export(spark, source, output, dumps.clean_geo)


def quarantine_uneven_lines(
    spark: SparkSession, tweets: str, users: str, output: str
) -> Report:
    """Find lines in both exports whose field count differs from their file's, and write them to Parquet."""
    exports = {
        "tweet_dump": _read_with_field_counts(spark, tweets),
        "user_dump": _read_with_field_counts(spark, users),
    }
    return {
        "uneven_lines": write_parquet(
            dumps.report_field_count_mismatches(exports), output
        )
    }


def publish_tweets(
    spark: SparkSession,
    source: str,
    topic: str,
    producer: str,
    raw: bool = False,
    every: str | None = None,
) -> Report:
    """Publish tweet files as they arrive in a directory, and report this producer's totals across all runs.

    Multiple producers can share a topic. Lines with missing fields or an invalid date go to <producer>/rejected.
    """
    publisher = TweetPublisher(spark, topic, producer)
    publisher.follow(source, raw, every)
    return publisher.totals()


def watch_keywords(
    spark: SparkSession,
    topic: str,
    output: str,
    keywords: tuple[str, ...] = QUAKE_KEYWORDS,
    starting: str = EARLIEST,
    every: str | None = None,
) -> Report:
    """Append records that match a keyword to the output, which can itself be read as a topic."""
    append_files(
        match_keywords(
            read_topic(spark, topic, starting, output), "msg_value", keywords
        ),
        output,
        every,
    )
    return {"output": output}


def describe_topic(
    spark: SparkSession,
    topic: str,
    output: str,
    starting: str = EARLIEST,
    every: str | None = None,
) -> Report:
    """Append a line with the partition, offset, key and value of each record."""
    descriptions = describe_records(read_topic(spark, topic, starting, output)).select(
        "description"
    )
    append_files(descriptions, output, every, "text")
    return {"output": output}


def drop_resent_records(
    spark: SparkSession, topic: str, output: str, every: str | None = None
) -> Report:
    """Append deduplicated records to the output, regardless of how often or how late duplicates arrive."""
    streams.drop_resent_records(read_topic(spark, topic), output, every)
    return {"output": output}


def track_tweet_words(
    spark: SparkSession,
    topic: str,
    output: str,
    every: str | None = None,
    export: str | None = None,
) -> Report:
    """Maintain a table of running word counts over tweet text."""
    return export_and_report(
        streams.count_words(read_topic(spark, topic), output, every), output, export
    )


def track_keyword_counts(
    spark: SparkSession,
    topic: str,
    output: str,
    keywords: tuple[str, ...] = QUAKE_KEYWORDS,
    every: str | None = None,
    export: str | None = None,
) -> Report:
    """Maintain a table of keyword counts per ten-minute event-time window."""
    return export_and_report(
        streams.count_keywords(read_topic(spark, topic), output, every, keywords),
        output,
        export,
    )


def track_bursts(
    spark: SparkSession,
    topic: str,
    output: str,
    keywords: tuple[str, ...] = QUAKE_KEYWORDS,
    min_matches: int = streams.BURST_MIN_MATCHES,
    min_share: float = streams.BURST_MIN_SHARE,
    every: str | None = None,
    export: str | None = None,
) -> Report:
    """Maintain a table of time windows, flagging those with a burst of keyword matches."""
    bursts = streams.flag_bursts(
        read_topic(spark, topic), output, every, keywords, min_matches, min_share
    )
    return export_and_report(bursts, output, export)


def track_distinct_authors(
    spark: SparkSession,
    topic: str,
    output: str,
    keywords: tuple[str, ...] = QUAKE_KEYWORDS,
    every: str | None = None,
    export: str | None = None,
) -> Report:
    """Maintain a table of hourly approximate distinct counts of accounts that mention a keyword."""
    return export_and_report(
        streams.count_authors(read_topic(spark, topic), output, every, keywords),
        output,
        export,
    )


def add_authors(
    spark: SparkSession,
    topic: str,
    users: str,
    output: str,
    keywords: tuple[str, ...] = QUAKE_KEYWORDS,
    every: str | None = None,
    export: str | None = None,
) -> Report:
    """Append records that match a keyword, enriched with author details from a raw account export."""
    accounts = dumps.clean_users(_read_with_field_counts(spark, users))
    return export_and_report(
        streams.enrich_with_authors(
            read_topic(spark, topic), accounts, output, every, keywords
        ),
        output,
        export,
    )


def learn_quake_tweets(spark: SparkSession, records: str, model: str) -> Report:
    """Train an earthquake tweet classifier on stored records, save it, and report its ROC AUC on the test split."""
    train_df, test_df = split_tweets(read_stored_records(spark, records))
    classifier = QuakeTweetModel.fit(train_df)
    classifier.save(model)
    return {
        "area_under_roc": area_under_roc(
            classifier.score(test_df), "has_keyword", "p_quake"
        )
    }


def score_tweets(spark: SparkSession, model: str, records: str, output: str) -> Report:
    """Score each stored record with the probability that it is about an earthquake, and write to Parquet."""
    tweets = read_stored_records(spark, records).withColumn("text", record_text())
    return {
        "records": write_parquet(
            QuakeTweetModel.load(model).score(tweets).drop("text"), output
        )
    }

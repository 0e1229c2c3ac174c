"""Streaming jobs match the batch result regardless of how the input is split, including across restarts."""

import os
import time
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from millrace.operators import search
from millrace.operators.indexing import build_documents
from millrace.operators.tweets import match_keywords
from millrace.queries import directory_sql, films_sql, search_sql, tweets_sql
from millrace.queries.tweets import clean_users
from millrace.sources.folders import BATCH_BYTES_SETTING, stream_files
from millrace.sources.schemas import ARTICLES, TABLES, TOPIC_RECORDS
from millrace.sources.search_index import StoredIndex
from millrace.streaming import directory, films, topics, tweets
from millrace.streaming.search import extend_index
from millrace.streaming.sinks import append_files
from tests.odd_tables import EDGE_CASE_TABLES, event_time, record
from tests.support import (
    assert_same_rows,
    make_df,
    simulate_lost_commit,
    run_sql,
    collect_tuples,
    write_table,
)


def watch_quakes(records, output):
    return append_files(match_keywords(records, "msg_value"), output)


def index_terms(articles, output):
    return extend_index(articles, output).open().terms


STREAM_CASES = [
    (watch_quakes, "tweet_topic", tweets_sql.QUAKE_TWEETS_STREAM),
    (tweets.drop_resent_records, "tweet_topic", tweets_sql.DEDUPE_TWEETS_STREAM),
    (tweets.count_words, "tweet_topic", tweets_sql.WORD_COUNT_STREAM),
    (tweets.count_keywords, "tweet_topic", tweets_sql.QUAKE_KEYWORD_COUNTS_STREAM),
    (tweets.flag_bursts, "tweet_topic", tweets_sql.QUAKE_BURSTS_STREAM),
    (
        directory.track_directory,
        "directory_changes",
        directory_sql.DIRECTORY_UPSERT_STREAM,
    ),
    (films.track_series, "title_ratings", films_sql.SERIES_RATING_STREAM),
    (films.track_costars, "star_roles", films_sql.COSTAR_COUNTS_STREAM),
    (index_terms, "wiki_articles", search_sql.INDEX_UPDATE_STREAM),
]


@pytest.mark.parametrize(
    "job, table, sql", STREAM_CASES, ids=[job.__name__ for job, _, _ in STREAM_CASES]
)
def test_stream_matches_batch_result_after_restart_and_replay(
    spark, tmp_path, odd_folder, job, table, sql
):
    source = tmp_path / "in"
    output = str(tmp_path / "out")
    rows = EDGE_CASE_TABLES[table]
    schema = TABLES[table]
    write_table(source / "first.parquet", rows[::3], schema)
    job(stream_files(spark, str(source), schema), output)
    simulate_lost_commit(output, 0)
    write_table(source / "second.parquet", rows[1::3] + rows[2::3], schema)
    assert_same_rows(
        job(stream_files(spark, str(source), schema), output), run_sql(sql, odd_folder)
    )


def test_enriches_with_authors_across_micro_batches(
    spark, tmp_path, odd_folder, configure
):
    configure({BATCH_BYTES_SETTING: "1"})
    for part in range(2):
        write_table(
            tmp_path / "in" / f"{part}.parquet",
            EDGE_CASE_TABLES["tweet_topic"][part::2],
            TOPIC_RECORDS,
        )
    records = topics.read_topic(spark, str(tmp_path / "in"))
    output = str(tmp_path / "out")
    result = tweets.enrich_with_authors(records, clean_users(spark, odd_folder), output)
    assert tweets.AUTHORED_RECORDS.at(spark, output).last_batch() == 1
    assert_same_rows(result, run_sql(tweets_sql.QUAKE_AUTHORS_STREAM, odd_folder))


@pytest.fixture
def deliver(spark, tmp_path):
    """Provide a helper that appends test records to a topic, runs a job on the topic and returns its result."""

    def append_and_run(job, records):
        topic = tmp_path / "topic"
        write_table(
            topic / f"{len(list(topic.glob('*')))}.parquet", records, TOPIC_RECORDS
        )
        return job(topics.read_topic(spark, str(topic)), str(tmp_path / "out"))

    return append_and_run


def test_late_records_retract_flagged_burst(deliver):
    assert (
        deliver(
            tweets.flag_bursts, [record(n, 1, "7", "sismo") for n in range(3)]
        ).count()
        == 2
    )
    assert (
        deliver(
            tweets.flag_bursts, [record(n, 1, "7", "sol") for n in range(3, 13)]
        ).count()
        == 0
    )


def test_counts_distinct_authors_across_micro_batches(deliver):
    deliver(
        tweets.count_authors, [record(0, 1, "7", "sismo"), record(1, 2, "8", "sismo")]
    )
    assert collect_tuples(
        deliver(tweets.count_authors, [record(2, 3, "7", "sismo")])
    ) == [(datetime(2021, 3, 8, 10), 3, 2)]


def test_stream_extends_batch_built_index(spark, tmp_path, odd_folder):
    articles = EDGE_CASE_TABLES["wiki_articles"]
    path = str(tmp_path / "index")
    StoredIndex(spark, path).index_documents(
        build_documents(make_df(spark, articles[::2], ARTICLES))
    )
    write_table(tmp_path / "in" / "new.parquet", articles[1::2], ARTICLES)
    index = extend_index(
        stream_files(spark, str(tmp_path / "in"), ARTICLES), path
    ).open()
    assert_same_rows(
        search.postings_with_statistics(index),
        run_sql(search_sql.BUILD_SEARCH_INDEX, odd_folder),
    )


def test_distinguishes_kafka_addresses_from_file_paths():
    assert topics.parse_kafka_address("kafka://one:9092,two:9092/tweets") == (
        "one:9092,two:9092",
        "tweets",
    )
    assert topics.parse_kafka_address("hdfs:///topics/tweets") is None


def test_kafka_round_trip_preserves_event_time(spark):
    sent = topics.to_kafka_rows(
        make_df(spark, [("t", 0, 0, None, "añil", event_time(0))], TOPIC_RECORDS)
    )
    assert collect_tuples(sent) == [(None, "añil", (("epoch_ms", b"1615197600000"),))]
    broker_metadata = {
        "topic": "t",
        "partition": 1,
        "offset": 2,
        "timestamp": event_time(60),
    }
    received = sent.withColumns(
        {name: F.lit(value) for name, value in broker_metadata.items()}
    )
    received = received.withColumns(
        {name: F.col(name).cast("binary") for name in ("key", "value")}
    )
    assert collect_tuples(topics.from_kafka_rows(received)) == [
        ("t", 1, 2, None, "añil", datetime(2021, 3, 8, 10))
    ]
    without_headers = received.withColumn(
        "headers", F.when(F.lit(False), F.col("headers"))
    )
    assert collect_tuples(
        topics.from_kafka_rows(without_headers).select("event_ts")
    ) == [(datetime(2021, 3, 8, 11),)]


def test_consumes_backfill_file_with_month_old_mtime(spark, tmp_path, deliver):
    deliver(watch_quakes, [record(0, 0, "7", "sismo")])
    backfill = write_table(
        tmp_path / "topic" / "old.parquet", [record(1, 0, "7", "sismo")], TOPIC_RECORDS
    )
    os.utime(backfill, (0, time.time() - 30 * 86_400))
    assert_same_rows(
        deliver(watch_quakes, [record(2, 0, "7", "sismo")]).select("msg_offset"),
        zip(range(3)),
    )


def test_deduplication_keeps_first_occurrence_regardless_of_lateness(deliver):
    deliver(tweets.drop_resent_records, [record(0, 0, "7", "hoy")])
    assert (
        deliver(
            tweets.drop_resent_records, [record(1, -(10**6), "7", "hace años")] * 2
        ).count()
        == 2
    )


def test_retry_completes_partial_batch_with_same_offsets(spark, tmp_path, as_if_large):
    source = write_table(
        tmp_path / "in" / "0.parquet", EDGE_CASE_TABLES["tweet_topic"], TOPIC_RECORDS
    )
    topic = str(tmp_path / "topic")
    producer = str(tmp_path / "producer")
    topics.write_topic(topics.read_topic(spark, source), topic, producer)
    expected = collect_tuples(topics.read_stored_records(spark, topic))
    files = list(Path(topic).rglob("*.parquet"))
    assert len(expected) == 12 and len(files) > 1
    files[0].unlink()
    simulate_lost_commit(producer, 0)
    topics.write_topic(topics.read_topic(spark, source), topic, producer)
    assert_same_rows(topics.read_stored_records(spark, topic), expected)

"""Tests for the tweet, accident and directory log jobs. All tweets and accounts are synthetic."""

import os
import re
import time
from datetime import datetime
from pathlib import Path

import pytest

from millrace.jobs import accidents, directory, tweets
from millrace.sources.folders import BATCH_BYTES_SETTING
from millrace.sources.schemas import TOPIC_RECORDS
from millrace.streaming.directory import REJECTED_CALLS
from millrace.streaming.publisher import REJECTED_LINES
from millrace.streaming.topics import read_stored_records
from tests.odd_tables import (
    RECORDS,
    TWEET_LINES,
    USER_LINES,
    event_time,
    record,
    tweet_line,
)
from tests.support import (
    assert_same_rows,
    simulate_lost_commit,
    write_file,
    write_table,
    read_output_lines,
)


@pytest.fixture
def topic(odd_folder):
    return f"{odd_folder}/tweet_topic.parquet"


def test_expected_field_count_is_inferred_per_file(spark, tmp_path, output):
    narrow_line = tweet_line("1", "7", " hola ")
    wide_line = tweet_line("2", "8", "chao") + "\textra"
    write_file(tmp_path / "in" / "a.gz", [narrow_line, wide_line])
    write_file(tmp_path / "in" / "b.gz", [wide_line])
    assert tweets.clean_tweets(spark, str(tmp_path / "in"), output) == {
        "lines_written": 2,
        "uneven_lines": 1,
    }
    assert {line.split("\t", 2)[2] for line in read_output_lines(output)} == {
        "1\t7\ttweet\tes\thola\t0",
        "2\t8\ttweet\tes\tchao\t0",
    }
    assert {part.suffix for part in Path(output).glob("part-*")} == {".gz"}
    assert_same_rows(
        spark.read.parquet(f"{output}-rejected").drop("file_name"),
        [(2, 34, 35, wide_line)],
    )


def test_cleans_users_and_geo_data_and_quarantines_malformed_lines(spark, tmp_path):
    tweet_dump = write_file(tmp_path / "t.gz", TWEET_LINES)
    user_dump = write_file(tmp_path / "u.gz", USER_LINES)
    users_path = str(tmp_path / "users")
    geo_path = str(tmp_path / "geo")
    timestamp = "2021-03-08 10:00:00"
    assert tweets.clean_users(spark, user_dump, users_path) == {
        "lines_written": 4,
        "uneven_lines": 1,
    }
    assert tweets.clean_geo(spark, tweet_dump, geo_path) == {
        "lines_written": 8,
        "uneven_lines": 3,
    }
    assert tweets.quarantine_uneven_lines(
        spark, tweet_dump, user_dump, str(tmp_path / "all")
    ) == {"uneven_lines": 4}
    assert "\t".join(
        ["7", "siete", *["NULL"] * 3, "1", *["NULL"] * 4, "Talca", "NULL", "1"]
    ) in read_output_lines(users_path)
    assert "\t".join(
        [timestamp, timestamp, "1", "-33.4", "-70.6", "Curicó", "city", "CL"]
    ) in read_output_lines(geo_path)
    quarantined_df = spark.read.parquet(str(tmp_path / "all")).select(
        "line_no", "expected_fields", "found_fields"
    )
    assert_same_rows(
        quarantined_df, [(9, 34, 35), (11, 34, 1), (12, 34, 0), (5, 20, 1)]
    )


def test_publishing_resumes_quarantines_bad_lines_and_counts_all_batches(
    spark, tmp_path, output, configure
):
    configure(
        {BATCH_BYTES_SETTING: "1", "spark.sql.streaming.numRecentProgressUpdates": "2"}
    )
    source, topic, producer = (
        str(tmp_path / name) for name in ("cleaned", "tweets", "producer")
    )
    for index, line in enumerate(
        ["2017-09-19 00:07:03\tu\t42\tsismo", "bad\tu\t43", "x\ty"]
    ):
        write_file(tmp_path / "cleaned" / f"{index}.gz", [line])
    assert tweets.publish_tweets(spark, source, topic, producer) == {
        "published": 1,
        "bad_dates": 1,
        "short_lines": 1,
    }
    simulate_lost_commit(producer, 2)
    write_file(tmp_path / "cleaned" / "3.gz", ["2017-09-19 00:07:04\tu\t44\ttemblor"])
    assert tweets.publish_tweets(spark, source, topic, producer) == {
        "published": 2,
        "bad_dates": 1,
        "short_lines": 1,
    }
    rejected_df = REJECTED_LINES.at(spark, f"{producer}/rejected").read()
    assert_same_rows(
        rejected_df, [("bad_date", "bad", "bad\tu\t43"), ("short_line", None, "x\ty")]
    )
    tweets.watch_keywords(spark, topic, output)
    tweets.describe_topic(spark, output, f"{output}-log")
    log_matches = [
        re.match(r"tweets \[\d+\] offset=\d+, key=(\d+),", line)
        for line in read_output_lines(f"{output}-log")
    ]
    assert sorted(match[1] for match in log_matches) == ["42", "44"]


def test_second_producer_appends_with_unique_offsets(spark, tmp_path, configure):
    configure({"spark.sql.files.maxPartitionBytes": "2000"})
    topic = str(tmp_path / "topic")
    for name in ("north", "south"):
        write_file(
            tmp_path / name / "export",
            [tweet_line(str(n % 5), name, str(n)) for n in range(30)],
        )
        report = tweets.publish_tweets(
            spark,
            str(tmp_path / name),
            topic,
            str(tmp_path / f"{name}-producer"),
            raw=True,
        )
        assert report["published"] == 30
    records = read_stored_records(spark, topic).orderBy("msg_offset").collect()
    assert len({record.msg_offset for record in records}) == 60
    assert len({(record.msg_key, record.partition_no) for record in records}) == 5
    assert [int(record.msg_value.split("\t")[6]) for record in records] == [
        *range(30)
    ] * 2


def test_consumers_have_independent_starting_offsets(spark, tmp_path):
    topic, earliest_output, latest_output = (
        str(tmp_path / name) for name in ("topic", "early", "late")
    )
    old_file = write_table(
        tmp_path / "topic" / "old.parquet", [record(0, 0, "7", "lluvia")], TOPIC_RECORDS
    )
    os.utime(old_file, (0, time.time() - 60))
    tweets.watch_keywords(spark, topic, latest_output, ("LLUVIA",), starting="latest")
    write_table(
        tmp_path / "topic" / "new.parquet",
        [record(1, 0, "7", "más lluvia")],
        TOPIC_RECORDS,
    )
    tweets.watch_keywords(spark, topic, latest_output, ("LLUVIA",), starting="latest")
    tweets.describe_topic(spark, topic, earliest_output)
    assert_same_rows(spark.read.parquet(latest_output).select("msg_offset"), [(1,)])
    assert sorted(
        line.split(",")[0] for line in read_output_lines(earliest_output)
    ) == ["tweets [0] offset=0", "tweets [0] offset=1"]


def test_resent_records_are_deduplicated(spark, topic, output):
    tweets.drop_resent_records(spark, topic, output)
    assert_same_rows(spark.read.parquet(output), {row[3:] for row in RECORDS})


def at(minutes: int) -> datetime:
    return event_time(minutes).replace(tzinfo=None)


SINGLE_OCCURRENCE_WORDS = ("earthquakes", "otro", "terremoto", "más", "sol", "tardío")
EXPECTED_BY_JOB = {
    tweets.track_tweet_words: {
        **dict.fromkeys(SINGLE_OCCURRENCE_WORDS, 1),
        "sismo": 5,
        "y": 3,
        "temblor": 2,
        "lluvia": 2,
    }.items(),
    tweets.track_keyword_counts: [
        *[
            (at(0), *entry)
            for entry in {"sismo": 3, "temblor": 2, "quake": 2, "terremoto": 1}.items()
        ],
        *[(at(minutes), "sismo", 1) for minutes in (70, -3000)],
    ],
    tweets.track_bursts: [(at(-5), 7, 5, 5 / 7), (at(0), 8, 6, 0.75)],
    tweets.track_distinct_authors: [(at(0), 6, 2), (at(60), 1, 0), (at(-3000), 1, 1)],
}


@pytest.mark.parametrize("job", EXPECTED_BY_JOB)
def test_tracked_tables_are_exported(spark, topic, tmp_path, output, job):
    assert job(spark, topic, output, export=str(tmp_path / "export"))[
        "rows_exported"
    ] == len(EXPECTED_BY_JOB[job])
    assert_same_rows(spark.read.parquet(str(tmp_path / "export")), EXPECTED_BY_JOB[job])


def test_author_enrichment_uses_last_record_per_account(spark, topic, tmp_path, output):
    tweets.add_authors(
        spark,
        topic,
        write_file(tmp_path / "users.gz", USER_LINES),
        output,
        export=f"{output}-export",
    )
    authors_df = (
        spark.read.parquet(f"{output}-export")
        .select("user_id", "screen_name")
        .distinct()
    )
    assert_same_rows(
        authors_df, [("7", "siete_nuevo"), ("8", "ocho"), ("404", None), (None, None)]
    )


def test_saved_quake_model_scores_new_records(spark, tmp_path, output):
    texts = ["sismo se mueve todo", "hoy se come bien"]
    model_path = str(tmp_path / "model")
    training_path = write_table(
        tmp_path / "known",
        [record(n, n / 60, "7", texts[n % 2]) for n in range(40)],
        TOPIC_RECORDS,
    )
    assert tweets.learn_quake_tweets(spark, training_path, model_path) == {
        "area_under_roc": 1.0
    }
    scoring_path = write_table(
        tmp_path / "new",
        [record(0, 0, "7", "se mueve"), record(1, 0, "7", "se come")],
        TOPIC_RECORDS,
    )
    assert tweets.score_tweets(spark, model_path, scoring_path, output) == {
        "records": 2
    }
    assert_same_rows(
        spark.read.parquet(output).selectExpr("msg_offset", "round(p_quake, 1)"),
        [(0, 1.0), (1, 0.0)],
    )


@pytest.fixture
def accident_file(tmp_path):
    lines = [
        "ID,Severity,Start_Time,State",
        "A-1,2,2017-09-19 00:07:03,OH",
        "A-2,3,2017-09-05 00:07:03,OH,extra",
    ]
    return write_file(tmp_path / "accidents.csv", lines)


def test_adds_weekday_to_accidents(spark, accident_file, output):
    report = accidents.accident_weekdays(spark, accident_file, output)
    assert report == {
        "lines_written": 3,
        "unparsed_times": 1,
        "unparsed_example": "Start_Time",
    }
    expected = ["(A-1,2,2017-09-19 00:07:03,OH,3)", "(A-2,3,2017-09-05 00:07:03,OH,3)"]
    assert sorted(read_output_lines(output)) == [
        *expected,
        "(ID,Severity,Start_Time,State,null)",
    ]


def test_accident_counts_are_written_as_tuples(spark, accident_file, tmp_path):
    accidents.accidents_by_weekday(spark, accident_file, str(tmp_path / "days"))
    accidents.accidents_by_severity(spark, accident_file, str(tmp_path / "severities"))
    assert sorted(read_output_lines(tmp_path / "days")) == ["(3,2)", "(null,1)"]
    assert sorted(read_output_lines(tmp_path / "severities")) == [
        "(2,1)",
        "(3,1)",
        "(Severity,1)",
    ]


def test_saved_severity_model_scores_new_accidents(spark, tmp_path, output):
    severities = {"WY": 4, "OH": 2}
    model_path = str(tmp_path / "model")
    lines = [
        f"A,{severity},2021-03-{day:02} 12:00:00,{state}"
        for day in range(1, 29)
        for state, severity in severities.items()
    ]
    assert accidents.learn_accident_severity(
        spark, write_file(tmp_path / "old", lines), model_path
    ) == {"area_under_roc": 1}
    scoring_path = write_file(
        tmp_path / "new", [f"B,1,2022-01-01 12:00:00,{state}" for state in severities]
    )
    assert accidents.score_accidents(spark, model_path, scoring_path, output) == {
        "lines_written": 2
    }
    probabilities = dict(
        line.strip("()").split(",")[3:] for line in read_output_lines(output)
    )
    assert float(probabilities["OH"]) < 0.5 < float(probabilities["WY"])


def test_rejected_directory_calls_are_quarantined(spark, odd_folder, tmp_path, output):
    changelog_path = f"{odd_folder}/directory_changes.parquet"
    assert directory.build_directory(
        spark, changelog_path, str(tmp_path / "at-once")
    ) == {"users": 2, "refused_calls": 2}
    directory.track_directory(spark, changelog_path, output)
    assert_same_rows(
        REJECTED_CALLS.at(spark, f"{output}/refused").read().select("seq"), [(4,), (5,)]
    )

"""End-to-end tests for the text jobs, from input files to output files."""

import random

import pytest

from millrace.jobs import text, tweets
from tests.odd_tables import triple_line
from tests.support import (
    assert_same_rows,
    measure_checkpoint_bytes,
    write_file,
    read_output_lines,
)


@pytest.fixture
def corpus(tmp_path):
    write_file(tmp_path / "corpus" / "1.txt", ["b a", "123"])
    write_file(tmp_path / "corpus" / "2.txt.gz", ["B", "a  null"])
    return str(tmp_path / "corpus")


@pytest.fixture
def dump(tmp_path):
    lines = [
        "# comment",
        triple_line("uno de los"),
        triple_line("one", "en"),
        triple_line('\\"uno\\" de'),
        triple_line("los dos"),
    ]
    return write_file(tmp_path / "dump.gz", lines)


def test_abstracts_are_written_in_input_order(spark, dump, output):
    assert text.extract_abstracts(spark, dump, output, gzip=True) == {
        "lines_read": 5,
        "lines_written": 3,
    }
    assert read_output_lines(output) == ["uno de los", '"uno" de', "los dos"]


@pytest.mark.parametrize(
    "k, lines", [(1, ["b a", "B"]), (0, ["b a", "123", "B", "a  null"])]
)
def test_head_lines_applies_limit_per_file(spark, corpus, output, k, lines):
    text.head_lines(spark, corpus, output, k)
    assert read_output_lines(output) == lines


def test_sorts_lines_descending_and_previews_first_k(spark, corpus, output):
    assert text.sort_lines(spark, corpus, output, reverse=True, k=1)["first_lines"] == [
        "b a"
    ]
    assert read_output_lines(output) == ["b a", "a  null", "B", "123"]


def test_preview_over_display_limit_is_written_to_file(
    spark, corpus, output, monkeypatch
):
    monkeypatch.setattr("millrace.jobs.text._SHOWN_LINES", 1)
    assert text.sort_lines(spark, corpus, output, k=2) == {
        "lines_written": 4,
        "first_lines_written": 2,
    }
    assert read_output_lines(f"{output}-first") == ["123", "B"]


@pytest.mark.parametrize(
    "job, options",
    [
        (text.head_lines, {"k": 2}),
        (text.extract_ngrams, {"limit": 2}),
        (text.extract_abstracts, {}),
        (tweets.clean_tweets, {}),
    ],
)
def test_job_does_not_checkpoint_discarded_lines(spark, tmp_path, output, job, options):
    rng = random.Random(1)
    source = write_file(
        tmp_path / "in",
        [triple_line("uno"), *(rng.randbytes(50).hex() for _ in range(20_000))],
    )
    assert (
        measure_checkpoint_bytes(spark, lambda: job(spark, source, output, **options))
        < 100_000
    )


def test_ngram_limit_reads_past_lines_without_words(spark, tmp_path, output):
    write_file(tmp_path / "in" / "1", ["a", *["123"] * 20, "b"])
    write_file(tmp_path / "in" / "2", ["c d e"])
    text.extract_ngrams(spark, str(tmp_path / "in"), output, limit=2)
    assert read_output_lines(output) == ["a b", "b c"]


def test_consecutive_duplicate_counts_are_zero_padded(spark, tmp_path, output):
    report = text.count_consecutive_duplicates(
        spark, write_file(tmp_path / "in", "bbab"), output
    )
    assert report == {"lines_read": 4, "lines_written": 3}
    assert read_output_lines(output) == [
        "0000000002\tb",
        "0000000001\ta",
        "0000000001\tb",
    ]


def test_word_counts_are_written_ranked_and_merged(spark, corpus, tmp_path):
    counts_path, ranked_path, merged_path = (
        str(tmp_path / name) for name in ("counts", "ranked", "merged")
    )
    text.count_words(spark, corpus, counts_path)
    write_file(tmp_path / "counts" / "more", ["ten\t10", "broken\t1.5"])
    assert text.rank_word_counts(spark, counts_path, ranked_path) == {
        "lines_written": 4,
        "lines_set_aside": 1,
    }
    assert read_output_lines(ranked_path) == ["ten\t10", "a\t2", "b\t2", "null\t1"]
    assert_same_rows(spark.read.parquet(f"{ranked_path}-rejected"), [("broken\t1.5",)])
    text.merge_word_counts(spark, [counts_path, ranked_path], merged_path)
    assert read_output_lines(merged_path) == ["a\t4", "b\t4", "null\t2", "ten\t20"]


def test_top_words_ascending_returns_least_frequent(spark, corpus, output):
    report = text.top_words(spark, corpus, output, k=2, ascending=True)
    assert report == {
        "total": 5,
        "distinct": 3,
        "lines_written": 2,
        "first_lines": ["null\t1", "a\t2"],
    }


def test_space_tokens_are_written_as_tuples(spark, tmp_path, output):
    text.count_space_tokens(
        spark, write_file(tmp_path / "in", ["a  A, a  "]), output, keep_trailing=False
    )
    assert sorted(read_output_lines(output)) == ["(,1)", "(A,,1)", "(a,2)"]


def test_ngrams_span_line_and_file_boundaries(spark, corpus, output):
    text.extract_ngrams(spark, corpus, output, n=2, limit=3)
    assert read_output_lines(output) == ["b a", "a b", "b a"]


def test_count_ngrams_reports_total_and_distinct_counts(spark, corpus, output):
    report = text.count_ngrams(spark, corpus, output, n=2)
    assert (report["total"], report["distinct"]) == (4, 3)
    assert read_output_lines(output) == ["b a\t2", "a b\t1", "a null\t1"]


@pytest.mark.parametrize(
    "job", [text.extract_ngrams, text.count_ngrams, text.ngram_report]
)
def test_rejects_ngram_size_below_one(spark, corpus, output, job):
    with pytest.raises(ValueError, match="at least one word"):
        job(spark, corpus, output, n=0)


def test_ngram_report_breaks_ties_in_descending_order(spark, dump, output):
    report = text.ngram_report(spark, dump, output, n=3, k=2)
    assert len(read_output_lines(f"{output}/abstracts")) == 3
    assert read_output_lines(f"{output}/report") == [
        "0000000002\tuno de los",
        "0000000001\tlos uno de",
    ]
    assert report["first_lines"] == read_output_lines(f"{output}/report")


def test_next_word_model_is_written_as_parquet(spark, corpus, output):
    text.learn_next_words(spark, corpus, output)
    assert_same_rows(
        spark.read.parquet(output), [("a", 1, "null", 1, 1.0), ("b", 1, "a", 1, 1.0)]
    )

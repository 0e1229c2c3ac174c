"""Jobs for plain or gzipped UTF-8 text files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.text import WORD_PATTERN, validate_ngram_size
from millrace.jobs.reports import Report, first_lines, quarantine_rows, write_parquet
from millrace.models.next_word import get_top_next_words
from millrace.operators import abstracts, lines, ngrams, words
from millrace.plans.checkpoints import checkpoint, attach_observation
from millrace.plans.ranking import first_rows
from millrace.sources.delimited import read_complete_tsv, write_tsv, write_tuples
from millrace.sources.folders import spread
from millrace.sources.lines import (
    READING_ORDER,
    read_first_lines,
    read_lines,
    read_numbered_lines,
    read_lines_with_position,
    read_sequenced_lines,
    write_lines,
)
from millrace.sources.schemas import WORD_COUNTS

# Maximum number of lines to preview in a report. Larger previews are written to a directory instead.
_SHOWN_LINES = 1000


def _materialize_abstracts(
    spark: SparkSession, source: str, language: str = "es"
) -> tuple[DataFrame, int]:
    """Return a dump's abstracts with their positions, and the input line count. Only abstracts are checkpointed."""
    triples, observation = attach_observation(
        read_lines_with_position(spark, source), lines=F.count("*")
    )
    return (
        checkpoint(spread(abstracts.extract_abstracts(triples, language))),
        observation.get["lines"],
    )


def _read_leading_lines(spark: SparkSession, source: str, n_words: int) -> DataFrame:
    """Read numbered lines from the start of the concatenated files, covering at least n_words words if available."""
    k = n_words
    while True:
        head_df = read_first_lines(spark, source, k)
        first_truncated_file = (
            head_df.filter(F.col("line_no") == k).agg(F.min("file_name")).first()[0]
        )
        if first_truncated_file is None:
            return head_df
        contiguous_df = head_df.filter(F.col("file_name") <= first_truncated_file)
        if (
            contiguous_df.agg(
                F.sum(F.regexp_count("line_text", F.lit(WORD_PATTERN)))
            ).first()[0]
            >= n_words
        ):
            return contiguous_df
        k *= 8


def extract_abstracts(
    spark: SparkSession,
    source: str,
    output: str,
    language: str = "es",
    gzip: bool = False,
) -> Report:
    """Extract abstracts from a dump of triples and write one per line, in input order."""
    abstracts_df, lines_read = _materialize_abstracts(spark, source, language)
    n_written = write_lines(
        abstracts_df.orderBy(*READING_ORDER).select("abstract"), output, gzip
    )
    return {"lines_read": lines_read, "lines_written": n_written}


def head_lines(
    spark: SparkSession,
    source: str,
    output: str,
    k: int | None = None,
    gzip: bool = False,
) -> Report:
    """Copy the first k lines of each file, in order. Copy all lines if k is omitted or not positive."""
    if k and k > 0:
        selected_df = read_first_lines(spark, source, k).orderBy(*lines.FILE_ORDER)
    else:
        selected_df = read_lines_with_position(spark, source).orderBy(*READING_ORDER)
    return {"lines_written": write_lines(selected_df.select("line_text"), output, gzip)}


def sort_lines(
    spark: SparkSession,
    source: str,
    output: str,
    reverse: bool = False,
    k: int | None = None,
    gzip: bool = False,
) -> Report:
    """Globally sort the lines of all files, keeping duplicates, and preview the first k.

    If k exceeds 1000, the preview is written to <output>-first instead of included in the report.
    """
    # Duplicate lines are interchangeable, so any salt works to distribute them across partitions.
    salted_df = read_lines(spark, source).withColumn("copy", F.spark_partition_id())
    sort_keys = lines.text_order(reverse, ["copy"])
    sorted_df = salted_df.orderBy(*sort_keys).select("line_text")
    report = {"lines_written": write_lines(sorted_df, output, gzip)}
    if (k or 0) <= _SHOWN_LINES:
        return {**report, "first_lines": first_lines(sorted_df, max(k or 0, 0))}
    top_k_df = (
        first_rows(salted_df, sort_keys, k).orderBy(*sort_keys).select("line_text")
    )
    return {
        **report,
        "first_lines_written": write_lines(
            top_k_df, f"{output.rstrip('/')}-first", gzip
        ),
    }


def count_consecutive_duplicates(
    spark: SparkSession, source: str, output: str, gzip: bool = False
) -> Report:
    """Run-length encode lines in input order, writing each run as a padded count, a tab and the line."""
    runs = lines.run_lengths(read_numbered_lines(spark, source)).orderBy(
        "file_name", "start_line_no"
    )
    runs, observation = attach_observation(
        runs, lines=F.coalesce(F.sum("cnt"), F.lit(0))
    )
    n_written = write_lines(
        runs.select(F.concat_ws("\t", "padded_cnt", "line_text")), output, gzip
    )
    return {"lines_read": observation.get["lines"], "lines_written": n_written}


def count_words(
    spark: SparkSession, source: str, output: str, gzip: bool = False
) -> Report:
    """Count the occurrences of each word and write the word counts as TSV."""
    return {
        "distinct_words": write_tsv(
            words.word_counts(read_lines(spark, source), "line_text"), output, gzip
        )
    }


def rank_word_counts(spark: SparkSession, counts: str, output: str) -> Report:
    """Sort a table of word or pair counts by descending count. Lines without an integer count are quarantined."""
    counts_df, invalid_df = read_complete_tsv(spark, counts, WORD_COUNTS)
    n_written = write_tsv(counts_df.orderBy(*words.count_order("word")), output)
    return {
        "lines_written": n_written,
        "lines_set_aside": quarantine_rows(invalid_df, output),
    }


def top_words(
    spark: SparkSession,
    source: str,
    output: str,
    k: int | None = None,
    ascending: bool = False,
) -> Report:
    """Write the k most or least frequent words (all if k is omitted) and report the corpus size."""
    counts, totals = words.with_totals(
        words.word_counts(read_lines(spark, source), "line_text")
    )
    top_k_df = first_rows(counts, words.count_order("word", ascending=ascending), k)
    return {
        **totals,
        "lines_written": write_tsv(top_k_df, output),
        "first_lines": first_lines(top_k_df, 10),
    }


def count_space_tokens(
    spark: SparkSession, source: str, output: str, keep_trailing: bool = True
) -> Report:
    """Count the raw space-separated tokens, and write one (token,count) line for each."""
    counts = words.space_token_counts(
        read_lines(spark, source), "line_text", keep_trailing
    )
    return {"distinct_tokens": write_tuples(counts, output)}


def merge_word_counts(spark: SparkSession, counts: list[str], output: str) -> Report:
    """Sum counts across word count tables and sort by word. Incomplete rows are quarantined."""
    counts_df, invalid_df = read_complete_tsv(spark, counts, WORD_COUNTS)
    n_written = write_tsv(words.merge_counts(counts_df).orderBy("word"), output)
    return {
        "distinct_words": n_written,
        "lines_set_aside": quarantine_rows(invalid_df, output),
    }


def extract_ngrams(
    spark: SparkSession,
    source: str,
    output: str,
    n: int = 2,
    limit: int | None = None,
    gzip: bool = False,
) -> Report:
    """Write n-grams in input order, ignoring line breaks. A positive limit caps the number written."""
    validate_ngram_size(n)
    if limit and limit > 0:
        head_df = _read_leading_lines(spark, source, limit + n - 1)
        ngrams_df = ngrams.ngram_sequence(
            head_df, "line_text", lines.FILE_ORDER, n
        ).filter(F.col("pos") <= limit)
    else:
        ngrams_df = ngrams.ngram_sequence(
            read_sequenced_lines(spark, source), "line_text", ["position"], n
        )
    return {
        "lines_written": write_lines(
            ngrams_df.orderBy("pos").select("ngram"), output, gzip
        )
    }


def count_ngrams(
    spark: SparkSession,
    source: str,
    output: str,
    n: int = 2,
    k: int | None = None,
    ascending: bool = False,
) -> Report:
    """Count n-grams in the concatenated files, write the first k by count (all by default), and report totals."""
    validate_ngram_size(n)
    lines_df = read_sequenced_lines(spark, source)
    counts, totals = words.with_totals(
        ngrams.ngram_counts(lines_df, "line_text", ["position"], n)
    )
    top_k_df = first_rows(counts, words.count_order("ngram", ascending=ascending), k)
    return {
        **totals,
        "lines_written": write_tsv(top_k_df, output),
        "first_lines": first_lines(top_k_df, 10),
    }


def ngram_report(
    spark: SparkSession, source: str, output: str, n: int = 3, k: int | None = None
) -> Report:
    """Write a triple dump's abstracts to <output>/abstracts and their top k n-grams (or all) to <output>/report."""
    validate_ngram_size(n)
    abstracts_df, _ = _materialize_abstracts(spark, source)
    n_abstracts = write_lines(
        abstracts_df.orderBy(*READING_ORDER).select("abstract"), f"{output}/abstracts"
    )
    counts, totals = words.with_totals(
        ngrams.ngram_counts(abstracts_df, "abstract", READING_ORDER, n)
    )
    report_df = first_rows(counts, ngrams.report_order(), k).select(
        ngrams.report_line()
    )
    n_written = write_lines(report_df, f"{output}/report")
    return {
        "abstracts": n_abstracts,
        **totals,
        "lines_written": n_written,
        "first_lines": first_lines(report_df, 5),
    }


def learn_next_words(
    spark: SparkSession, source: str, model: str, k: int = 3
) -> Report:
    """Compute each word's k most likely next words within a line and write them to Parquet."""
    return {
        "rows_written": write_parquet(
            get_top_next_words(read_lines(spark, source), "line_text", k), model
        )
    }

"""Tests for physical plans: file scans, pushdown and shuffle counts."""

import math
import os
import re

import pytest

from millrace.operators import directory, film_lists, lines
from millrace.operators.random_walk import Ranks, random_walk
from millrace.queries.catalog import QUERIES
from millrace.sources.schemas import ARTICLES, DIRECTORY_CALLS, NUMBERED_LINES
from millrace.sources.tables import read_table
from tests.support import (
    assert_same_rows,
    get_executed_plan,
    make_df,
    max_partition_fraction,
    get_physical_plan,
    sample_folder,
    write_table,
)


def get_shuffle_keys(plan: str) -> list[str]:
    """Return the first partitioning key of each hash or range shuffle in the plan."""
    return re.findall(r"Arguments: (?:hash|range)partitioning\((\w+)", plan)


@pytest.mark.parametrize(
    "name, expected",
    [
        ("extract_abstracts", 0),
        ("ingest_rating_list", 0),
        ("clean_geo", 0),
        ("word_count", 1),
        ("ngram_count_per_document", 1),
        ("series_best_episode", 1),
        ("unmatched_titles", 1),
        ("link_degrees", 1),
        ("directory_current_state", 1),
    ],
)
def test_number_of_shuffles(spark, odd_folder, name, expected):
    assert (
        len(get_shuffle_keys(get_physical_plan(QUERIES[name](spark, odd_folder))))
        == expected
    )


@pytest.mark.parametrize(
    "name, fragment",
    [
        ("word_count", "ReadSchema: struct<abstract:string>"),
        ("accidents_by_severity", "ReadSchema: struct<severity:string>"),
        ("series_average_rating", "EqualTo(title_type,TV_SERIES)"),
        ("ingest_rating_list", "GreaterThan(line_no,296)"),
        ("head_lines", "LessThanOrEqual(line_no,100)"),
    ],
)
def test_predicate_pushdown_and_column_pruning(spark, name, fragment):
    assert fragment in get_physical_plan(QUERIES[name](spark, sample_folder("sf0.001")))


def test_clean_geo_splits_each_line_once(spark, odd_folder):
    assert (
        get_physical_plan(QUERIES["clean_geo"](spark, odd_folder)).count("split(") == 1
    )


def test_corpus_stats_partition_count_scales_with_input_size(
    spark, monkeypatch, tmp_path
):
    monkeypatch.setattr(
        "millrace.operators.ngrams._INPUT_BYTES_PER_BUCKET", 10, raising=False
    )
    articles = [(article_id, "url", "Title", "a b c") for article_id in range(50)]
    input_bytes = os.path.getsize(
        write_table(tmp_path / "wiki_articles.parquet", articles, ARTICLES)
    )
    stats = QUERIES["corpus_stats"](spark, str(tmp_path))
    plan = get_physical_plan(stats)
    assert not re.search(r"Keys \[\d+\]: .*ngram", plan)
    assert re.findall(r"Arguments: hashpartitioning\(bucket#\w+, (\d+)\)", plan) == [
        str(math.ceil(input_bytes / 160))
    ]
    assert_same_rows(stats, [(n, 151 - n, 3) for n in range(1, 5)])


def test_pagerank_step_shuffles_only_partial_sums(spark):
    with random_walk(
        read_table(spark, sample_folder("sf0.01"), "wiki_links"), 0.85
    ) as walk:
        ranks = Ranks.saved(walk.step(walk.start().rows, 0.0))
        cached_shuffle_keys = get_shuffle_keys(
            get_physical_plan(walk.pages.rows)
        ) + get_shuffle_keys(get_physical_plan(walk.links.rows))
        assert sorted(
            get_shuffle_keys(get_physical_plan(walk.step(ranks.rows, 0.0)))
        ) == sorted([*cached_shuffle_keys, "target"])


@pytest.mark.parametrize(
    "operator, table",
    [
        (lines.run_lengths, "abstract_triples"),
        (film_lists.parse_cast_lists, "film_lists"),
    ],
)
def test_multi_cell_scan_reads_and_shuffles_input_once(
    spark, tiny_cells, operator, table
):
    plan = get_executed_plan(
        operator(read_table(spark, sample_folder("sf0.001"), table))
    )
    assert plan.count("FileScan") == 1
    scan_stage = plan.partition("FileScan")[0].rpartition("Exchange hashpartitioning(")[
        2
    ]
    assert (
        scan_stage.startswith("_cell")
        and "Aggregate" not in scan_stage
        and "ReusedExchange" in plan
    )


def test_sort_lines_spreads_duplicates_across_partitions(spark, as_if_large):
    duplicates = make_df(
        spark, [("file", line_no, "same") for line_no in range(1000)], NUMBERED_LINES
    )
    assert max_partition_fraction(lines.sort_lines(duplicates)) < 0.4


def test_classify_changes_spreads_hot_user_across_partitions(
    spark, as_if_large, tiny_cells
):
    calls = [
        (seq, "remove" if seq % 2 else "upsert", "busy", None, None, None)
        for seq in range(200)
    ]
    outcomes = directory.classify_changes(make_df(spark, calls, DIRECTORY_CALLS))
    expected = [
        (seq, "busy", *(("removed", None) if seq % 2 else ("created", seq + 1)))
        for seq in range(200)
    ]
    assert_same_rows(outcomes, expected)
    assert max_partition_fraction(outcomes.checkpoint()) < 0.5

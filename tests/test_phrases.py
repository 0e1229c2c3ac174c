"""Tests for phrase search: results against a Python reference, and data volume per task."""

import random
import re
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from millrace.operators.indexing import SearchIndex, build_documents
from millrace.operators.phrases import search_phrases
from millrace.sources import search_index
from millrace.sources.schemas import ARTICLES, SEARCH_QUERIES
from tests.support import assert_same_rows, make_df, get_physical_plan, collect_tuples

PHRASES = list(
    enumerate(['"a a"', "A, b a", "c", "b c a b", "a unknown", '""', "", None])
)


def occurrences(phrase: str | None, text: str | None) -> int:
    phrase_terms, terms = (
        re.findall(r"\w+", (value or "").lower()) for value in (phrase, text)
    )
    return (
        sum(
            terms[start : start + len(phrase_terms)] == phrase_terms
            for start in range(len(terms))
        )
        if phrase_terms
        else 0
    )


def search_phrase_frequencies(
    spark, articles: list[tuple], phrases: list[tuple], k: int
):
    index = SearchIndex.of(build_documents(make_df(spark, articles, ARTICLES)))
    hits = search_phrases(index, make_df(spark, phrases, SEARCH_QUERIES), k=k)
    return hits.select("query_id", "article_id", "title_tf", "abstract_tf")


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_phrase_frequencies_per_field_match_reference(
    spark, configure, broadcast_limit
):
    configure({"spark.sql.autoBroadcastJoinThreshold": broadcast_limit})
    rng = random.Random(3)
    texts = [
        None,
        "",
        "?",
        *(" ".join(rng.choices("aabc", k=length)) for length in range(1, 30)),
    ]
    articles = [
        (i, "url", rng.choice(texts[1:9]), text) for i, text in enumerate(texts)
    ]
    expected = [
        (query_id, article_id, *counts)
        for query_id, phrase in PHRASES
        for article_id, _, *fields in articles
        if any(counts := [occurrences(phrase, text) for text in fields])
    ]
    assert_same_rows(
        search_phrase_frequencies(spark, articles, PHRASES, k=len(articles)), expected
    )


def test_null_ids_and_duplicate_documents_are_excluded_from_top_k(spark):
    articles = [
        (None, "u0", "a b", None),
        *[(1, "u1", "a b", None)] * 2,
        (2, "u2", "other", "a b c"),
    ]
    assert_same_rows(
        search_phrase_frequencies(spark, articles, [(1, "a b"), (None, "a b")], k=1),
        [(1, 2, 0, 1)],
    )


def test_postings_are_shuffled_once_with_partition_count_scaled_to_input(
    spark, monkeypatch
):
    monkeypatch.setattr("millrace.operators.phrases._ROWS_PER_TASK", 50, raising=False)
    dataframe_cls, plans = type(spark.range(0)), []
    original_checkpoint = dataframe_cls.checkpoint
    monkeypatch.setattr(
        dataframe_cls,
        "checkpoint",
        lambda df: plans.append(get_physical_plan(df)) or original_checkpoint(df),
    )
    articles = [(i, f"u{i}", "Title", "of the") for i in range(200)]
    assert_same_rows(
        search_phrase_frequencies(spark, articles, [(1, "of the")], k=1), [(1, 0, 0, 1)]
    )
    assert re.findall(
        r"hashpartitioning\(.*article_id.*field_name.*, (\d+)\),", "".join(plans)
    ) == ["12"]


def test_postings_of_one_document_file_are_sorted_by_multiple_tasks(
    spark, configure, monkeypatch, tmp_path
):
    configure({"spark.sql.files.openCostInBytes": "1k"})
    monkeypatch.setattr(
        search_index, "DOCUMENTS", replace(search_index.DOCUMENTS, task_bytes=40_000)
    )
    rng = random.Random(4)
    articles = [(i, "url", "Title", rng.randbytes(40).hex()) for i in range(8000)]
    index = search_index.StoredIndex(spark, str(tmp_path))
    index.index_documents(
        build_documents(make_df(spark, articles, ARTICLES).repartition(4))
    )
    row_counts = [
        count
        for _, count in collect_tuples(
            index.open().postings.groupBy(F.input_file_name()).count()
        )
    ]
    assert (
        sum(row_counts) == 2 * len(articles) and max(row_counts) < sum(row_counts) / 10
    )

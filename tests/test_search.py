"""Tests for search scoring against hand-computed values, and for the stored index."""

import random
import re
import time
from collections import Counter

import pytest

from millrace.operators import search
from millrace.operators.indexing import SearchIndex, build_documents
from millrace.operators.spelling import spelling_suggestions
from millrace.plans.joins import Lookup
from millrace.queries import search as named
from millrace.queries.search_sql import UNSTAMPED_DOCUMENTS
from millrace.sources.schemas import ARTICLES, PAGE_RANKS, SEARCH_QUERIES
from millrace.sources.search_index import StoredIndex
from tests.support import (
    assert_same_rows,
    get_executed_plan,
    make_df,
    get_physical_plan,
    run_sql,
    collect_tuples,
)

RIVER_ARTICLES = [
    (1, "u1", "río azul", "un río largo"),
    (2, "u2", "monte", "el río y el río"),
    (3, "u3", "río", None),
    (4, "u4", "valle", "sin agua"),
]
EXPECTED_SCORES = {"u3": 3.774564, "u1": 2.782708, "u2": 0.566580}


@pytest.fixture(scope="module")
def index(spark):
    return SearchIndex.of(build_documents(make_df(spark, RIVER_ARTICLES, ARTICLES)))


@pytest.fixture(scope="module")
def queries(spark):
    return make_df(spark, [(1, "Río"), (2, None), (3, "?")], SEARCH_QUERIES)


@pytest.fixture(scope="module")
def stored(spark, tmp_path_factory):
    index = StoredIndex(spark, str(tmp_path_factory.mktemp("index")))
    with pytest.raises(FileNotFoundError):
        index.open()
    index.index_documents(build_documents(make_df(spark, RIVER_ARTICLES, ARTICLES)))
    return index.open()


def test_score_uses_best_matching_field(index, queries):
    hits = dict(
        collect_tuples(
            search.search(index, queries).orderBy("pos").select("url", "score")
        )
    )
    assert list(hits) == list(EXPECTED_SCORES)
    assert hits == pytest.approx(EXPECTED_SCORES, abs=1e-6)


def test_pagerank_boost_is_applied_before_top_k(spark, index, queries):
    ranks = make_df(spark, [("u1", 0.8), ("u2", 0.1), ("u4", 0.1)], PAGE_RANKS)
    assert collect_tuples(
        search.search_ranked(index.with_ranks(ranks), queries, k=1).select("url")
    ) == [("u1",)]


def test_ties_at_top_k_cutoff_are_broken_by_url_then_id(spark, queries):
    top_scoring = [(n, f"z{n}", "río", None) for n in range(9)]
    tied = [(100 - n, f"u{n // 2:02}", "río largo", None) for n in range(40)]
    hits = search.search(
        SearchIndex.of(
            build_documents(make_df(spark, tied[::-1] + top_scoring, ARTICLES))
        ),
        queries,
    )
    assert [hit.article_id for hit in hits.orderBy("pos").collect()] == [*range(9), 99]


def test_large_term_filter_is_pushed_down_to_postings_scan(spark, stored):
    long_query = make_df(
        spark, [(1, " ".join(["río", *(f"t{n}" for n in range(3000))]))], SEARCH_QUERIES
    )
    assert "In(term, [río" in get_physical_plan(
        search.Matches.of(stored, long_query).contributions()
    )
    assert dict(
        collect_tuples(search.search(stored, long_query).select("url", "score"))
    ) == pytest.approx(EXPECTED_SCORES, abs=1e-6)


def test_scores_are_summed_map_side_and_urls_are_joined_only_to_top_candidates(
    stored, queries, monkeypatch
):
    matches = search.Matches.of(stored, queries)
    lookup_inputs = []
    build_lookup = Lookup.of
    monkeypatch.setattr(
        Lookup, "of", lambda df: lookup_inputs.append(df) or build_lookup(df)
    )
    assert collect_tuples(matches.text_hits(stored.documents, k=1).select("url")) == [
        ("u3",)
    ]
    (candidates,) = lookup_inputs
    plan = get_executed_plan(candidates)
    assert candidates.count() == 1 and plan.count("FileScan") == 1
    assert re.search(
        r"Exchange hashpartitioning\(query_id\S+ article_id.*\n.*partial_sum", plan
    )


def test_documents_include_indexing_timestamp(spark, odd_folder):
    start_ms = int(time.time() * 1000)
    documents = collect_tuples(named.build_search_documents(spark, odd_folder))
    assert_same_rows(
        [document[:-1] for document in documents],
        run_sql(UNSTAMPED_DOCUMENTS, odd_folder),
    )
    assert all(start_ms <= document[-1] <= time.time() * 1000 for document in documents)


def test_spelling_suggestions_match_brute_force_reference(spark):
    rng, alphabet = random.Random(6), "abñ𝒜1"
    indexed_terms, query_terms = (
        ["".join(rng.choices(alphabet, k=rng.randint(1, 5))) for _ in range(n)]
        for n in (60, 150)
    )
    vocabulary = Counter(indexed_terms)
    expected = []
    for term in set(query_terms) - set(indexed_terms):
        splits = [
            (term[:pos], term[pos + num_deleted :])
            for pos in range(len(term) + 1)
            for num_deleted in (0, 1)
        ]
        edits = {
            prefix + char + suffix
            for prefix, suffix in splits
            for char in ["", *alphabet]
        }
        suggestion = min(
            edits & set(indexed_terms),
            key=lambda edit: (-vocabulary[edit], edit),
            default=None,
        )
        expected.append((term, suggestion, vocabulary.get(suggestion)))

    articles = [
        (1, "u", " ".join(indexed_terms[:20]), " ".join(indexed_terms[20:])),
        (2, "u", "", None),
        (3, None, query_terms[0], None),
    ]
    index = SearchIndex.of(build_documents(make_df(spark, articles, ARTICLES)))
    queries = make_df(spark, enumerate([*query_terms, None, ""]), SEARCH_QUERIES)
    assert_same_rows(spelling_suggestions(index, queries), expected)


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_keyword_ranking_partition_count_scales_with_postings(
    spark, configure, monkeypatch, broadcast_limit
):
    configure({"spark.sql.autoBroadcastJoinThreshold": broadcast_limit})
    monkeypatch.setattr("millrace.operators.search.HELD_ROWS", 50, raising=False)
    articles = [(i, f"u{i}", "Title", f"common rare{i}") for i in range(300)]
    top_keywords = search.keywords(
        SearchIndex.of(build_documents(make_df(spark, articles, ARTICLES))), k=1
    )
    assert set(
        re.findall(
            r"Arguments: hashpartitioning\(.*, (\d+)\),",
            get_physical_plan(top_keywords),
        )
    ) == {"12"}
    assert_same_rows(
        top_keywords.drop("weight"), [(i, 1, f"rare{i}") for i in range(300)]
    )

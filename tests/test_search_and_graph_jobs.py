"""End-to-end tests for the search and graph jobs, from input files to output files."""

import json
import math
from pathlib import Path

import pytest

from millrace.jobs import graphs, search
from millrace.operators import search as keywords
from millrace.operators.indexing import build_documents
from millrace.sources.schemas import ARTICLES, SEARCH_QUERIES
from millrace.sources.search_index import StoredIndex
from tests.support import (
    assert_same_rows,
    make_df,
    collect_tuples,
    write_file,
    write_table,
    read_output_lines,
)

ARTICLE_LINES = [
    "c\trío azul\tun río largo",
    "",
    "only-a-url",
    " b\trío \t",
    "x\tmonte\tun monte",
]
EXTRA_ARTICLE_LINES = ["c\trío azul\tun río largo", "m\tmar\tel río va al mar"]
STREAMED_ARTICLE = (100, "s", "sierra", "monte y monte")


@pytest.fixture
def edges(tmp_path):
    return write_file(
        tmp_path / "edges.tsv", ["a\tb\textra", "a\tc", "b\tc", "c\ta", "c\td", "short"]
    )


@pytest.fixture
def articles(tmp_path):
    return write_file(tmp_path / "articles.tsv.gz", ARTICLE_LINES)


@pytest.fixture
def queries(tmp_path):
    return write_file(tmp_path / "queries.txt", ["", "(((", "RÍO"])


def test_validate_links_reports_stats_and_writes_bad_rows(spark, edges, output):
    report = graphs.validate_links(spark, edges, output)
    assert (report["bad_rows"], report["edges"], report["dangling"]) == (1, 5, 1)
    assert_same_rows(spark.read.parquet(output), [("short", "short", None)])


def test_pagerank_accepts_iterations_and_damping(spark, edges, output):
    assert graphs.pagerank(spark, edges, output, iterations=1, damping=0.5) == {
        "pages": 4,
        "short_lines": 1,
    }
    assert sorted(read_output_lines(output)) == [
        "a\t0.21875",
        "b\t0.21875",
        "c\t0.34375",
        "d\t0.21875",
    ]


def test_converge_pagerank_resumes_from_stored_ranks(spark, edges, tmp_path, output):
    work_dir = str(tmp_path / "work")
    initial = graphs.converge_pagerank(
        spark, edges, work_dir, str(tmp_path / "rough"), tolerance=0.5
    )
    resumed = graphs.converge_pagerank(spark, edges, work_dir, output, tolerance=0.05)
    assert (
        resumed["iterations"] > initial["iterations"]
        and resumed["last_change"] < initial["last_change"]
    )
    assert all(
        snapshot_dir.name.endswith("-0")
        for snapshot_dir in (tmp_path / "work").glob("snapshot-*")
    )


def test_ranks_are_sorted_numerically(spark, tmp_path, output):
    ranks = write_file(
        tmp_path / "ranks", ["small\t9.5E-5", "large\t0.25", "broken\tNaN"]
    )
    report = graphs.sort_ranks(spark, ranks, output)
    assert report == {
        "pages": 2,
        "lines_set_aside": 1,
        "first_lines": ["large\t0.25", "small\t0.000095"],
    }
    assert read_output_lines(output) == report["first_lines"]


def test_stored_index_is_searchable(spark, articles, queries, tmp_path, output):
    index_dir = str(tmp_path / "index")
    assert search.store_documents(spark, articles, index_dir) == {"documents": 3}
    keys = {
        document["URL"]: set(document)
        for document in map(json.loads, read_output_lines(f"{index_dir}/json/batch-0"))
    }
    assert keys["b"] == {"URL", "TITLE", "MODIFIED"} and keys["c"] == {
        *keys["b"],
        "ABSTRACT",
    }
    assert search.build_index(spark, articles, index_dir) == {
        "documents_by_field": {"title": 3, "abstract": 2}
    }
    search.search(spark, index_dir, queries, output)
    assert_same_rows(
        spark.read.parquet(output).select("query_id", "pos", "url"),
        [(3, 1, "b"), (3, 2, "c")],
    )


def test_set_ranks_is_idempotent(spark, articles, tmp_path):
    index_dir = str(tmp_path / "index")
    ranks = write_file(tmp_path / "ranks", ["c\t0.5", "c\t0.5", "z\t0.5"])
    search.store_documents(spark, articles, index_dir)
    assert [
        search.set_ranks(spark, ranks, index_dir)["documents_changed"] for _ in range(2)
    ] == [1, 0]
    stored_ranks = StoredIndex(spark, index_dir).documents().select("url", "page_rank")
    assert_same_rows(stored_ranks, [("c", 0.5), ("b", None), ("x", None)])


def test_ranked_search_reuses_its_index_and_ranks(
    spark, articles, edges, queries, tmp_path, output, monkeypatch
):
    work_dir = str(tmp_path / "work")
    search.search_with_pagerank(
        spark, articles, edges, queries, work_dir, str(tmp_path / "first")
    )
    monkeypatch.delattr("millrace.jobs.search.pagerank")
    monkeypatch.delattr("millrace.sources.search_index.read_articles")
    search.search_with_pagerank(
        spark, articles, edges, queries, work_dir, output, weight=10
    )
    assert_same_rows(
        spark.read.parquet(output).select("pos", "url"), [(1, "c"), (2, "b")]
    )
    with pytest.raises(ValueError, match="other input"):
        search.search_with_pagerank(
            spark,
            articles,
            write_file(tmp_path / "other", ["b\tb"]),
            queries,
            work_dir,
            output,
        )


def test_stored_index_supports_ranked_and_phrase_search(
    spark, articles, queries, tmp_path, output
):
    index_dir = str(tmp_path / "index")
    phrases = write_file(tmp_path / "phrases", ['"azul río"', '"un río'])
    search.build_index(spark, articles, index_dir)
    search.set_ranks(
        spark, write_file(tmp_path / "ranks", ["c\t0.75", "z\t0.25"]), index_dir
    )
    search.search(spark, index_dir, queries, output, by_rank=True)
    boosts = spark.read.parquet(output).selectExpr("pos", "url", "score / text_score")
    assert_same_rows(boosts, [(1, "c", 1 + math.log(1 + 2 * 0.75)), (2, "b", 1.0)])
    search.search_phrases(spark, index_dir, phrases, f"{output}-phrases")
    assert_same_rows(
        spark.read.parquet(f"{output}-phrases").select(
            "query_id", "url", "abstract_tf"
        ),
        [(2, "c", 1)],
    )


def collect_all_hits(spark, index_dir: str) -> list[tuple]:
    match_all_query = make_df(spark, [(1, "río monte mar")], SEARCH_QUERIES)
    return collect_tuples(
        keywords.search(StoredIndex(spark, index_dir).open(), match_all_query).select(
            "url", "title", "score"
        )
    )


@pytest.fixture(scope="module")
def hits_of_one_build(spark, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("one-build")
    lines = [*ARTICLE_LINES, *EXTRA_ARTICLE_LINES, "\t".join(STREAMED_ARTICLE[1:])]
    search.build_index(
        spark, write_file(base_dir / "all", lines), str(base_dir / "index")
    )
    return collect_all_hits(spark, str(base_dir / "index"))


@pytest.mark.parametrize(
    "steps", ["store extend build append", "extend append store build"]
)
def test_incremental_indexing_in_any_order_matches_full_build(
    spark, articles, tmp_path, hits_of_one_build, steps
):
    index_dir = str(tmp_path / "index")
    extra_articles_dir = str(tmp_path / "more")
    write_file(tmp_path / "more" / "export [2] é%.tsv", EXTRA_ARTICLE_LINES)
    streamed_path = write_table(
        tmp_path / "arrivals" / "new.parquet", [STREAMED_ARTICLE], ARTICLES
    )
    jobs = {
        "store": (search.store_documents, articles),
        "extend": (search.extend_index, streamed_path),
        "build": (search.build_index, articles),
        "append": (search.build_index, extra_articles_dir),
    }
    for job, source in map(jobs.get, steps.split()):
        job(spark, source, index_dir)
    assert len(hits_of_one_build) == 6
    assert_same_rows(collect_all_hits(spark, index_dir), hits_of_one_build)


@pytest.mark.parametrize(
    "unfinished", [("fields", "terms"), ("fields", "terms", "postings", "documents")]
)
def test_interrupted_build_recovers_without_data_loss_or_duplicates(
    spark, articles, tmp_path, hits_of_one_build, unfinished
):
    index_dir = str(tmp_path / "index")
    search.build_index(spark, articles, index_dir)
    for table in unfinished:
        (tmp_path / "index" / table / "batch-0-0" / "_SUCCESS").unlink()
    search.build_index(
        spark,
        write_file(
            tmp_path / "more", [*EXTRA_ARTICLE_LINES, "\t".join(STREAMED_ARTICLE[1:])]
        ),
        index_dir,
    )
    search.build_index(spark, articles, index_dir)
    assert_same_rows(collect_all_hits(spark, index_dir), hits_of_one_build)


def test_index_rejects_duplicate_or_null_ids_and_modified_exports(
    spark, articles, tmp_path
):
    index = StoredIndex(spark, str(tmp_path / "index"))
    index.store_export(articles)
    for ids in ([1], [50, 50], [None]):
        with pytest.raises(ValueError, match="an id of its own"):
            index.store_documents(
                build_documents(
                    make_df(spark, [(n, "u", "t", None) for n in ids], ARTICLES)
                )
            )
    with pytest.raises(ValueError, match="has changed"):
        index.store_export(write_file(Path(articles), EXTRA_ARTICLE_LINES))
    assert index.documents().count() == 3


def test_saved_topic_model_assigns_topics_to_new_articles(spark, tmp_path, output):
    articles = write_file(
        tmp_path / "articles",
        [f"u\tt\t{text}" for text in ["mar ola", "roca cima"] * 3],
    )
    model_dir = str(tmp_path / "model")
    assignments_dir = str(tmp_path / "placed")
    search.learn_topics(spark, articles, model_dir, output, topics=2)
    topic_by_word = {
        word: topic for topic, _, word, _ in map(str.split, read_output_lines(output))
    }
    assert topic_by_word["mar"] == topic_by_word["ola"] != topic_by_word["roca"]
    search.place_articles(
        spark,
        model_dir,
        write_file(tmp_path / "new", ["u\tt\tuna roca"]),
        assignments_dir,
    )
    assert read_output_lines(assignments_dir) == [f"1\t{topic_by_word['roca']}"]

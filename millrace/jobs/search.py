"""Search jobs for article exports: TSV files of URL, title and optional abstract.

An index is identified by its directory. Queries are read from a text file, one per line.
"""

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from millrace.jobs.reports import Report, write_parquet
from millrace.models.article_topics import N_TOPICS, TopicModel
from millrace.operators import phrases
from millrace.operators import search as keywords
from millrace.operators.indexing import document_json
from millrace.operators.pagerank import pagerank
from millrace.operators.scoring import BOOSTS, HITS
from millrace.sources.delimited import read_complete_tsv, read_edges, write_tsv
from millrace.sources.folders import (
    bind_work_folder_to_inputs,
    has_success_marker,
    stream_files,
)
from millrace.sources.lines import write_lines
from millrace.sources.schemas import ARTICLES, PAGE_RANKS
from millrace.sources.search_index import StoredIndex, read_articles, read_queries
from millrace.sources.stored import TableSpec
from millrace.streaming import search as streams


def store_documents(spark: SparkSession, articles: str, index: str) -> Report:
    """Add articles to the document store without indexing them, and export them as JSON Lines to <index>/json."""
    stored_index = StoredIndex(spark, index)
    n_written = 0
    stored_index.store_export(articles)
    for batch_id, documents in stored_index.document_batches().items():
        if not has_success_marker(spark, batch_dir := f"{index}/json/batch-{batch_id}"):
            n_written += write_lines(documents.select(document_json()), batch_dir)
    return {"documents": n_written}


def build_index(spark: SparkSession, articles: str, index: str) -> Report:
    """Add article files to a new or existing index, assigning document ids. Already indexed files are skipped."""
    stored_index = StoredIndex(spark, index)
    stored_index.index_export(articles)
    return {
        "documents_by_field": dict(
            stored_index.open().fields.select("field_name", "n_docs").collect()
        )
    }


def extend_index(
    spark: SparkSession, articles: str, index: str, every: str | None = None
) -> Report:
    """Incrementally index Parquet article files as they arrive in a directory. Articles must already have ids."""
    return {
        "last_batch": streams.extend_index(
            stream_files(spark, articles, ARTICLES), index, every
        ).last_batch()
    }


def set_ranks(spark: SparkSession, ranks: str, index: str) -> Report:
    """Update the ranks of stored documents from the pagerank output. This job is idempotent."""
    ranks_df, invalid_df = read_complete_tsv(spark, ranks, PAGE_RANKS)
    max_rank_by_url = ranks_df.groupBy("url").agg(F.max("page_rank").alias("page_rank"))
    return {
        "documents_changed": StoredIndex(spark, index).set_ranks(max_rank_by_url),
        "unusable_lines": invalid_df.count(),
    }


def search(
    spark: SparkSession,
    index: str,
    queries: str,
    output: str,
    k: int = HITS,
    title_boost: float = BOOSTS["title"],
    by_rank: bool = False,
    explain: bool = False,
) -> Report:
    """Run queries against a stored index and write the hits, or their score breakdowns, to Parquet."""
    if by_rank and explain:
        raise ValueError("only text scores can be explained")
    search_fn = (
        keywords.search_ranked
        if by_rank
        else keywords.explain_scores if explain else keywords.search
    )
    results = search_fn(
        StoredIndex(spark, index).open(),
        read_queries(spark, queries),
        {**BOOSTS, "title": title_boost},
        k,
    )
    return {"rows_written": write_parquet(results, output)}


def search_phrases(
    spark: SparkSession, index: str, queries: str, output: str, k: int = HITS
) -> Report:
    """Run each query as a phrase query against a stored index and write the hits to Parquet."""
    hits = phrases.search_phrases(
        StoredIndex(spark, index).open(), read_queries(spark, queries), k=k
    )
    return {"rows_written": write_parquet(hits, output)}


def search_with_pagerank(
    spark: SparkSession,
    articles: str,
    edges: str,
    queries: str,
    work: str,
    output: str,
    k: int = HITS,
    weight: float = 1.0,
) -> Report:
    """Run queries, ranking by text relevance combined with PageRank, and write the hits to Parquet.

    The index and ranks are cached in the work directory and reused by later runs on the same input files.
    """
    bind_work_folder_to_inputs(spark, work, articles, edges)
    index = StoredIndex(spark, f"{work}/index")
    index.index_export(articles)
    ranks = (
        TableSpec(PAGE_RANKS)
        .at(spark, f"{work}/ranks")
        .build_once(lambda: pagerank(read_edges(spark, edges)[0]))
    )
    hits = keywords.search_ranked(
        index.open().with_ranks(ranks), read_queries(spark, queries), k=k, weight=weight
    )
    return {"rows_written": write_parquet(hits, output)}


def learn_topics(
    spark: SparkSession, articles: str, model: str, output: str, topics: int = N_TOPICS
) -> Report:
    """Fit a topic model on the abstracts, save it, and write the top words for each topic."""
    articles_df = read_articles(spark, articles)
    topic_model = TopicModel.fit(articles_df, topics)
    topic_model.save(model)
    return {
        "lines_written": write_tsv(
            topic_model.leading_words(articles_df).orderBy("topic_id", "pos"), output
        )
    }


def place_articles(
    spark: SparkSession, model: str, articles: str, output: str
) -> Report:
    """Write each article's position in the export and the topic assigned to it by a saved model."""
    return {
        "articles": write_tsv(
            TopicModel.load(model).place(read_articles(spark, articles)), output
        )
    }

"""Article indexing and search queries. ``millrace.jobs.search`` runs these against a persistent index."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.models.article_topics import TopicModel
from millrace.operators import phrases, search
from millrace.operators.indexing import SearchIndex, build_documents
from millrace.operators.spelling import spelling_suggestions
from millrace.plans.checkpoints import scratch_path
from millrace.queries.graphs import pagerank
from millrace.sources.folders import spread
from millrace.sources.search_index import StoredIndex
from millrace.sources.tables import read_table, stream_table
from millrace.streaming.search import extend_index


def _read_queries(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "search_queries")


def _open_stored_index(spark: SparkSession, folder: str) -> SearchIndex:
    index = StoredIndex(spark, scratch_path(spark, "index"))
    index.index_documents(build_search_documents(spark, folder))
    return index.open()


def build_search_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Build the searchable documents, each with an indexing timestamp.

    Articles without a URL or title are dropped. Articles that share a URL are not deduplicated.
    """
    return build_documents(read_table(spark, folder, "wiki_articles"))


def build_search_index(spark: SparkSession, folder: str) -> DataFrame:
    """Build the stored index and return its postings with term and field statistics.

    Each row has all the inputs for its term's BM25 score. Titles and abstracts are indexed separately.
    """
    return search.postings_with_statistics(_open_stored_index(spark, folder))


def index_update_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Index the article stream incrementally and return the stored term statistics.

    The result matches indexing all articles in one batch, so the index never needs a rebuild.
    """
    return (
        extend_index(
            stream_table(spark, folder, "wiki_articles"), scratch_path(spark, "index")
        )
        .open()
        .terms
    )


def search_articles(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten articles for each query, with a 5x boost for title matches.

    Queries run against a stored index. Articles are ranked by their highest field score, with ties broken by URL.
    """
    return search.search(
        _open_stored_index(spark, folder), _read_queries(spark, folder)
    )


def search_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten articles for each phrase query, using term positions in the stored index.

    All query terms must appear consecutively within the title or within the abstract.
    """
    return phrases.search_phrases(
        _open_stored_index(spark, folder), read_table(spark, folder, "phrase_queries")
    )


def explain_search_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Break down each hit's score by field and query term.

    This explains the hit's rank. The lower-scoring field is also included.
    """
    return search.explain_scores(
        _open_stored_index(spark, folder), _read_queries(spark, folder)
    )


def search_match_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count all matching articles for each query, including queries with no results."""
    return search.match_counts(
        _open_stored_index(spark, folder), _read_queries(spark, folder)
    )


def search_spelling_suggestions(spark: SparkSession, folder: str) -> DataFrame:
    """Suggest the most common indexed term at edit distance 1 for each out-of-vocabulary query term."""
    return spelling_suggestions(
        _open_stored_index(spark, folder), _read_queries(spark, folder)
    )


def search_log_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """Return the search log's out-of-vocabulary terms, each with a suggestion and the number of searches affected."""
    search_log = read_table(spark, folder, "search_log")
    return spelling_suggestions(
        _open_stored_index(spark, folder), search_log, searches_column="searches"
    )


def article_keywords(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top five terms in each abstract by TF-IDF.

    A term's weight rises with its frequency in the abstract and falls with its document frequency.
    """
    return search.keywords(
        SearchIndex.of(spread(build_search_documents(spark, folder)), ("abstract",))
    )


def upsert_article_ranks(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the link graph's PageRank scores into the stored documents and return the documents.

    A document whose URL is not in the graph gets a score of 0 and has ``ranked`` set to false.
    """
    index = StoredIndex(spark, scratch_path(spark, "index"))
    index.store_documents(build_search_documents(spark, folder))
    index.set_ranks(pagerank(spark, folder))
    rank = F.col("page_rank")
    return index.documents().select(
        "article_id",
        "url",
        "title",
        F.coalesce(rank, F.lit(0.0)).alias("page_rank"),
        rank.isNotNull().alias("ranked"),
    )


def search_with_pagerank(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten articles for each query by text relevance combined with PageRank.

    Every match is rescored, so a page with a high PageRank can reach the top ten despite a low text score.
    """
    index = _open_stored_index(spark, folder).with_ranks(pagerank(spark, folder))
    return search.search_ranked(index, _read_queries(spark, folder))


def search_rank_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each query's top ten results with and without PageRank.

    A null position means that the article appears in only one of the two rankings.
    """
    index = _open_stored_index(spark, folder).with_ranks(pagerank(spark, folder))
    return search.compare_rankings(index, _read_queries(spark, folder))


def article_topics(spark: SparkSession, folder: str) -> DataFrame:
    """Assign the articles to twenty topics learned from their abstracts.

    Topic IDs are arbitrary; use ``TopicModel.leading_words`` to interpret each topic.
    """
    articles = spread(read_table(spark, folder, "wiki_articles"))
    return TopicModel.fit(articles).place(articles)

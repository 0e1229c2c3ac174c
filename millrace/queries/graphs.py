"""Link graph and co-star graph queries. See ``millrace.jobs.graphs`` for the file-based jobs."""

from pyspark.sql import DataFrame, SparkSession

from millrace.operators import costar_graph, links
from millrace.operators import pagerank as ranking
from millrace.operators.co_citations import compute_co_citations
from millrace.operators.components import connected_components
from millrace.operators.indexing import build_documents
from millrace.operators.strong_components import rank_traps
from millrace.operators.triangles import triangle_counts
from millrace.operators.tweets import match_keywords
from millrace.sources.tables import read_table


def _read_links(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "wiki_links")


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return build_documents(read_table(spark, folder, "wiki_articles"))


def link_degrees(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each page's out-degree and in-degree.

    A page without out-links is ``dangling``, and PageRank redistributes its rank across all pages.
    """
    return links.degrees(_read_links(spark, folder))


def link_graph_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Compute summary counts for validating the edge list.

    Run this before ranking: duplicate links, self-links and dangling pages all affect the ranks.
    """
    return links.graph_summary(_read_links(spark, folder))


def missing_link_targets(spark: SparkSession, folder: str) -> DataFrame:
    """Find link targets that have no searchable article.

    The link and source page counts show which missing articles matter most.
    """
    return links.find_missing_targets(
        _read_links(spark, folder), _documents(spark, folder)
    )


def orphan_articles(spark: SparkSession, folder: str) -> DataFrame:
    """Find searchable articles that no other page links to."""
    return links.find_orphan_documents(
        _documents(spark, folder).select("article_id", "url", "title"),
        _read_links(spark, folder),
    )


def co_cited_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Find pairs of pages that are co-cited by at least three pages.

    Co-cited pages tend to be related. Duplicate links from the same source count once.
    """
    return compute_co_citations(_read_links(spark, folder))


def link_components(spark: SparkSession, folder: str) -> DataFrame:
    """Find the connected components of the link graph.

    Links are treated as undirected. Small components often indicate a broken export.
    """
    return connected_components(_read_links(spark, folder))


def link_rank_traps(spark: SparkSession, folder: str) -> DataFrame:
    """Find the strongly connected components and flag those that are PageRank traps (rank sinks).

    A trap has no outgoing links, so its pages accumulate inflated rank.
    """
    return rank_traps(_read_links(spark, folder))


def link_triangles(spark: SparkSession, folder: str) -> DataFrame:
    """Count the triangles that each page belongs to.

    The clustering coefficient is high for pages in densely linked topics and low for hubs and index pages.
    """
    return triangle_counts(_read_links(spark, folder))


def pagerank(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each page's PageRank using ten iterations.

    Every duplicate link and self-link is counted, and the ranks sum to 1.
    """
    return ranking.pagerank(_read_links(spark, folder))


def pagerank_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Rank all pages by descending PageRank.

    Ties are broken by ascending URL.
    """
    return ranking.rank_pages(pagerank(spark, folder))


def pagerank_converged(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each page's PageRank to a tolerance of 0.001.

    Iterates until convergence, since ten iterations can substantially underestimate ranks in closed cycles.
    """
    return ranking.converged_pagerank(_read_links(spark, folder)).ranks


def topic_pagerank(spark: SparkSession, folder: str) -> DataFrame:
    """Compute topic-sensitive PageRank, seeded with the articles that mention earthquakes.

    The random walk starts from and teleports to the seed articles only, so unreachable pages get 0.
    """
    seed_df = match_keywords(read_table(spark, folder, "wiki_articles"), "abstract")
    return ranking.pagerank(_read_links(spark, folder), topic=seed_df)


def costar_pagerank(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each star's centrality in the co-star graph.

    Uses PageRank weighted by co-star counts. Stars with no co-stars have no rank.
    """
    return costar_graph.compute_star_pagerank(read_table(spark, folder, "star_roles"))


def costar_distance(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each star's degrees of separation from the most prolific star.

    Stars that are unreachable through shared movies get null.
    """
    return costar_graph.degrees_of_separation(read_table(spark, folder, "star_roles"))


def costar_communities(spark: SparkSession, folder: str) -> DataFrame:
    """Detect communities of stars who frequently work together.

    Runs ten iterations of label propagation. Each community is identified by its final label, a star's name.
    """
    return costar_graph.communities(read_table(spark, folder, "star_roles"))

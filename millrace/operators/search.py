"""Batch keyword search with BM25."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.functions.arrays import item_counts
from millrace.functions.text import search_terms
from millrace.operators import scoring
from millrace.operators.indexing import SearchIndex
from millrace.operators.scoring import BOOSTS, HITS, top_k_hits
from millrace.plans.checkpoints import checkpoint_with_metrics
from millrace.plans.iteration import HELD_ROWS, estimate_partition_count
from millrace.plans.joins import Lookup, lookup_join
from millrace.plans.ranking import top_per_group


@dataclass(frozen=True)
class Matches:
    """The ``postings`` and term ``weights`` needed to score a batch of queries."""

    postings: DataFrame
    weights: Lookup
    boosts: Mapping[str, float]

    @classmethod
    def of(
        cls,
        index: SearchIndex,
        queries: DataFrame,
        boosts: Mapping[str, float] = BOOSTS,
    ) -> "Matches":
        """Tokenize the queries and look up their terms in the index."""
        term_counts = F.inline(item_counts(search_terms("query_text"))).alias(
            "term", "query_tf"
        )
        terms = Lookup.of(queries.select("query_id", term_counts))
        term_filter = scoring.query_term_filter(terms, boosts)
        weights = Lookup.of(scoring.term_weights(index, terms.rows, term_filter))
        return cls(
            index.postings.filter(term_filter).drop("positions"), weights, boosts
        )

    def contributions(self, hits: DataFrame | None = None) -> DataFrame:
        """Return one row per query, document, field and matching term, with its ``contribution`` to the score.

        If ``hits`` (rows of ``query_id`` and ``article_id``) is given, the postings are restricted to those first.
        """
        postings = self.postings
        join_keys = ["field_name", "term"]
        if hits is not None:
            postings = Lookup.of(hits).join_to_even(postings, ["article_id"])
            join_keys = ["query_id", *join_keys]
        contribution = (
            scoring.lookup_by_field(self.boosts)
            * F.col("query_tf")
            * F.col("idf")
            * scoring.tf_saturation()
        )
        return self.weights.join_to(postings, join_keys).withColumn(
            "contribution", contribution
        )

    def text_scores(self) -> DataFrame:
        """Return every matching document for each query, with its highest field score as ``text_score``.

        A document's postings are stored in one file, so its sums are almost fully aggregated before the shuffle.
        """
        field_scores = [
            F.sum(F.when(F.col("field_name") == name, F.col("contribution")))
            for name in self.boosts
        ]
        max_field_score = F.array_max(F.array(*field_scores)).alias("text_score")
        return (
            self.contributions().groupBy("query_id", "article_id").agg(max_field_score)
        )

    def text_hits(self, documents: DataFrame, k: int) -> DataFrame:
        """Return the top ``k`` documents per query, using the text score as ``score``."""
        scored = self.text_scores().withColumnRenamed("text_score", "score")
        return top_k_hits(scored, documents, k, self.weights.is_small)

    def rescored(self, documents: DataFrame, weight: float) -> DataFrame:
        """Return ``text_scores`` with each document's ``page_rank`` and the combined ``score``."""
        importance = F.log1p(F.col("ranked_pages") * F.col("page_rank")).alias(
            "importance"
        )
        ranks = Lookup.of(
            documents.select("article_id", "page_rank", importance).dropna()
        )
        ranked = ranks.join_to_even(self.text_scores(), ["article_id"], "left").fillna(
            0.0, ["page_rank", "importance"]
        )
        return ranked.withColumn(
            "score", F.col("text_score") * (1 + weight * F.col("importance"))
        )


def postings_with_statistics(index: SearchIndex) -> DataFrame:
    """Return each posting with its scoring statistics: the term's ``df`` and the field's ``n_docs`` and ``avg_dl``."""
    postings = lookup_join(
        index.postings.drop("positions"),
        index.terms.drop("total_tf"),
        ["field_name", "term"],
    )
    return scoring.with_field_statistics(postings, index)


def search(
    index: SearchIndex,
    queries: DataFrame,
    boosts: Mapping[str, float] = BOOSTS,
    k: int = HITS,
) -> DataFrame:
    """Return the top ``k`` documents for each query, among those containing any of its terms.

    A query with no indexed terms returns no hits.
    """
    documents = index.documents.select("article_id", "title", "url", "abstract")
    hits = Matches.of(index, queries, boosts).text_hits(documents, k)
    return hits.select("query_id", "pos", *documents.columns, "score")


def explain_scores(
    index: SearchIndex,
    queries: DataFrame,
    boosts: Mapping[str, float] = BOOSTS,
    k: int = HITS,
) -> DataFrame:
    """Return the contribution of each field and term to every ``search`` hit, with the hit's ``pos``."""
    matches = Matches.of(index, queries, boosts)
    hits = matches.text_hits(index.documents.select("article_id", "url"), k).select(
        "query_id", "pos", "article_id"
    )
    detail_columns = (
        "field_name",
        "term",
        "query_tf",
        "tf",
        "dl",
        "df",
        "idf",
        "contribution",
    )
    return matches.contributions(hits).select(*hits.columns, *detail_columns)


def search_ranked(
    index: SearchIndex,
    queries: DataFrame,
    boosts: Mapping[str, float] = BOOSTS,
    k: int = HITS,
    weight: float = 1.0,
) -> DataFrame:
    """Run a keyword search like ``search``, boosting scores by the PageRank stored in the index.

    The score is ``text_score * (1 + weight * ln(1 + ranked_pages * page_rank))``. Every match is rescored
    before top-k selection. A document without a PageRank keeps its text score.
    """
    matches = Matches.of(index, queries, boosts)
    documents = index.documents.select("article_id", "url", "title")
    hits = top_k_hits(
        matches.rescored(index.documents, weight),
        documents,
        k,
        matches.weights.is_small,
    )
    return hits.select(
        "query_id", "pos", *documents.columns, "text_score", "page_rank", "score"
    )


def compare_rankings(
    index: SearchIndex,
    queries: DataFrame,
    boosts: Mapping[str, float] = BOOSTS,
    k: int = HITS,
    weight: float = 1.0,
) -> DataFrame:
    """Return each hit's position in ``search`` (``pos_text``) and ``search_ranked`` (``pos_ranked``), null if absent."""
    matches = Matches.of(index, queries, boosts)
    documents = index.documents.select("article_id", "url")
    scores = F.posexplode(F.array("text_score", "score")).alias("listing", "score")
    unpivoted = matches.rescored(index.documents, weight).select(
        "query_id", "article_id", scores
    )
    position_columns = [
        F.max(F.when(F.col("listing") == ranking_id, F.col("pos"))).alias(name)
        for ranking_id, name in enumerate(("pos_text", "pos_ranked"))
    ]
    hits = top_k_hits(
        unpivoted, documents, k, matches.weights.is_small, ["query_id", "listing"]
    )
    return hits.groupBy("query_id", "article_id", "url").agg(*position_columns)


def match_counts(index: SearchIndex, queries: DataFrame) -> DataFrame:
    """Count the total ``matches`` and the ``title_matches`` per query, including queries with no hits."""
    in_title = F.bool_or(F.col("field_name") == "title").alias("in_title")
    matches = (
        Matches.of(index, queries)
        .contributions()
        .groupBy("query_id", "article_id")
        .agg(in_title)
    )
    return (
        matches.unionByName(queries.select("query_id"), allowMissingColumns=True)
        .groupBy("query_id")
        .agg(
            F.count("article_id").alias("matches"),
            F.count_if("in_title").alias("title_matches"),
        )
    )


def keywords(index: SearchIndex, field: str = "abstract", k: int = 5) -> DataFrame:
    """Return each document's top ``k`` terms in a field by TF-IDF ``weight``.

    All postings are sorted, so the partition count is based on their row count, not the far smaller file size.
    """
    field_filter = F.col("field_name") == field
    terms, metrics = checkpoint_with_metrics(
        index.terms.filter(field_filter), postings=F.sum("df")
    )
    num_partitions = estimate_partition_count(
        terms.sparkSession, metrics["postings"] or 0, HELD_ROWS
    )
    term_idfs = scoring.with_field_statistics(terms, index).select(
        "term", scoring.idf().alias("idf")
    )
    postings = index.postings.filter(field_filter).select("term", "article_id", "tf")
    weighted = (
        lookup_join(postings, term_idfs, ["term"], partitions=num_partitions)
        .select("article_id", "term", (F.col("tf") * F.col("idf")).alias("weight"))
        .repartition(num_partitions, "article_id")
    )
    top_terms = top_per_group(
        weighted, ["article_id"], [scoring.quantize_score("weight").desc(), "term"], k
    )
    return top_terms.select("article_id", "pos", "term", "weight")

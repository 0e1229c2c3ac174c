"""BM25 components and top-k selection shared by keyword and phrase search.

See Robertson and Zaragoza, "The Probabilistic Relevance Framework: BM25 and Beyond", 2009.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.operators.indexing import SearchIndex
from millrace.plans.checkpoints import checkpoint
from millrace.plans.joins import Lookup, lookup_join
from millrace.plans.ranking import top_per_group

# BM25 term saturation and length normalisation, default field boosts, and default number of hits per query.
K1 = 1.2
B = 0.75
BOOSTS = {"title": 5.0, "abstract": 1.0}
HITS = 10

# Compare scores at this precision so that floating-point summation order cannot decide a tie.
_SCORE_DECIMALS = 6


def idf() -> Column:
    """Compute the inverse document frequency of a term found in ``df`` of ``n_docs`` documents."""
    return F.log1p((F.col("n_docs") - F.col("df") + 0.5) / (F.col("df") + 0.5))


def tf_saturation() -> Column:
    """Compute the BM25 term frequency component from ``tf``, field length ``dl`` and mean length ``avg_dl``."""
    tf = F.col("tf")
    return tf * (K1 + 1) / (tf + K1 * (1 - B + B * F.col("dl") / F.col("avg_dl")))


def lookup_by_field(values: Mapping[str, float]) -> Column:
    """Look up each row's ``field_name`` in ``values``."""
    field_map = F.create_map(
        *[F.lit(item) for entry in values.items() for item in entry]
    )
    return field_map.cast("map<string,double>")[F.col("field_name")]


def with_field_statistics(df: DataFrame, index: SearchIndex) -> DataFrame:
    """Add the ``n_docs`` and ``avg_dl`` of each row's field."""
    fields = index.fields.collect()  # One row per indexed field.
    return df.withColumns(
        {
            "n_docs": lookup_by_field(
                {field.field_name: field.n_docs for field in fields}
            ).cast("long"),
            "avg_dl": lookup_by_field(
                {field.field_name: field.total_dl / field.n_docs for field in fields}
            ),
        }
    )


def query_term_filter(query_terms: Lookup, boosts: Mapping[str, float]) -> Column:
    """Build a Parquet pushdown filter on field and, if the terms are small enough to broadcast, on ``term``."""
    field_filter = F.col("field_name").isin(*boosts)
    if not query_terms.is_small:
        return field_filter
    terms = sorted({row.term for row in query_terms.rows.select("term").collect()})
    # One SQL expression is much faster to build than thousands of literals, and terms cannot contain quotes.
    return field_filter & F.expr("term IN ('{}')".format("', '".join(terms)))


def quantize_score(score_column: str) -> Column:
    """Convert a score to a fixed-point integer for comparison."""
    # Spark's built-in rounding converts to a decimal, which would cost more than computing the score.
    return F.floor(F.col(score_column) * 10**_SCORE_DECIMALS + 0.5)


def top_k_hits(
    scored: DataFrame,
    documents: DataFrame,
    k: int,
    can_broadcast: bool,
    group_keys: Sequence[str] = ("query_id",),
) -> DataFrame:
    """Return the top ``k`` rows by ``score`` in each group, with ``pos`` and the columns of ``documents``.

    Ties are broken by URL, but URLs are fetched only for candidates that reach their group's k-th score.
    Set ``can_broadcast`` if the queries have been measured to fit in a broadcast; candidates are then selected
    without another shuffle of the scored rows.
    """
    scored = scored.withColumn("_points", quantize_score("score"))
    if not can_broadcast:
        scored = checkpoint(scored)
    top_scores = top_per_group(
        scored.select(*group_keys, "_points"), group_keys, [F.desc("_points")], k
    )
    thresholds = Lookup(
        top_scores.groupBy(*group_keys).agg(F.min("_points").alias("_bar")),
        is_small=can_broadcast,
    )
    # Recomputed floating-point sums may differ in the last bit, so lower the threshold by one unit.
    candidates = thresholds.join_to(scored, group_keys).filter(
        F.col("_points") >= F.col("_bar") - 1
    )
    enriched = Lookup.of(candidates).join_to_even(documents, ["article_id"])
    return top_per_group(
        enriched, group_keys, [F.desc("_points"), "url", "article_id"], k
    ).drop("_points", "_bar")


def term_weights(
    index: SearchIndex, query_terms: DataFrame, term_filter: Column
) -> DataFrame:
    """Return one row per query term and field containing it, with ``df``, ``idf`` and the field statistics."""
    matched_terms = lookup_join(
        query_terms, index.terms.filter(term_filter).drop("total_tf"), ["term"]
    )
    return with_field_statistics(matched_terms, index).withColumn("idf", idf())

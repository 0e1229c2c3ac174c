"""Spelling suggestions for query terms, drawn from the index vocabulary."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions.text import search_terms
from millrace.operators.indexing import SearchIndex
from millrace.plans.checkpoints import checkpoint
from millrace.plans.joins import lookup_join


def _split_halves(term: Column, length: Column) -> Column:
    """Explode a term into a prefix and a suffix, sized as the two halves of a term of the given ``length``."""
    prefix_length = F.shiftright(length, 1)
    halves = F.array(F.left(term, prefix_length), F.right(term, length - prefix_length))
    return F.posexplode(halves).alias("side", "half")


def spelling_suggestions(
    index: SearchIndex, queries: DataFrame, searches_column: str | None = None
) -> DataFrame:
    """Return each out-of-vocabulary query ``term`` with a ``suggestion`` at edit distance 1, or null.

    Selects the suggestion with the most ``occurrences``, breaking ties lexicographically. A single edit leaves
    one half of a term intact, so only indexed terms that share a half are compared. If ``searches_column``
    is set, that column holds the number of queries containing the term.
    """
    vocabulary = checkpoint(
        index.terms.groupBy("term").agg(F.sum("total_tf").alias("occurrences"))
    )
    query_terms = queries.select(
        F.explode(F.array_distinct(search_terms("query_text"))).alias("term")
    )
    query_terms = query_terms.groupBy("term").count()
    query_terms = (
        query_terms.toDF("term", searches_column)
        if searches_column
        else query_terms.select("term")
    )
    unknown_terms = checkpoint(
        query_terms.join(vocabulary.hint("merge"), "term", "left_anti")
    )

    term = F.col("term")
    suggestion = F.col("suggestion")
    length = F.col("length")
    term_halves = unknown_terms.select(term, F.length(term).alias("length")).select(
        "*", _split_halves(term, length)
    )
    candidate_halves = (
        vocabulary.withColumnRenamed("term", "suggestion")
        .withColumn(
            "length",
            F.explode(F.sequence(F.length(suggestion) - 1, F.length(suggestion) + 1)),
        )
        .select("*", _split_halves(suggestion, length))
    )
    best_suggestions = (
        lookup_join(candidate_halves, term_halves, ["length", "side", "half"])
        .filter(F.levenshtein(term, suggestion, 1) == 1)
        .groupBy(term)
        .agg(
            F.min(F.struct(-F.col("occurrences"), suggestion))["suggestion"].alias(
                "suggestion"
            ),
            F.max("occurrences").alias("occurrences"),
        )
    )
    return unknown_terms.join(best_suggestions.hint("merge"), "term", "left")

"""Batch phrase search over positional postings."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions.arrays import materialize_column, let
from millrace.operators import scoring
from millrace.operators.indexing import SearchIndex, term_positions
from millrace.operators.scoring import BOOSTS, HITS, top_k_hits
from millrace.plans.checkpoints import checkpoint
from millrace.plans.iteration import estimate_partition_count
from millrace.plans.joins import Lookup

_DOCUMENT_FIELD_KEYS = ["article_id", "field_name"]
# Target number of posting and candidate rows per task: about 100 MB including positions and terms.
_ROWS_PER_TASK = 500_000


def _intersect_arrays(arrays: Column) -> Column:
    return F.aggregate(F.slice(arrays, 2, F.size(arrays)), arrays[0], F.array_intersect)


def _phrases(index: SearchIndex, terms: DataFrame, term_filter: Column) -> Lookup:
    """Return a row per phrase and field that indexes all its ``terms``, with its ``idf`` and ``rarest`` term.

    ``candidates`` is the document frequency of the rarest term in that field.
    """
    query_tf = F.size("offsets")
    return Lookup.of(
        scoring.term_weights(index, terms, term_filter)
        .groupBy("query_id", "field_name", "length", "avg_dl")
        .agg(
            F.sum(query_tf).alias("known"),
            F.sum(query_tf * F.col("idf")).alias("idf"),
            F.min_by("term", "df").alias("rarest"),
            F.min("df").alias("candidates"),
            F.collect_list(F.struct("term", "offsets")).alias("terms"),
        )
        .filter(F.col("known") == F.col("length"))
    )


def _estimate_partitions(term_stats: DataFrame, phrases: Lookup) -> int:
    """Estimate the partition count from the posting and candidate counts in the index statistics."""
    row_count = (
        term_stats.select("df")
        .union(phrases.rows.select("candidates"))
        .agg(F.sum("df"))
        .first()[0]
    )
    return estimate_partition_count(
        term_stats.sparkSession, row_count or 0, _ROWS_PER_TASK
    )


def _fields(postings: DataFrame, num_partitions: int) -> DataFrame:
    """Group postings into one row per document field, with its ``dl`` and a ``positions`` map keyed by term.

    Null ids and ids with duplicate postings for a term do not identify a unique document and are dropped.
    """
    return (
        postings.filter(F.col("article_id").isNotNull())
        .repartition(num_partitions, *_DOCUMENT_FIELD_KEYS)
        .groupBy(*_DOCUMENT_FIELD_KEYS, "dl")
        .agg(F.collect_list(F.struct("term", "positions")).alias("entries"))
        .filter(F.size(F.array_distinct("entries.term")) == F.size("entries"))
        .select(
            *_DOCUMENT_FIELD_KEYS,
            "dl",
            F.map_from_entries("entries").alias("positions"),
        )
    )


def _find_candidates(
    postings: DataFrame, phrases: Lookup, num_partitions: int
) -> DataFrame:
    """Join each phrase to the document fields (see ``_fields``) that contain its rarest term.

    A stop word's postings are shuffled only once, however many phrases contain it.
    """
    fields = _fields(postings, num_partitions)
    keys = ["field_name", "rarest"]
    if phrases.is_small:
        return phrases.join_to(
            fields.withColumn("rarest", F.explode(F.map_keys("positions"))), keys
        )
    # Shuffling by term would duplicate a field for each of its terms, so shuffle phrases by document field instead.
    anchors = postings.select(*_DOCUMENT_FIELD_KEYS, F.col("term").alias("rarest"))
    pairs = phrases.join_to(anchors, keys, partitions=num_partitions).repartition(
        num_partitions, *_DOCUMENT_FIELD_KEYS
    )
    return pairs.join(fields.hint("merge"), _DOCUMENT_FIELD_KEYS)


def _count_phrase_occurrences(
    postings: DataFrame, phrases: Lookup, num_partitions: int
) -> DataFrame:
    """Compute the ``tf`` of each phrase in every document field that contains it.

    Each term yields a set of candidate start positions; the matches are the intersection of those sets.
    """
    positions = F.col("positions")

    def start_positions(entry: Column) -> Column:
        return F.transform(
            entry.offsets,
            lambda offset: F.transform(positions[entry.term], lambda pos: pos - offset),
        )

    has_all_terms = F.forall("terms", lambda entry: positions[entry.term].isNotNull())
    tf = F.when(
        has_all_terms,
        F.size(
            let(F.flatten(F.transform("terms", start_positions)), _intersect_arrays)
        ),
    ).cast("long")
    return (
        _find_candidates(postings, phrases, num_partitions)
        .withColumn("tf", materialize_column(tf))
        .filter(F.col("tf") > 0)
    )


def search_phrases(
    index: SearchIndex,
    queries: DataFrame,
    boosts: Mapping[str, float] = BOOSTS,
    k: int = HITS,
) -> DataFrame:
    """Return the top ``k`` documents matching each query as an exact phrase, with occurrence counts per field.

    Quotes and punctuation only separate terms. Overlapping occurrences all count, and a phrase never spans fields.
    A phrase is scored as a single term whose IDF is the sum of its terms' IDFs.
    """
    query_positions = term_positions(
        queries.select("query_id", "query_text"), "query_text"
    )
    terms = Lookup.of(
        query_positions.withColumnsRenamed({"dl": "length", "positions": "offsets"})
    )
    term_filter = scoring.query_term_filter(terms, boosts)
    phrases = _phrases(index, terms.rows, term_filter)
    counts = {
        f"{name}_tf": F.sum(
            F.when(F.col("field_name") == name, F.col("tf")).otherwise(0)
        )
        for name in boosts
    }
    score = F.max(
        scoring.lookup_by_field(boosts) * F.col("idf") * scoring.tf_saturation()
    ).alias("score")
    scored = (
        _count_phrase_occurrences(
            index.postings.filter(term_filter),
            phrases,
            _estimate_partitions(index.terms.filter(term_filter), phrases),
        )
        .groupBy("query_id", "article_id")
        .agg(score, *[count.alias(name) for name, count in counts.items()])
    )
    documents = index.documents.select("article_id", "url", "title")
    # Checkpoint the scores because they are read twice. ``top_k_hits`` does this itself for large query batches.
    hits = top_k_hits(
        checkpoint(scored) if phrases.is_small else scored,
        documents,
        k,
        phrases.is_small,
    )
    return hits.select("query_id", "pos", *documents.columns, *counts, "score")

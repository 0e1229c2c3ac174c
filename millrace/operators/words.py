"""Build, merge and rank count tables, which consist of key columns and a ``cnt`` column."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions.fields import split_fields
from millrace.functions.text import extract_letter_tokens, space_tokens
from millrace.plans.checkpoints import checkpoint_with_metrics
from millrace.plans.ranking import Order, first_rows, number_rows


def _count_by_key(df: DataFrame) -> DataFrame:
    """Count rows grouped by all columns. Partial aggregation before the shuffle prevents skew from frequent keys."""
    return df.groupBy(*df.columns).agg(F.count("*").alias("cnt"))


def word_counts(df: DataFrame, column: Column | str) -> DataFrame:
    """Return ``word`` and ``cnt`` for the lowercased alphabetic tokens in a text column."""
    tokens = df.select(F.explode(extract_letter_tokens(column)).alias("run"))
    return _count_by_key(tokens.select(F.lower("run").alias("word")))


def space_token_counts(
    df: DataFrame, column: str, keep_trailing: bool = True
) -> DataFrame:
    """Return ``token`` and ``cnt`` for raw space-delimited tokens, including empty tokens.

    If ``keep_trailing`` is false, trailing spaces do not produce empty tokens.
    """
    tokens = space_tokens(column) if keep_trailing else split_fields(F.col(column), " ")
    return _count_by_key(df.select(F.explode(tokens).alias("token")))


def merge_counts(*tables: DataFrame) -> DataFrame:
    """Sum count tables that have the same key columns, dropping rows with a null key or count."""
    combined = reduce(DataFrame.unionByName, tables).dropna()
    return combined.groupBy(*combined.drop("cnt").columns).agg(
        F.sum("cnt").alias("cnt")
    )


def count_order(*keys: str, ascending: bool = False) -> Order:
    """Return a sort order by count, descending by default. Ties are always broken by ascending key."""
    return [F.asc("cnt") if ascending else F.desc("cnt"), *keys]


def rank_by_count(counts: DataFrame, *keys: str) -> DataFrame:
    """Add ``pos``, the row number in descending count order."""
    return number_rows(counts, count_order(*keys))


def rank_by_key(counts: DataFrame, *keys: str) -> DataFrame:
    """Add ``pos``, the row number in key order."""
    return number_rows(counts, keys)


def with_totals(counts: DataFrame) -> tuple[DataFrame, dict[str, int]]:
    """Checkpoint the counts and return them with their ``total`` and the number of ``distinct`` keys."""
    return checkpoint_with_metrics(
        counts, total=F.coalesce(F.sum("cnt"), F.lit(0)), distinct=F.count("*")
    )


def top_words(
    counts: DataFrame, k: int | None = None, ascending: bool = False
) -> DataFrame:
    """Return the first ``k`` words by count (all if ``k`` is None), with the corpus and vocabulary sizes."""
    counts, totals = with_totals(counts)
    order_by = count_order("word", ascending=ascending)
    return number_rows(first_rows(counts, order_by, k), order_by).select(
        F.col("pos").cast("int"),
        "word",
        "cnt",
        F.lit(totals["total"]).cast("long").alias("total_words"),
        F.lit(totals["distinct"]).cast("long").alias("distinct_words"),
    )

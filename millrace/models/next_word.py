"""Next-word prediction from bigram counts. The model is a DataFrame."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.operators.ngrams import next_word_counts
from millrace.operators.words import count_order
from millrace.plans.checkpoints import checkpoint
from millrace.plans.ranking import top_per_group


def get_top_next_words(texts: DataFrame, text_col: str, k: int = 3) -> DataFrame:
    """Return the ``k`` most frequent next words for each word, with their unsmoothed ``probability``."""
    bigrams = checkpoint(
        next_word_counts(texts, text_col).filter(F.col("next_word").isNotNull())
    )
    totals = bigrams.groupBy("word").agg(F.sum("cnt").alias("total"))
    return (
        top_per_group(bigrams, ["word"], count_order("next_word"), k)
        .join(totals, "word")
        .select(
            "word",
            "pos",
            "next_word",
            "cnt",
            (F.col("cnt") / F.col("total")).alias("probability"),
        )
    )

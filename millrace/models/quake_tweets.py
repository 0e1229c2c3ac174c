"""Classify earthquake tweets by their context words, to detect those that contain no keyword."""

from dataclasses import dataclass

from pyspark.ml.classification import NaiveBayes, NaiveBayesModel
from pyspark.ml.feature import HashingTF
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.functions.text import contains_any_keyword, words
from millrace.models.classification import (
    positive_class_probability,
    ensure_both_labels,
)
from millrace.operators.tweets import QUAKE_KEYWORDS, record_text

_N_HASHED_FEATURES = 2**16


def split_tweets(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split records with non-null ``text`` into training and holdout sets with a ``has_keyword`` label.

    Every fifth second of the minute is held out.
    """
    tweets = (
        records.withColumn("text", record_text())
        .filter(F.col("text").isNotNull())
        .withColumn("has_keyword", contains_any_keyword("text", QUAKE_KEYWORDS))
    )
    is_held_out = F.second("event_ts") % 5 == 0
    return tweets.filter(~is_held_out), tweets.filter(is_held_out)


def _with_features(tweets: DataFrame) -> DataFrame:
    all_words = words(F.coalesce("text", F.lit("")))
    context_words = F.filter(
        all_words, lambda word: ~contains_any_keyword(word, QUAKE_KEYWORDS)
    )
    hasher = HashingTF(
        inputCol="words",
        outputCol="features",
        numFeatures=_N_HASHED_FEATURES,
        binary=True,
    )
    return hasher.transform(tweets.withColumn("words", context_words))


@dataclass(frozen=True)
class QuakeTweetModel:
    """Naive Bayes on hashed words. Fits in one pass, and the model size is independent of the vocabulary size."""

    classifier: NaiveBayesModel

    @classmethod
    def fit(cls, tweets: DataFrame) -> "QuakeTweetModel":
        """Fit on the ``has_keyword`` label, using only the words in ``text`` that contain no keyword as features."""
        labelled = ensure_both_labels(
            tweets.select("text", F.col("has_keyword").cast("double").alias("label"))
        )
        return cls(NaiveBayes(smoothing=0.1).fit(_with_features(labelled)))

    def score(self, tweets: DataFrame) -> DataFrame:
        """Add the predicted probability ``p_quake``. Requires a ``text`` column."""
        scored = self.classifier.transform(_with_features(tweets))
        return scored.select(
            *tweets.columns, positive_class_probability().alias("p_quake")
        )

    def save(self, path: str) -> None:
        """Save the model to a new directory."""
        self.classifier.save(path)

    @classmethod
    def load(cls, path: str) -> "QuakeTweetModel":
        """Load a saved model."""
        return cls(NaiveBayesModel.load(path))

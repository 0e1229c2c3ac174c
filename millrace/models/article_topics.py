"""Cluster articles into topics using spherical k-means on the TF-IDF vectors of their abstracts.

Words are hashed into a fixed number of features, so rare words are retained and the model size is independent of
the vocabulary size.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IDF, ElementwiseProduct, HashingTF
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.functions.arrays import item_counts
from millrace.functions.text import has_word, words
from millrace.plans.checkpoints import checkpoint, checkpoint_with_metrics
from millrace.plans.joins import lookup_join
from millrace.plans.ranking import top_per_group

N_TOPICS = 20
N_HASHED_FEATURES = 2**16


def _with_words(articles: DataFrame) -> DataFrame:
    return articles.filter(has_word("abstract")).select(
        "article_id", words("abstract").alias("words")
    )


@dataclass(frozen=True)
class TopicModel:
    """A pipeline holding IDF weights and topic centroids. It has no stages if there were no abstracts to fit on."""

    fitted: PipelineModel

    @classmethod
    def fit(
        cls,
        articles: DataFrame,
        topics: int = N_TOPICS,
        iterations: int = 10,
        seed: int = 1,
    ) -> "TopicModel":
        """Fit up to ``topics`` clusters using every word in the abstracts."""
        hasher = HashingTF(
            inputCol="words", outputCol="counts", numFeatures=N_HASHED_FEATURES
        )
        term_counts, metrics = checkpoint_with_metrics(
            hasher.transform(_with_words(articles)).select("counts"),
            articles=F.count("*"),
        )
        if not metrics["articles"]:
            return cls(PipelineModel([]))
        # Spark assigns an IDF of 0 to words found in every article. Add an offset to avoid zero vectors,
        # for which cosine distance is undefined.
        idf = IDF(inputCol="counts").fit(term_counts).idf.toArray() + np.log1p(
            1 / metrics["articles"]
        )
        idf_scaler = ElementwiseProduct(
            scalingVec=idf, inputCol="counts", outputCol="features"
        )
        kmeans = KMeans(
            k=topics,
            distanceMeasure="cosine",
            maxIter=iterations,
            seed=seed,
            predictionCol="topic_id",
        )
        return cls(
            PipelineModel(
                [hasher, idf_scaler, kmeans.fit(idf_scaler.transform(term_counts))]
            )
        )

    def place(self, articles: DataFrame) -> DataFrame:
        """Assign a ``topic_id`` to each article whose abstract contains at least one word."""
        return self._with_topic(articles).select("article_id", "topic_id")

    def leading_words(self, articles: DataFrame, k: int = 10) -> DataFrame:
        """Return the top ``k`` words per topic by ``weight``, their length-normalised TF-IDF summed over its abstracts."""
        clustered = self._with_topic(articles)
        n_articles = _with_words(articles).count()
        term_stats = checkpoint(
            clustered.select(
                "topic_id",
                F.size("words").alias("length"),
                F.inline(item_counts(F.col("words"))),
            )
            .groupBy("topic_id", F.col("item").alias("word"))
            .agg(
                F.sum(F.col("cnt") / F.col("length")).alias("share"),
                F.count("*").alias("holders"),
            )
        )
        idf = term_stats.groupBy("word").agg(
            F.ln((n_articles + 1) / F.sum("holders")).alias("rarity")
        )
        weighted = lookup_join(term_stats, idf, ["word"]).withColumn(
            "weight", F.col("share") * F.col("rarity")
        )
        top_words = top_per_group(weighted, ["topic_id"], [F.desc("weight"), "word"], k)
        return top_words.select("topic_id", "pos", "word", "weight")

    def _with_topic(self, articles: DataFrame) -> DataFrame:
        tokenized = _with_words(articles)
        return (
            self.fitted.transform(tokenized)
            if self.fitted.stages
            else tokenized.withColumn("topic_id", F.lit(0))
        )

    def save(self, path: str) -> None:
        """Save the model to a new directory."""
        self.fitted.save(path)

    @classmethod
    def load(cls, path: str) -> "TopicModel":
        """Load a saved model."""
        return cls(PipelineModel.load(path))

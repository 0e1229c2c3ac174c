"""Predict a theatrical movie's score from its cast."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.titles import title_key
from millrace.operators.costars import count_cast_credits
from millrace.operators.credits import filter_by_title_type
from millrace.plans.checkpoints import checkpoint, checkpoint_with_metrics
from millrace.plans.joins import Lookup, lookup_join

LOWEST_SCORE = 1.0
HIGHEST_SCORE = 10.0

# Each star's prior is this share of an average movie, which shrinks the effects of stars with few roles towards zero.
_PRIOR_WEIGHT = 0.1
_STAR_STATS_SCHEMA = "star string, total_share double, total_surplus double"
_REGRESSION_SCHEMA = "mean_score double, intercept double, slope double"


def split_movies(ratings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Compute the mean ``score`` per rated theatrical ``movie`` and split into training and holdout sets.

    Every fifth year is held out.
    """
    movies = (
        filter_by_title_type(ratings)
        .filter(F.col("score").isNotNull())
        .groupBy(title_key().alias("movie"))
        .agg(F.avg("score").alias("score"))
    )
    is_held_out = (F.col("movie.title_year") % 5).eqNullSafe(0)
    return movies.filter(~is_held_out), movies.filter(is_held_out)


def compute_cast_shares(credits: DataFrame) -> DataFrame:
    """Return one row per ``movie`` and ``star``, with ``share`` equal to 1 / cast size."""
    cast = checkpoint(count_cast_credits(credits).drop("credits"))
    return lookup_join(
        cast, cast.groupBy("movie").agg((1 / F.count("*")).alias("share")), ["movie"]
    )


@dataclass(frozen=True)
class CastModel:
    """Linear regression of a movie's score on the mean effect of its stars.

    A star's effect is the smoothed, weighted mean deviation of their movies' scores from the global mean.
    Per-star statistics are stored in a distributed table, so the model scales to any number of stars.
    """

    stars: Lookup
    mean_score: float
    intercept: float
    slope: float

    @classmethod
    def fit(cls, movies: DataFrame, shares: DataFrame) -> "CastModel":
        """Fit on scored movies and the output of ``compute_cast_shares``.

        The regression uses leave-one-out effects to avoid target leakage: a movie's own score is not
        available at prediction time.
        """
        movies, metrics = checkpoint_with_metrics(movies, mean=F.avg("score"))
        mean = (
            (LOWEST_SCORE + HIGHEST_SCORE) / 2
            if metrics["mean"] is None
            else metrics["mean"]
        )
        roles = lookup_join(shares, movies, ["movie"]).withColumn(
            "surplus", F.col("share") * (F.col("score") - mean)
        )
        star_stats = Lookup.of(
            roles.groupBy("star").agg(
                F.sum("share").alias("total_share"),
                F.sum("surplus").alias("total_surplus"),
            )
        )
        effect = (F.col("total_surplus") - F.col("surplus")) / (
            F.col("total_share") - F.col("share") + _PRIOR_WEIGHT
        )
        intercept, slope = (
            star_stats.join_to(roles, ["star"])
            .groupBy("movie", "score")
            .agg(F.sum(F.col("share") * effect).alias("effect"))
            .agg(F.regr_intercept("score", "effect"), F.regr_slope("score", "effect"))
            .first()
        )
        return (
            cls(star_stats, mean, mean, 0.0)
            if slope is None
            else cls(star_stats, mean, intercept, slope)
        )

    def predict(self, movies: DataFrame, shares: DataFrame) -> DataFrame:
        """Add a ``predicted`` score to each ``movie``. Unknown stars and missing casts are treated as average."""
        effect = F.col("total_surplus") / (F.col("total_share") + _PRIOR_WEIGHT)
        known_roles = self.stars.join_to(shares, ["star"])
        effects = known_roles.groupBy("movie").agg(
            F.sum(F.col("share") * effect).alias("effect")
        )
        raw_prediction = self.intercept + self.slope * F.coalesce("effect", F.lit(0.0))
        predicted = F.least(
            F.greatest(raw_prediction, F.lit(LOWEST_SCORE)), F.lit(HIGHEST_SCORE)
        )
        return movies.join(effects.hint("merge"), "movie", "left").select(
            *movies.columns, predicted.alias("predicted")
        )

    def errors(self, predictions: DataFrame) -> dict[str, float]:
        """Return the movie count, the model's RMSE and the RMSE of a baseline that always predicts the mean."""
        return (
            predictions.agg(
                F.count("*").alias("movies"),
                F.sqrt(F.avg((F.col("score") - F.col("predicted")) ** 2)).alias("rmse"),
                F.sqrt(F.avg((F.col("score") - self.mean_score) ** 2)).alias(
                    "baseline_rmse"
                ),
            )
            .first()
            .asDict()
        )

    def save(self, path: str) -> None:
        """Save the model to a new directory."""
        self.stars.rows.write.parquet(f"{path}/stars")
        params = self.stars.rows.sparkSession.createDataFrame(
            [(self.mean_score, self.intercept, self.slope)], _REGRESSION_SCHEMA
        )
        params.write.parquet(f"{path}/line")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "CastModel":
        """Load a saved model."""
        star_stats = Lookup.of(
            spark.read.schema(_STAR_STATS_SCHEMA).parquet(f"{path}/stars")
        )
        return cls(
            star_stats,
            *spark.read.schema(_REGRESSION_SCHEMA).parquet(f"{path}/line").first(),
        )

"""Predict the probability that an accident is severe from its state, weekday and hour."""

from dataclasses import dataclass

from pyspark.ml.classification import NaiveBayes, NaiveBayesModel
from pyspark.ml.feature import FeatureHasher
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.functions.times import day_of_week, parse_timestamp_ntz
from millrace.models.classification import (
    positive_class_probability,
    ensure_both_labels,
)
from millrace.plans.checkpoints import checkpoint

MILD_LEVELS = ("1", "2")
SEVERE_LEVELS = ("3", "4")

_FEATURE_COLUMNS = ["state_code", "weekday", "hour"]
_N_HASHED_FEATURES = 2**14


def split_accidents(accidents: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split accidents with a valid time and severity into training and holdout sets with a ``severe`` label.

    Every fifth day of the month is held out.
    """
    labelled = accidents.filter(
        F.col("severity").isin(*MILD_LEVELS, *SEVERE_LEVELS)
    ).select(
        "accident_id",
        "start_time",
        "state_code",
        F.col("severity").isin(*SEVERE_LEVELS).alias("severe"),
    )
    is_held_out = F.dayofmonth(parse_timestamp_ntz(F.col("start_time"))) % 5 == 0
    return labelled.filter(~is_held_out), labelled.filter(is_held_out)


def _with_time_features(accidents: DataFrame) -> DataFrame:
    start_time = parse_timestamp_ntz(F.col("start_time"))
    return accidents.withColumns(
        {"weekday": day_of_week(start_time), "hour": F.hour(start_time)}
    )


def _with_features(df: DataFrame) -> DataFrame:
    hasher = FeatureHasher(
        inputCols=_FEATURE_COLUMNS,
        categoricalCols=_FEATURE_COLUMNS,
        outputCol="features",
        numFeatures=_N_HASHED_FEATURES,
    )
    return hasher.transform(df)


@dataclass(frozen=True)
class SeverityModel:
    """Naive Bayes on hashed features. Fits in one pass, has a fixed size, and handles missing or unseen states."""

    classifier: NaiveBayesModel

    @classmethod
    def fit(cls, accidents: DataFrame) -> "SeverityModel":
        """Fit on the ``severe`` label, aggregating rows with the same features and label into one weighted example."""
        examples = (
            _with_time_features(accidents)
            .groupBy(*_FEATURE_COLUMNS, F.col("severe").cast("double").alias("label"))
            .count()
        )
        weighted = ensure_both_labels(checkpoint(examples)).fillna({"count": 1})
        return cls(
            NaiveBayes(smoothing=0.1, weightCol="count").fit(_with_features(weighted))
        )

    def score(self, accidents: DataFrame) -> DataFrame:
        """Add the predicted probability ``p_severe``. Requires ``state_code`` and ``start_time`` columns."""
        scored = self.classifier.transform(
            _with_features(_with_time_features(accidents))
        )
        return scored.select(
            *accidents.columns, positive_class_probability().alias("p_severe")
        )

    def save(self, path: str) -> None:
        """Save the model to a new directory."""
        self.classifier.save(path)

    @classmethod
    def load(cls, path: str) -> "SeverityModel":
        """Load a saved model."""
        return cls(NaiveBayesModel.load(path))

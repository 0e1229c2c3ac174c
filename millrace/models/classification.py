"""Shared helpers for binary classifiers."""

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def positive_class_probability() -> Column:
    """Return the predicted probability of the positive class (label 1)."""
    return vector_to_array(F.col("probability"))[1]


def ensure_both_labels(examples: DataFrame) -> DataFrame:
    """Append one row per ``label``, with all other columns null, as a weak prior.

    This allows a classifier to be fitted even if the data is empty or contains only one class.
    """
    prior = examples.sparkSession.range(0, 2, numPartitions=1).select(
        F.col("id").cast("double").alias("label")
    )
    return examples.unionByName(prior, allowMissingColumns=True)


def area_under_roc(scored: DataFrame, label_col: str, probability_col: str) -> float:
    """Compute the ROC AUC of ``probability_col`` against ``label_col``: 0.5 is random and 1 is perfect."""
    examples = scored.select(
        F.col(label_col).cast("double").alias("label"), probability_col
    )
    return BinaryClassificationEvaluator(rawPredictionCol=probability_col).evaluate(
        examples
    )

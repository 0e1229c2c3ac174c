"""Road accident queries. See ``millrace.jobs.accidents`` for the file-based jobs."""

from pyspark.sql import DataFrame, SparkSession

from millrace.models.accident_severity import SeverityModel, split_accidents
from millrace.operators.accidents import build_count_cube, count_by, with_weekday
from millrace.sources.tables import read_table


def _read_accidents(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "road_accidents")


def accident_weekdays(spark: SparkSession, folder: str) -> DataFrame:
    """Return every accident with its day of the week.

    Records with an invalid start time are kept with a null weekday.
    """
    return with_weekday(_read_accidents(spark, folder))


def accidents_by_weekday(spark: SparkSession, folder: str) -> DataFrame:
    """Count accidents per day of the week.

    Accidents without a valid start time form their own group, so the counts sum to the table's row count.
    """
    return count_by(_read_accidents(spark, folder), "weekday")


def accidents_by_severity(spark: SparkSession, folder: str) -> DataFrame:
    """Count accidents per severity.

    Severities are compared as strings, so unexpected values remain visible.
    """
    return count_by(_read_accidents(spark, folder), "severity")


def accident_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    """Count accidents by state, weekday and severity, with all subtotals.

    The cube supports every drill-down. ``rolled_up`` distinguishes subtotals from null values.
    """
    return build_count_cube(_read_accidents(spark, folder))


def accident_severity_model(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the probability that each accident in the test set is severe.

    Features use only the state and start time, which are known as soon as an accident is reported.
    """
    train_df, test_df = split_accidents(_read_accidents(spark, folder))
    return SeverityModel.fit(train_df).score(test_df)

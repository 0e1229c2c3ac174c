"""Aggregate road accidents by day of the week, severity and state."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.functions.times import day_of_week, parse_timestamp_ntz

_DIMENSIONS = ("state_code", "weekday", "severity")


def with_weekday(accidents: DataFrame) -> DataFrame:
    """Add ``weekday``, from 1 (Sunday) to 7 (Saturday), or null if the start time is invalid."""
    return accidents.withColumn(
        "weekday", day_of_week(parse_timestamp_ntz(F.col("start_time")))
    )


def count_by(accidents: DataFrame, *dimensions: str) -> DataFrame:
    """Return ``cnt`` grouped by ``dimensions`` (``weekday`` or any input column). Nulls form their own group."""
    return with_weekday(accidents).groupBy(*dimensions).agg(F.count("*").alias("cnt"))


def build_count_cube(accidents: DataFrame) -> DataFrame:
    """Count accidents by state, weekday and severity, including all subtotals.

    ``rolled_up`` is the grouping ID, a bitmask of the aggregated dimensions: 4 for state, 2 for weekday
    and 1 for severity. The cube is built on pre-aggregated counts to avoid expanding each input row eightfold.
    """
    return (
        count_by(accidents, *_DIMENSIONS)
        .cube(*_DIMENSIONS)
        .agg(F.grouping_id().cast("int").alias("rolled_up"), F.sum("cnt").alias("cnt"))
        .select("rolled_up", *_DIMENSIONS, "cnt")
    )

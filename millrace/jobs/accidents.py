"""Road accident jobs. Input is unquoted CSV with id, severity, start time and state columns."""

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from millrace.jobs.reports import Report
from millrace.models.accident_severity import SeverityModel, split_accidents
from millrace.models.classification import area_under_roc
from millrace.operators.accidents import count_by, with_weekday
from millrace.plans.checkpoints import attach_observation
from millrace.sources.delimited import read_csv, write_tuples
from millrace.sources.schemas import ACCIDENTS


def accident_weekdays(spark: SparkSession, source: str, output: str) -> Report:
    """Write one (id,severity,time,state,weekday) line per accident and report unparseable timestamps."""
    accidents_df = with_weekday(read_csv(spark, source, ACCIDENTS))
    unparsed = F.col("weekday").isNull()
    accidents_df, observation = attach_observation(
        accidents_df,
        unparsed_times=F.count_if(unparsed),
        unparsed_example=F.max(F.when(unparsed, F.col("start_time"))),
    )
    return {"lines_written": write_tuples(accidents_df, output), **observation.get}


def accidents_by_weekday(spark: SparkSession, source: str, output: str) -> Report:
    """Write one (weekday,count) line per day of the week."""
    return {
        "lines_written": write_tuples(
            count_by(read_csv(spark, source, ACCIDENTS), "weekday"), output
        )
    }


def accidents_by_severity(spark: SparkSession, source: str, output: str) -> Report:
    """Write one (severity,count) line per severity."""
    return {
        "lines_written": write_tuples(
            count_by(read_csv(spark, source, ACCIDENTS), "severity"), output
        )
    }


def learn_accident_severity(spark: SparkSession, source: str, model: str) -> Report:
    """Train and save an accident severity classifier, and report its ROC AUC on the test set."""
    train_df, test_df = split_accidents(read_csv(spark, source, ACCIDENTS))
    fitted_model = SeverityModel.fit(train_df)
    fitted_model.save(model)
    return {
        "area_under_roc": area_under_roc(
            fitted_model.score(test_df), "severe", "p_severe"
        )
    }


def score_accidents(
    spark: SparkSession, model: str, source: str, output: str
) -> Report:
    """Predict the probability that each accident is severe and write (id,severity,time,state,probability) lines."""
    return {
        "lines_written": write_tuples(
            SeverityModel.load(model).score(read_csv(spark, source, ACCIDENTS)), output
        )
    }

"""User directory jobs. Input is a log of directory calls stored as Parquet."""

from pyspark.sql import SparkSession

from millrace.jobs.reports import (
    Report,
    quarantine_rows,
    export_and_report,
    write_parquet,
)
from millrace.operators.directory import get_current_state, refused_calls
from millrace.sources.folders import stream_files
from millrace.sources.schemas import DIRECTORY_CALLS
from millrace.streaming import directory as streams


def build_directory(spark: SparkSession, log: str, output: str) -> Report:
    """Write a snapshot of registered users as of the end of the log. Rejected calls are quarantined."""
    calls_df = spark.read.schema(DIRECTORY_CALLS).parquet(log)
    user_count = write_parquet(get_current_state(calls_df), output)
    return {
        "users": user_count,
        "refused_calls": quarantine_rows(refused_calls(calls_df), output),
    }


def track_directory(
    spark: SparkSession,
    log: str,
    output: str,
    every: str | None = None,
    export: str | None = None,
) -> Report:
    """Incrementally update <output>/entries, handling late and duplicate calls.

    Rejected calls are written to <output>/refused.
    """
    return export_and_report(
        streams.track_directory(
            stream_files(spark, log, DIRECTORY_CALLS), output, every
        ),
        output,
        export,
    )

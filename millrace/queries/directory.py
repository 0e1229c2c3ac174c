"""User directory queries. ``millrace.jobs.directory`` persists these results."""

from pyspark.sql import DataFrame, SparkSession

from millrace.operators.directory import classify_changes, get_current_state
from millrace.plans.checkpoints import scratch_path
from millrace.sources.tables import read_table, stream_table
from millrace.streaming.directory import track_directory


def directory_current_state(spark: SparkSession, folder: str) -> DataFrame:
    """Return the users who are registered at the end of the change log.

    Each user's latest valid change determines their state. Changes without a username or a known
    operation are rejected.
    """
    return get_current_state(read_table(spark, folder, "directory_changes"))


def directory_call_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Return an audit trail with the outcome of each change and the end of each registration.

    The outcome is ``created``, ``replaced``, ``removed``, ``absent`` (user not found) or ``refused``.
    """
    return classify_changes(read_table(spark, folder, "directory_changes"))


def directory_upsert_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the change log and return the stored directory, including removed users.

    Removed users are kept as tombstones so that a late-arriving change cannot restore them.
    """
    return track_directory(
        stream_table(spark, folder, "directory_changes"),
        scratch_path(spark, "directory"),
    )

"""Maintain a stored user directory from a stream of directory calls."""

from pyspark.sql import DataFrame

from millrace.operators.directory import (
    get_latest_entries,
    latest_entries,
    refused_calls,
)
from millrace.sources.schemas import DIRECTORY_CALLS
from millrace.sources.stored import TableSpec
from millrace.streaming.sinks import for_each_batch

ENTRIES = TableSpec(
    "username string, present boolean, realname string, host_name string, port int, last_seq bigint",
    latest_entries,
)
REJECTED_CALLS = TableSpec(DIRECTORY_CALLS)


def track_directory(
    calls: DataFrame, output: str, every: str | None = None
) -> DataFrame:
    """Upsert each micro-batch of calls into the stored directory and return its entries.

    The highest sequence number wins and deletes are kept as tombstones, so late or duplicate calls are safe.
    """
    entries_table = ENTRIES.at(calls.sparkSession, f"{output}/entries")
    rejected_table = REJECTED_CALLS.at(calls.sparkSession, f"{output}/refused")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        rejected_table.add(batch_id, refused_calls(batch_df))
        entries_table.add(batch_id, get_latest_entries(batch_df))

    for_each_batch(calls, process_batch, output, every)
    return entries_table.read()

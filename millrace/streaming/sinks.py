"""Streaming sinks that write to a folder.

Each query stores its checkpoint inside its output folder. This keeps the two in sync, and jobs
with different outputs are independent consumers that each see every record.

By default, each sink processes the available input and returns. If ``every`` is set to a trigger interval
such as ``"10 seconds"``, it keeps running and polls for new input at that interval.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from millrace.session import session_settings
from millrace.sources.stored import StoredTable

# For state that grows with the input, which the default state store would keep on the executor heap.
ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
# For state that grows only with time. Each partition adds a state store that writes files every micro-batch.
SMALL_STATE_SETTINGS = {"spark.sql.shuffle.partitions": "4"}


def checkpoint_path(output: str) -> str:
    """Return the checkpoint location (offsets and state) of the query writing ``output``. Readers skip this folder."""
    return f"{output}/_progress"


def run(
    spark: SparkSession,
    writer: DataStreamWriter,
    output: str,
    every: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> None:
    """Run a configured streaming query, resuming from the checkpoint in ``output``.

    A query clones its session on start, so ``settings`` apply only to this query.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    with session_settings(spark, settings or {}):
        query = (
            writer.option("checkpointLocation", checkpoint_path(output))
            .trigger(**trigger)
            .start()
        )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def append_files(
    df: DataFrame,
    output: str,
    every: str | None = None,
    file_format: str = "parquet",
    settings: Mapping[str, str] | None = None,
) -> DataFrame:
    """Append each row exactly once to the file sink at ``output``, and return the sink's full contents."""
    run(
        df.sparkSession,
        df.writeStream.format(file_format).option("path", output),
        output,
        every,
        settings,
    )
    return df.sparkSession.read.schema(df.schema).format(file_format).load(output)


def for_each_batch(
    df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    output: str,
    every: str | None = None,
) -> None:
    """Call ``process_batch`` with each micro-batch and its id. The last batch may be replayed after a restart."""
    run(df.sparkSession, df.writeStream.foreachBatch(process_batch), output, every)


def get_stream_id(spark: SparkSession) -> str:
    """Return the streaming query id, which is stable across restarts. Call this inside ``for_each_batch``."""
    return spark.sparkContext.getLocalProperty("sql.streaming.queryId")


def merge_batches(
    df: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
    table: StoredTable,
    every: str | None = None,
) -> DataFrame:
    """Apply ``transform`` to each micro-batch, add the result to a stored table, and return the table.

    The query itself is stateless, so key cardinality is limited only by storage.
    """
    for_each_batch(
        df,
        lambda batch_df, batch_id: table.add(batch_id, transform(batch_df)),
        table.path,
        every,
    )
    return table.read()


def upsert_aggregate(
    agg_df: DataFrame, table: StoredTable, every: str | None = None
) -> DataFrame:
    """Upsert the updated rows of a time-windowed aggregation into a stored table, and return the table."""

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        if table.has_batch(batch_id):
            # The batch is already committed, but it must still be evaluated to advance the aggregation state.
            batch_df.write.format("noop").mode("append").save()
        else:
            table.add(batch_id, batch_df)

    run(
        table.spark,
        agg_df.writeStream.outputMode("update").foreachBatch(upsert_batch),
        table.path,
        every,
        SMALL_STATE_SETTINGS,
    )
    return table.read()

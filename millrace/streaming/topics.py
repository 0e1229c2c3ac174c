"""Read and write topics of keyed, timestamped text records.

A topic is either a ``kafka://host:port/name`` URI, which requires Spark's Kafka connector on the
classpath, or a directory of Parquet files that emulates a Kafka topic.
"""

import uuid
from dataclasses import dataclass
from itertools import count
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.plans.ranking import Order, number_rows
from millrace.sources.folders import (
    list_child_names,
    create_file_if_absent,
    stream_files,
)
from millrace.sources.schemas import TOPIC_RECORDS
from millrace.sources.stored import TableSpec
from millrace.streaming.sinks import for_each_batch

EARLIEST = "earliest"
LATEST = "latest"
# Partition count for file-based topics. Partitions only label records and do not limit read or write parallelism.
PARTITIONS = 16
# Default sort order for records with no natural ordering. Records that tie are interchangeable.
CONTENT_ORDER = ("event_ts", "msg_key", "msg_value")

# Each batch sent to a file-based topic reserves a block of 2**_BLOCK_BITS offsets.
_BLOCK_BITS = 36
_TIME_HEADER = "epoch_ms"


def parse_kafka_address(topic: str) -> tuple[str, str] | None:
    """Return the bootstrap servers and name of a Kafka topic, or None for a file-based topic."""
    address = urlsplit(topic)
    return (
        (address.netloc, address.path.lstrip("/"))
        if address.scheme == "kafka"
        else None
    )


def from_kafka_rows(kafka_df: DataFrame) -> DataFrame:
    """Convert Kafka source rows, with headers, to topic records. Event time falls back to the broker timestamp."""
    time_headers = F.filter("headers", lambda header: header["key"] == _TIME_HEADER)
    header_ts = F.timestamp_millis(
        F.get(time_headers, 0)["value"].cast("string").try_cast("long")
    )
    record = F.struct(
        "topic",
        "partition",
        "offset",
        "key",
        "value",
        F.coalesce(header_ts, "timestamp"),
    )
    return kafka_df.select(
        record.cast(f"struct<{TOPIC_RECORDS}>").alias("record")
    ).select("record.*")


def to_kafka_rows(records: DataFrame) -> DataFrame:
    """Convert records to Kafka sink rows. The sink accepts no timestamp, so event time is stored in a header."""
    millis = F.unix_millis("event_ts").cast("string").cast("binary")
    header = F.struct(F.lit(_TIME_HEADER).alias("key"), millis.alias("value"))
    return records.select(
        F.col("msg_key").alias("key"),
        F.col("msg_value").alias("value"),
        F.array(header).alias("headers"),
    )


def create_topic(spark: SparkSession, topic: str) -> None:
    """Create a file-based topic if it does not exist, so consumers can subscribe before the first record arrives."""
    if not parse_kafka_address(topic):
        create_file_if_absent(spark, f"{topic}/_topic")


def read_stored_records(spark: SparkSession, path: str) -> DataFrame:
    """Batch-read the records currently stored in a file-based topic."""
    return spark.read.schema(TOPIC_RECORDS).parquet(path, recursiveFileLookup=True)


def read_topic(
    spark: SparkSession,
    topic: str,
    starting_offsets: str = EARLIEST,
    consumer_dir: str | None = None,
) -> DataFrame:
    """Stream a topic, starting at its ``earliest`` record or after its ``latest``.

    The starting position only applies to a consumer's first run. Starting a file-based topic at ``latest``
    requires ``consumer_dir``, the consumer's output directory, where the starting position is persisted.
    """
    if starting_offsets not in (EARLIEST, LATEST):
        raise ValueError(
            f"a topic starts at {EARLIEST} or {LATEST}, not at {starting_offsets}"
        )
    if address := parse_kafka_address(topic):
        options = {
            "kafka.bootstrap.servers": address[0],
            "subscribe": address[1],
            "startingOffsets": starting_offsets,
        }
        return from_kafka_rows(
            spark.readStream.format("kafka")
            .options(**options, includeHeaders=True)
            .load()
        )

    records = stream_files(spark, topic, TOPIC_RECORDS, recursiveFileLookup=True)
    if starting_offsets == EARLIEST:
        return records
    if consumer_dir is None:
        raise ValueError(
            "starting a folder at its latest record needs the consumer's output folder"
        )
    arrival_micros = F.unix_micros("_metadata.file_modification_time")
    subscription = (
        TableSpec("after bigint")
        .at(spark, f"{consumer_dir}/_subscription")
        .build_once(
            lambda: read_stored_records(spark, topic).agg(
                F.max(arrival_micros).alias("after")
            )
        )
    )
    return records.filter(arrival_micros > (subscription.first().after or 0))


@dataclass(frozen=True)
class Producer:
    """A topic producer that tracks progress in its own ``folder``. A topic can have any number of producers."""

    topic: str
    folder: str

    def send(
        self, records: DataFrame, batch_id: int, order_by: Order = CONTENT_ORDER
    ) -> None:
        """Send a batch of ``msg_key``, ``msg_value`` and ``event_ts`` records, partitioned by key.

        File-based topics get exactly-once delivery, with offsets that follow ``order_by`` and are stable across
        retries of a batch. Kafka assigns its own offsets and may receive duplicates after a failure.
        """
        if address := parse_kafka_address(self.topic):
            options = {"kafka.bootstrap.servers": address[0], "topic": address[1]}
            to_kafka_rows(records).write.format("kafka").options(**options).save()
            return
        spark = records.sparkSession
        block_id = self._block(spark, batch_id)
        topic_records = number_rows(records, order_by).select(
            F.lit(self.topic.rstrip("/").rsplit("/", 1)[-1]).alias("topic"),
            F.pmod(F.xxhash64("msg_key"), F.lit(PARTITIONS)).alias("partition_no"),
            (F.col("pos") - 1 + (block_id << _BLOCK_BITS)).alias("msg_offset"),
            *CONTENT_ORDER,
        )
        # Consumers may have read files from a failed attempt, so keep those and write only the missing records.
        block_dir = f"{self.topic}/block-{block_id}"
        if list_child_names(spark, block_dir):
            topic_records = topic_records.join(
                read_stored_records(spark, block_dir), "msg_offset", "left_anti"
            )
        topic_records.write.parquet(f"{block_dir}/{uuid.uuid4().hex}")

    def _block(self, spark: SparkSession, batch_id: int) -> int:
        """Return a batch's offset block ID. The block is reserved once and persisted before any record is sent."""
        assignments_dir = f"{self.folder}/_blocks"
        reservations_dir = f"{self.topic}/_blocks"
        if assignments := list_child_names(spark, assignments_dir, f"{batch_id}-*"):
            return int(assignments[0].partition("-")[2])
        block_id = next(
            block_id
            for block_id in count(len(list_child_names(spark, reservations_dir)))
            if create_file_if_absent(spark, f"{reservations_dir}/{block_id}")
        )
        create_file_if_absent(spark, f"{assignments_dir}/{batch_id}-{block_id}")
        return block_id


def write_topic(
    records: DataFrame, topic: str, producer_dir: str, every: str | None = None
) -> None:
    """Write each micro-batch of a record stream to a topic, checkpointing progress in ``producer_dir``."""
    for_each_batch(records, Producer(topic, producer_dir).send, producer_dir, every)

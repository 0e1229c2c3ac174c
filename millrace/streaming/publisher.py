"""Publish tweets to a topic, keyed by tweet id and using the tweet's timestamp as event time."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.operators import dumps
from millrace.operators.lines import FILE_ORDER
from millrace.operators.tweets import BAD_DATE, SHORT_LINE, lines_to_records
from millrace.plans.checkpoints import checkpoint
from millrace.plans.ranking import Order
from millrace.sources.lines import (
    READING_ORDER,
    number_lines,
    stream_lines,
    with_position_in_split,
    with_split_metadata,
)
from millrace.sources.stored import TableSpec, merge_sum_by
from millrace.streaming.sinks import for_each_batch
from millrace.streaming.topics import Producer, create_topic

REJECTED_LINES = TableSpec("reason string, date_text string, line_text string")
LINE_COUNTS = TableSpec("reason string, lines bigint", merge_sum_by("reason"))


class TweetPublisher:
    """A tweet producer that stores its checkpoint and its ``counts`` and ``rejected`` tables in one folder.

    Each line is either published or rejected exactly once, even if its batch is replayed.
    """

    def __init__(self, spark: SparkSession, topic: str, folder: str):
        create_topic(spark, topic)
        self._spark = spark
        self._producer = Producer(topic, folder)
        self._rejected = REJECTED_LINES.at(spark, f"{folder}/rejected")
        self._counts = LINE_COUNTS.at(spark, f"{folder}/counts")

    def publish_cleaned(self, lines: DataFrame, batch: int, order: Order) -> None:
        """Publish cleaned lines as the given batch, sorted by the accompanying columns listed in ``order``."""
        records = checkpoint(lines_to_records(lines))
        is_rejected = F.col("reason").isNotNull()
        self._producer.send(records.filter(~is_rejected), batch, order)
        self._rejected.add(
            batch,
            records.filter(is_rejected).withColumnRenamed("msg_value", "line_text"),
        )
        self._counts.add(
            batch, records.groupBy("reason").agg(F.count("*").alias("lines"))
        )

    def publish_exports(self, lines: DataFrame, batch: int) -> None:
        """Clean and publish raw exports as the given batch. ``lines`` must be the numbered lines of complete files."""
        self.publish_cleaned(
            dumps.format_tweet_lines(dumps.with_field_counts(lines)), batch, FILE_ORDER
        )

    def follow(self, source: str, raw: bool = False, every: str | None = None) -> None:
        """Publish tweets from existing and new files in a folder. With ``raw``, clean them first."""

        def publish_batch(lines: DataFrame, batch: int) -> None:
            if raw:
                self.publish_exports(
                    number_lines(checkpoint(with_position_in_split(lines))), batch
                )
            else:
                self.publish_cleaned(
                    with_position_in_split(lines), batch, READING_ORDER
                )

        for_each_batch(
            with_split_metadata(stream_lines(self._spark, source)),
            publish_batch,
            self._producer.folder,
            every,
        )

    def rejected(self) -> DataFrame:
        """Return the rejected lines with their ``reason`` and, for invalid dates, the ``date_text``."""
        return self._rejected.read()

    def totals(self) -> dict[str, int]:
        """Return cumulative counts of lines ``published`` and lines rejected as ``bad_dates`` or ``short_lines``."""
        counts = dict(self._counts.read().collect())
        reasons = (None, BAD_DATE, SHORT_LINE)
        return {
            name: counts.get(reason, 0)
            for name, reason in zip(("published", "bad_dates", "short_lines"), reasons)
        }

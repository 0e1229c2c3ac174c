"""Append-only Parquet tables that a job can resume writing after an interruption.

Every write goes to a new subfolder and is committed by Spark's ``_SUCCESS`` marker. Nothing is
renamed, overwritten or deleted, so the layout is safe on object stores and with concurrent readers.
"""

import math
import re
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from millrace.session import get_input_bytes, rebind_to_session, clone_session
from millrace.sources.folders import list_child_names, has_success_marker

# Number of batches between compactions, which bounds the number of folders a reader must open.
SNAPSHOT_INTERVAL = 32
# Tasks read whole row groups, so several per task are needed to balance the load.
_ROW_GROUPS_PER_TASK = 4

# Folder kinds, ordered from narrowest to widest batch coverage.
_KINDS = ("batch", "pack", "snapshot")
_FOLDER_NAME = re.compile(
    rf"(?P<kind>{'|'.join(_KINDS)})-(?P<batch>\d+)-(?P<attempt>\d+)"
)

Transform = Callable[[DataFrame], DataFrame]


class _BatchWrite(NamedTuple):
    kind: str
    batch: int
    attempt: int

    @property
    def first_batch(self) -> int:
        """The id of the earliest batch this write covers."""
        return {
            "batch": self.batch,
            "pack": self.batch + 1 - _pack_size(self.batch),
            "snapshot": 0,
        }[self.kind]


def _pack_size(batch_id: int) -> int:
    """Return the largest power of ``SNAPSHOT_INTERVAL`` that divides the batch count, ``batch_id + 1``."""
    size = 1
    while (batch_id + 1) % (size * SNAPSHOT_INTERVAL) == 0:
        size *= SNAPSHOT_INTERVAL
    return size


@dataclass(frozen=True)
class TableSpec:
    """The schema and storage options of a stored table.

    A keyed table has a ``merge`` function that reduces rows from multiple batches to one per key; each
    batch must already be reduced. Write cost therefore depends only on batch size. Files are sorted by
    ``sorted_by`` to enable data skipping on that column. ``task_bytes`` sets an approximate limit on the
    input per task when reading a batch, for rows that expand significantly during processing.
    """

    schema: str
    merge: Transform | None = None
    sorted_by: str | None = None
    task_bytes: int | None = None

    def at(self, spark: SparkSession, path: str) -> "StoredTable":
        """Return a table with this spec at ``path``, which need not exist yet."""
        return StoredTable(spark, path, self)


@dataclass(frozen=True)
class StoredTable:
    """A folder of batches, written in increasing batch id order by one writer at a time.

    ``batch-7-0`` is the first attempt to write batch 7, and ``snapshot-7-0`` contains the full table
    as of that batch. Unkeyed tables are compacted in tiers rather than snapshotted at every interval:
    ``pack-63-0`` covers batches 32 to 63, and every 32 packs are compacted again to limit write amplification.
    """

    spark: SparkSession
    path: str
    layout: TableSpec

    def last_batch(self) -> int | None:
        """Return the id of the latest committed batch, or None if there is none."""
        return next(
            (write.batch for write in self._newest_first() if self._is_finished(write)),
            None,
        )

    def next_batch(self) -> int:
        """Return the id following the latest committed batch, or 0 if there is none."""
        return 0 if (last_batch_id := self.last_batch()) is None else last_batch_id + 1

    def batches(self, after: int | None = None) -> list[int]:
        """Return committed batch ids in ascending order, optionally only those greater than ``after``."""
        writes = [
            write
            for write in self._newest_first()
            if after is None or write.batch > after
        ]
        return sorted(
            {
                write.batch
                for write in writes
                if write.kind == "batch" and self._is_finished(write)
            }
        )

    def has_batch(self, batch_id: int) -> bool:
        """Return whether the batch is committed."""
        return any(map(self._is_finished, self._newest_first(batch_id)))

    def add(self, batch_id: int, df: DataFrame) -> None:
        """Write ``df`` as the given batch and compact if due. This is a no-op if the batch is already committed."""
        if self.has_batch(batch_id):
            return
        self._write("batch", batch_id, df)
        if (pack_size := _pack_size(batch_id)) == 1:
            return
        if self.layout.merge:
            self.replace(batch_id, self.read())
            return
        recent_writes = [
            write
            for write in self._current(batch_id)
            if write.batch > batch_id - pack_size
        ]
        self._write(
            "pack" if recent_writes[-1].first_batch else "snapshot",
            batch_id,
            self._rows(recent_writes),
        )

    def replace(self, batch_id: int, df: DataFrame) -> None:
        """Write ``df`` as a full snapshot of the table as of the given batch."""
        self._write("snapshot", batch_id, df)

    def read(
        self, through: int | None = None, key_filter: Transform = lambda df: df
    ) -> DataFrame:
        """Read the table as of batch ``through`` (default: latest). ``key_filter`` may drop keys before the merge."""
        writes = self._current(through)
        df = key_filter(self._rows(writes))
        return self.layout.merge(df) if self.layout.merge and len(writes) > 1 else df

    def read_batch(self, batch_id: int) -> DataFrame:
        """Read the rows written in the given batch."""
        attempts = [
            write for write in self._newest_first(batch_id) if write.kind == "batch"
        ]
        committed_writes = list(filter(self._is_finished, attempts))
        df = self._rows(committed_writes)
        num_tasks = (
            math.ceil(get_input_bytes(df) / self.layout.task_bytes)
            if self.layout.task_bytes
            else 0
        )
        if num_tasks <= self.spark.sparkContext.defaultParallelism:
            return df
        # File splits are determined by the config of the session that opened the files.
        scan_session = clone_session(
            self.spark, {"spark.sql.files.minPartitionNum": str(num_tasks)}
        )
        return rebind_to_session(
            self.spark, self.layout.at(scan_session, self.path)._rows(committed_writes)
        )

    def build_once(self, build: Callable[[], DataFrame]) -> DataFrame:
        """Read the table, building it first if no batch is committed. See also ``bind_work_folder_to_inputs``."""
        if self.last_batch() is None:
            self.add(0, build())
        return self.read()

    def _current(self, through: int | None) -> list[_BatchWrite]:
        """Return the minimal set of committed writes that covers each batch up to ``through`` exactly once."""
        writes = []
        for write in self._newest_first():
            if (through is None or write.batch <= through) and self._is_finished(write):
                writes.append(write)
                through = write.first_batch - 1
        return writes

    def _rows(self, writes: Iterable[_BatchWrite]) -> DataFrame:
        return self.spark.read.schema(self.layout.schema).parquet(
            *map(self._folder, writes)
        )

    def _newest_first(self, batch_id: int | None = None) -> list[_BatchWrite]:
        names = list_child_names(
            self.spark, self.path, "*" if batch_id is None else f"*-{batch_id}-*"
        )
        matches = filter(None, map(_FOLDER_NAME.fullmatch, names))
        writes = [
            _BatchWrite(match["kind"], int(match["batch"]), int(match["attempt"]))
            for match in matches
        ]
        return sorted(
            writes,
            key=lambda write: (write.batch, _KINDS.index(write.kind), write.attempt),
            reverse=True,
        )

    def _folder(self, write: _BatchWrite) -> str:
        return f"{self.path}/{write.kind}-{write.batch}-{write.attempt}"

    def _is_finished(self, write: _BatchWrite) -> bool:
        return has_success_marker(self.spark, self._folder(write))

    def _write(self, kind: str, batch_id: int, df: DataFrame) -> None:
        previous_attempts = [
            write.attempt
            for write in self._newest_first(batch_id)
            if write.kind == kind
        ]
        write = _BatchWrite(kind, batch_id, max(previous_attempts, default=-1) + 1)
        columns = [
            F.col(field.name).cast(field.dataType)
            for field in StructType.fromDDL(self.layout.schema)
        ]
        df = df.select(*columns)
        if self.layout.sorted_by:
            df = df.sortWithinPartitions(self.layout.sorted_by)
        writer = df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
        )
        if self.layout.task_bytes:
            writer = writer.option(
                "parquet.block.size", self.layout.task_bytes // _ROW_GROUPS_PER_TASK
            )
        writer.parquet(self._folder(write))


def merge_sum_by(*keys: str) -> Transform:
    """Return a merge function for batches of deltas that sums all non-key columns per key."""

    def merge(df: DataFrame) -> DataFrame:
        return df.groupBy(*keys).agg(
            *[F.sum(name).alias(name) for name in df.drop(*keys).columns]
        )

    return merge


def merge_latest_by(version_col: str, *keys: str) -> Transform:
    """Return a merge function for batches of upserts that keeps the row with the highest ``version_col`` per key."""

    def merge(df: DataFrame) -> DataFrame:
        return (
            df.groupBy(*keys)
            .agg(F.max_by(F.struct("*"), version_col).alias("latest"))
            .select("latest.*")
        )

    return merge

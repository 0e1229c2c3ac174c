"""Read and write UTF-8 text files with one row per line. Files ending in ``.gz`` are read as gzip."""

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from millrace.plans.checkpoints import checkpoint, attach_observation
from millrace.plans.joins import Lookup
from millrace.plans.ranking import ROW_BITS
from millrace.session import rebind_to_session, clone_session
from millrace.sources.folders import Paths, spread, stream_files

# Position columns that sort lines into their original file order.
READING_ORDER = ("file_name", "split_start", "place")

_SPLIT_BYTES_SETTING = "spark.sql.files.maxPartitionBytes"
# Up to this many leading lines of a file are read in a single task, to avoid opening its other splits.
_ONE_TASK_LINES = 1_000_000
_WHOLE_FILE_SPLIT_SIZE = "1p"


def _read_text_files(spark: SparkSession, paths: Paths) -> DataFrame:
    return spark.read.text(paths if isinstance(paths, str) else list(paths))


def read_lines(spark: SparkSession, paths: Paths) -> DataFrame:
    """Read every line of the files as ``line_text``, in no guaranteed order."""
    return spread(_read_text_files(spark, paths).toDF("line_text"))


def stream_lines(spark: SparkSession, path: str) -> DataFrame:
    """Stream the lines of existing and new files in a folder as ``line_text``."""
    return stream_files(spark, path, "line_text string", "text")


def with_split_metadata(lines: DataFrame) -> DataFrame:
    """Add ``file_name`` and ``split_start`` to lines read directly from a batch or streaming file source."""
    return lines.withColumns(
        {
            "file_name": F.col("_metadata.file_path"),
            "split_start": F.col("_metadata.file_block_start"),
        }
    )


def with_position_in_split(lines: DataFrame) -> DataFrame:
    """Add ``place``, a row index that increases within each split. The input must not have been shuffled."""
    return lines.withColumn(
        "place", F.monotonically_increasing_id().bitwiseAND((1 << ROW_BITS) - 1)
    )


def read_lines_with_position(
    spark: SparkSession, paths: Paths, split_bytes: str | None = None
) -> DataFrame:
    """Read ``line_text`` and the ``READING_ORDER`` columns in a single scan.

    Spark normally sizes splits by the cores currently available, so split boundaries can differ between reads.
    Fixing the split size and using one task per split makes line positions deterministic.
    """
    split_size = split_bytes or spark.conf.get(_SPLIT_BYTES_SETTING)
    settings = {
        "spark.sql.files.openCostInBytes": split_size,
        "spark.sql.files.maxPartitionNum": str(2**31 - 1),
    }
    lines = _read_text_files(
        clone_session(spark, {_SPLIT_BYTES_SETTING: split_size, **settings}), paths
    )
    return rebind_to_session(
        spark,
        with_position_in_split(with_split_metadata(lines)).withColumnRenamed(
            "value", "line_text"
        ),
    )


def number_lines(
    positioned_lines: DataFrame, restart_at: Sequence[str] = ("file_name",)
) -> DataFrame:
    """Return ``file_name``, ``line_no`` and ``line_text``, numbered from 1 in file order per ``restart_at`` group.

    Large files are still read in parallel: each split is offset by the total line count of the preceding splits.
    Counting requires an extra scan, but no lines are persisted or shuffled.
    """
    split_key = ["file_name", "split_start"]
    splits = positioned_lines.groupBy(*split_key).agg(
        F.count("*").alias("lines"), F.min("place").alias("first_place")
    )
    # The window input is small: one row per split, or roughly one per scan task.
    lines_before = F.sum("lines").over(
        Window.partitionBy(*restart_at).orderBy(*split_key)
    ) - F.col("lines")
    offsets = Lookup.of(
        splits.select(
            *split_key, (lines_before - F.col("first_place") + 1).alias("shift")
        )
    )
    return offsets.join_to_even(spread(positioned_lines), split_key).select(
        "file_name", (F.col("place") + F.col("shift")).alias("line_no"), "line_text"
    )


def read_numbered_lines(spark: SparkSession, paths: Paths, skip: int = 0) -> DataFrame:
    """Read ``file_name``, 1-based ``line_no`` and ``line_text``, dropping the first ``skip`` lines of each file."""
    return number_lines(read_lines_with_position(spark, paths)).filter(
        F.col("line_no") > skip
    )


def read_sequenced_lines(spark: SparkSession, paths: Paths) -> DataFrame:
    """Read ``line_text`` with a 1-based ``position`` that runs across all files in file name order."""
    numbered_lines = number_lines(read_lines_with_position(spark, paths), restart_at=())
    return numbered_lines.select(F.col("line_no").alias("position"), "line_text")


def read_first_lines(spark: SparkSession, paths: Paths, k: int) -> DataFrame:
    """Read and number the first ``k`` lines of each file. Each task stops reading after ``k`` lines."""

    def limit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        remaining = k
        for batch in batches:
            yield batch.slice(0, remaining)
            if (remaining := remaining - len(batch)) <= 0:
                return

    lines = read_lines_with_position(
        spark, paths, _WHOLE_FILE_SPLIT_SIZE if k <= _ONE_TASK_LINES else None
    )
    # Truncating a split gives later splits incorrect line numbers, but those all exceed k and are filtered out.
    return number_lines(
        checkpoint(lines.mapInArrow(limit_partition, lines.schema))
    ).filter(F.col("line_no") <= k)


def write_lines(lines: DataFrame, path: str, gzip: bool = False) -> int:
    """Write a single-column DataFrame to a new folder and return the line count.

    Sort order is preserved across the part files when they are read in name order. Fails if the path exists.
    """
    observed_lines, observation = attach_observation(lines, lines=F.count("*"))
    observed_lines.write.text(path, compression="gzip" if gzip else "none")
    return observation.get["lines"]

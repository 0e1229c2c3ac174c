"""File system utilities for any storage backend that Spark supports."""

import re
from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

Paths = str | Sequence[str]

# Spark's default maximum input split size.
_SPLIT_BYTES = 128 * 1024**2
# The default limit on input bytes per micro-batch, and the session config key that overrides it.
_BATCH_BYTES = 256 * 1024**3
BATCH_BYTES_SETTING = "spark.millrace.stream.batchBytes"
# By default, a file stream silently skips files more than a week older than the newest one it has seen.
_MAX_FILE_AGE = "1000000d"


def _get_java_class(spark: SparkSession, name: str):
    # Chained attribute access would search the classpath once per component of the name.
    return getattr(spark._jvm, name)


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = _get_java_class(spark, "org.apache.hadoop.fs.Path")(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def make_folder(spark: SparkSession, path: str) -> str:
    """Create a folder and return its fully qualified URI. The path must not already exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if fs.exists(hadoop_path):
        raise FileExistsError(path)
    fs.mkdirs(hadoop_path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def has_success_marker(spark: SparkSession, path: str) -> bool:
    """Return whether the folder has the ``_SUCCESS`` marker of a completed write."""
    return exists(spark, f"{path}/_SUCCESS")


def write_success_marker(spark: SparkSession, path: str) -> None:
    """Add a Spark-style ``_SUCCESS`` marker to a folder that tasks wrote directly."""
    create_file_if_absent(spark, f"{path}/_SUCCESS")


def list_child_names(spark: SparkSession, path: str, pattern: str = "*") -> list[str]:
    """Return the names in a folder that match a glob pattern, or an empty list if the folder does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    statuses = fs.listStatus(
        hadoop_path, _get_java_class(spark, "org.apache.hadoop.fs.GlobFilter")(pattern)
    )
    # Fetch all paths as one string, since a JVM round trip per path would take longer than the listing itself.
    paths = _get_java_class(spark, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
    listing = _get_java_class(spark, "org.apache.commons.lang3.ArrayUtils").toString(
        paths
    )[1:-1]
    return (
        f",{listing}".split(f",{statuses[0].getPath().getParent().toString()}/")[1:]
        if listing
        else []
    )


def create_file_if_absent(spark: SparkSession, path: str) -> bool:
    """Create an empty file if none exists, and return whether this call created it."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.createNewFile(hadoop_path)


def list_files(spark: SparkSession, paths: Paths) -> DataFrame:
    """Return ``file_name`` and ``version`` (size and modification time) for each file Spark would read."""
    files = spark.read.format("binaryFile").load(
        paths if isinstance(paths, str) else list(paths)
    )
    version = F.concat_ws(" ", "length", F.unix_millis("modificationTime"))
    return files.select(
        F.col("_metadata.file_path").alias("file_name"), version.alias("version")
    )


def escape_glob_path(file_name: str) -> str:
    """URL-decode a file name listed by Spark and escape its glob characters so it matches only that file."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", unquote(file_name))


def bind_work_folder_to_inputs(
    spark: SparkSession, work_folder: str, *inputs: Paths
) -> None:
    """Record a fingerprint of the input files in a work folder. Raise ``ValueError`` if it has a different one."""
    checksum_expr = F.bit_xor(F.xxhash64("file_name", "version"))
    checksums = [
        list_files(spark, paths).agg(checksum_expr).first()[0] or 0 for paths in inputs
    ]
    marker = "_input-" + "-".join(f"{checksum % 2**64:016x}" for checksum in checksums)
    if set(list_child_names(spark, work_folder, "_input-*")) - {marker}:
        raise ValueError(
            f"{work_folder} holds tables made from other input; name a new folder"
        )
    create_file_if_absent(spark, f"{work_folder}/{marker}")


def stream_files(
    spark: SparkSession, path: str, schema: str, file_format: str = "parquet", **options
) -> DataFrame:
    """Stream rows from existing and new files at a path, in size-limited micro-batches."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if fs.isFile(hadoop_path):
        # The file stream source accepts a single file only as a glob pattern.
        path = f"{hadoop_path.getParent().toString()}/{{{hadoop_path.getName()}}}"
    reader = (
        spark.readStream.schema(schema)
        .format(file_format)
        .option("maxFileAge", _MAX_FILE_AGE)
        .options(**options)
    )
    return reader.option(
        "maxBytesPerTrigger", spark.conf.get(BATCH_BYTES_SETTING, str(_BATCH_BYTES))
    ).load(path)


def _count_splits(spark: SparkSession, uri: str) -> int:
    if uri.endswith(".gz"):
        return 1
    fs, hadoop_path = _get_fs_and_path(
        spark, _get_java_class(spark, "java.net.URI")(uri)
    )
    return fs.getFileStatus(hadoop_path).getLen() // _SPLIT_BYTES + 1


def spread(df: DataFrame, source_table: DataFrame | None = None) -> DataFrame:
    """Repartition a file scan across all cores if it has too few input splits to use them.

    An input with enough splits, as any large input has, is returned unchanged to avoid a shuffle.
    A streaming DataFrame cannot list its input files, so those of ``source_table`` are checked instead.
    """
    spark = df.sparkSession
    parallelism = spark.sparkContext.defaultParallelism
    files = (df if source_table is None else source_table).inputFiles()
    if (
        len(files) >= parallelism
        or sum(_count_splits(spark, uri) for uri in files) >= parallelism
    ):
        return df
    return df.repartition(parallelism)

"""Read Parquet tables from a folder, where each is a file or subfolder named ``<table>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from millrace.sources.folders import stream_files
from millrace.sources.schemas import TABLES


def table_path(folder: str, name: str) -> str:
    """Return the path of the named table."""
    return f"{folder}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table with its declared schema."""
    return spark.read.schema(TABLES[name]).parquet(table_path(folder, name))


def stream_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table as a file stream."""
    return stream_files(spark, table_path(folder, name), TABLES[name])

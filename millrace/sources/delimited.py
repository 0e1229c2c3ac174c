"""Read and write delimited text files with positional fields and no header, quoting or escaping."""

import re
from collections.abc import Mapping
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, NumericType, StructField, StructType

from millrace.functions.fields import DECIMAL_PATTERN, INTEGER_PATTERN, to_number
from millrace.functions.labels import MISSING_NUMBER, MISSING_TEXT, text_or_marker
from millrace.functions.records import is_tsv_safe, tsv_line
from millrace.plans.checkpoints import checkpoint
from millrace.plans.ranking import Order
from millrace.sources import schemas
from millrace.sources.folders import Paths
from millrace.sources.lines import read_lines, stream_lines, write_lines


def _cast_field(raw_value: Column, field: StructField, markers: bool) -> Column:
    if isinstance(field.dataType, NumericType):
        pattern = (
            DECIMAL_PATTERN
            if isinstance(field.dataType, DoubleType)
            else INTEGER_PATTERN
        )
        value = to_number(raw_value, field.dataType, pattern)
        null_marker = MISSING_NUMBER
    else:
        value, null_marker = raw_value, MISSING_TEXT
    return (F.nullif(value, F.lit(null_marker)) if markers else value).alias(field.name)


def parse_records(
    lines: DataFrame, schema: str, separator: str = "\t", markers: bool = True
) -> DataFrame:
    """Add typed columns parsed from ``line_text``. Extra fields are ignored; missing or malformed ones become null.

    With ``markers``, the sentinel values -1 (numeric) and ``null`` (string) are also converted to null.
    """
    raw_values = F.split("line_text", re.escape(separator), -1)
    indexed_fields = enumerate(StructType.fromDDL(schema))
    return lines.select(
        "*",
        *[
            _cast_field(F.get(raw_values, i), field, markers)
            for i, field in indexed_fields
        ],
    )


def read_tsv(spark: SparkSession, paths: Paths, schema: str) -> DataFrame:
    """Read TSV records, treating -1 and ``null`` as missing values."""
    return parse_records(read_lines(spark, paths), schema).drop("line_text")


def stream_tsv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Stream TSV files as they arrive in a folder, parsing them like ``read_tsv``."""
    return parse_records(stream_lines(spark, path), schema).drop("line_text")


def read_csv(spark: SparkSession, paths: Paths, schema: str) -> DataFrame:
    """Read CSV records without converting sentinel values to null."""
    return parse_records(read_lines(spark, paths), schema, ",", markers=False).drop(
        "line_text"
    )


def read_complete_tsv(
    spark: SparkSession, paths: Paths, schema: str
) -> tuple[DataFrame, DataFrame]:
    """Return the TSV records that have every schema field, and the rejected lines that do not.

    Intended for count and rank tables, where ``null`` is an ordinary word rather than a sentinel.
    """
    records = parse_records(read_lines(spark, paths), schema, markers=False)
    is_complete = reduce(and_, (F.col(name).isNotNull() for name in records.columns))
    return records.filter(is_complete).drop("line_text"), records.filter(
        ~is_complete
    ).select("line_text")


def read_edges(
    spark: SparkSession, paths: Paths, strict: bool = False
) -> tuple[DataFrame, DataFrame]:
    """Read a TSV edge list and return the ``src``/``dst`` edges and the lines missing an endpoint.

    With ``strict``, a missing endpoint raises ``ValueError`` instead.
    """
    records = parse_records(read_lines(spark, paths), schemas.LINKS, markers=False)
    is_complete = F.coalesce((F.col("src") != "") & (F.col("dst") != ""), F.lit(False))
    malformed_lines = records.filter(~is_complete).select("line_text")
    if strict and (example := malformed_lines.first()):
        raise ValueError(f"an edge needs a source and a target: {example.line_text!r}")
    return records.filter(is_complete).drop("line_text"), malformed_lines


def write_tsv(df: DataFrame, path: str, gzip: bool = False) -> int:
    """Write rows as TSV to a new folder and return the line count.

    The job fails if a field contains a tab or line break, since the row would not round-trip; see ``is_tsv_safe``.
    """
    line = tsv_line(df.schema)
    error_message = F.concat(F.lit("a field holds a tab or a line break: "), line)
    validated_line = F.when(is_tsv_safe(df.schema), line).otherwise(
        F.raise_error(error_message)
    )
    return write_lines(df.select(validated_line.alias("line_text")), path, gzip)


def write_tuples(df: DataFrame, path: str) -> int:
    """Write one ``(a,b,...)`` line per row to a new folder and return the line count."""
    values = F.concat_ws(",", *[text_or_marker(F.col(name)) for name in df.columns])
    return write_lines(
        df.select(F.concat(F.lit("("), values, F.lit(")")).alias("line_text")), path
    )


def write_split_by_value(
    df: DataFrame, column: str, paths: Mapping[str, str], order: Order
) -> dict[str, int]:
    """Split rows by ``column`` and write each group to its folder in ``paths``, sorted by ``order``.

    Rows whose value is not in ``paths`` are skipped. Returns the line count per value.
    """
    df = checkpoint(df)
    return {
        value: write_tsv(df.filter(F.col(column) == value).orderBy(*order), path)
        for value, path in paths.items()
    }

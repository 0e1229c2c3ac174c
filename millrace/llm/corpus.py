"""Shared helpers for corpus operators: text access, word splitting and row keys.

A document is a row with ``doc_id`` and ``text``. Both are nullable, duplicate ids and rows are allowed, and other
columns are passed through. A column added by an operator replaces any input column of the same name.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WHITESPACE_CHARS = " \t\n\v\f\r"
WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty(column: str = "text") -> Column:
    """Return the column as a string, replacing null with an empty string."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def words(text: Column) -> Column:
    """Split text into words on ASCII whitespace."""
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def text_digest() -> Column:
    """Return the 32-byte SHA-256 digest of a row's text."""
    return F.unhex(F.sha2(text_or_empty(), 256))


def row_key() -> Column:
    """Build a join key from a row's ``doc_id`` and the ``digest`` of its text.

    Unlike a row number, the key is deterministic across scans and task retries. It is never null, and duplicate
    texts with different ids get different keys, so they do not cause join skew.
    """
    return F.struct(F.col("doc_id"), text_digest().alias("digest"))


def pack_rows_with_key(docs: DataFrame) -> DataFrame:
    """Return ``row_key`` and a ``row`` struct of all input columns, avoiding name collisions with operator columns."""
    return docs.select(row_key().alias("row_key"), F.struct("*").alias("row"))


def select_rows_by_key(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` whose ``row_key`` is in ``keys``, deduplicated by id and text."""
    row_number = F.row_number().over(Window.partitionBy("row_key").orderBy("row_key"))
    matched_df = pack_rows_with_key(docs).join(
        keys.select("row_key").hint("merge"), "row_key", "left_semi"
    )
    return (
        matched_df.withColumn("copy", row_number)
        .filter(F.col("copy") == 1)
        .select("row.*")
    )


def with_struct_fields(docs: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of a struct as columns. The struct is computed once per row."""
    temp_name = "_" * (1 + max(map(len, docs.columns)))
    with_struct_df = docs.withColumn(temp_name, struct_col)
    field_names = with_struct_df.schema[temp_name].dataType.names
    return (
        with_struct_df.drop(*field_names).select("*", f"{temp_name}.*").drop(temp_name)
    )

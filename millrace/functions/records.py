"""Expressions for serialising rows as TSV, without quoting or escaping."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    NumericType,
    StringType,
    StructField,
    StructType,
)

from millrace.functions.labels import (
    format_nullable_number,
    plain_decimal,
    text_or_marker,
)


def _format_field(field: StructField) -> Column:
    value = F.col(field.name)
    if isinstance(field.dataType, DoubleType):
        value = plain_decimal(value)
    return (
        format_nullable_number(value)
        if isinstance(field.dataType, NumericType)
        else text_or_marker(value)
    )


def tsv_line(schema: StructType) -> Column:
    """Format the columns in ``schema`` as a TSV line. Nulls become ``"-1"`` if numeric and ``"null"`` otherwise."""
    return F.concat_ws("\t", *map(_format_field, schema))


def is_tsv_safe(schema: StructType) -> Column:
    """Check whether a row can be written as TSV, meaning no string column contains a tab or line break."""
    string_columns = [
        field.name for field in schema if isinstance(field.dataType, StringType)
    ]
    return ~F.concat_ws("", *string_columns).rlike(r"[\t\n\r]")

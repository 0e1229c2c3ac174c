"""Expressions for formatting values as strings."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Sentinels for missing values in files and labels.
MISSING_TEXT = "null"
MISSING_NUMBER = -1

# Decimal format with enough fractional digits for any double.
_FULL_PRECISION_FORMAT = "0.0" + "#" * 339


def text_or_marker(value: Column) -> Column:
    """Cast a value to a string, replacing null with ``"null"``."""
    return F.coalesce(value.cast("string"), F.lit(MISSING_TEXT))


def format_nullable_number(value: Column) -> Column:
    """Cast a number to a string, replacing null with ``"-1"``."""
    return F.coalesce(value.cast("string"), F.lit(str(MISSING_NUMBER)))


def plain_decimal(value: Column) -> Column:
    """Format a double losslessly, with at least one decimal place and no scientific notation."""
    text = value.cast("string")
    fixed_point = F.call_function("format_number", value, F.lit(_FULL_PRECISION_FORMAT))
    return F.when(text.contains("E"), fixed_point).otherwise(text)


def composite_key(*parts: Column, separator: str = "##") -> Column:
    """Concatenate the parts into a string key. Null parts are written as ``"null"`` to preserve positions."""
    return F.concat_ws(separator, *map(text_or_marker, parts))


def sortable_count(count: Column) -> Column:
    """Zero-pad a count to ten digits so that lexicographic order matches numeric order."""
    digits = count.cast("string")
    return F.lpad(digits, F.greatest(F.length(digits), F.lit(10)), "0")

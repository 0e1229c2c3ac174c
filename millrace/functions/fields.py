"""Expressions for parsing delimited text."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

# Characters removed by trimming: space (U+0020) and all control characters below it.
TRIM_CHARS = "".join(map(chr, range(0x21)))

# Numeric formats accepted in input files.
INTEGER_PATTERN = r"[+-]?[0-9]+"
DECIMAL_PATTERN = r"[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"


def strip(text: Column | str) -> Column:
    """Trim leading and trailing characters up to U+0020. Non-breaking spaces are preserved."""
    return F.trim(text, F.lit(TRIM_CHARS))


def strip_end(text: Column | str) -> Column:
    """Trim trailing characters up to U+0020."""
    return F.rtrim(text, F.lit(TRIM_CHARS))


def _strip_trailing_separators(line: Column, separator: str) -> Column:
    # rtrim scans the whole line, so only apply it to the few lines that end with a separator.
    return F.when(line.endswith(separator), F.rtrim(line, F.lit(separator))).otherwise(
        line
    )


def split_fields(line: Column, separator: str = "\t") -> Column:
    """Split a line on a single-character ``separator``, dropping trailing empty fields.

    Quoting is not supported. An empty line has one field, and a line containing only separators has none.
    """
    trimmed = _strip_trailing_separators(line, separator)
    only_separators = (trimmed == "") & (line != "")
    return F.when(only_separators, F.array()).otherwise(
        F.split(trimmed, re.escape(separator), -1)
    )


def field_count(line: Column, separator: str = "\t") -> Column:
    """Count the fields returned by ``split_fields(line)``."""
    return F.size(split_fields(line, separator))


def field_at(line: Column | str, index: int, separator: str = "\t") -> Column:
    """Return the field at the zero-based ``index``, or null if the line has too few fields."""
    return F.get(F.split(line, re.escape(separator), index + 2), index)


def extract_between(text: Column, start_delim: str, end_delim: str) -> Column:
    """Extract the text between the first ``start_delim`` and the next ``end_delim``, or null if either is missing."""
    start = F.instr(text, start_delim)
    remainder = F.substr(text, start + len(start_delim))
    return F.when(
        (start > 0) & remainder.contains(end_delim),
        F.substring_index(remainder, end_delim, 1),
    )


def to_number(
    text: Column, number_type: DataType | str, pattern: str | None = None
) -> Column:
    """Cast text to a number, returning null if it is not numeric, overflows or does not fully match ``pattern``."""
    number = text.try_cast(number_type)
    return (
        number if pattern is None else F.when(text.rlike(rf"\A(?:{pattern})\z"), number)
    )

"""Extract plain text from an N-Triples dump."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def extract_abstracts(lines: DataFrame, language: str = "es") -> DataFrame:
    """Replace ``line_text`` with ``abstract``, the string literal in ``<subject> <predicate> "text"@es .``.

    Quotes are unescaped; other escape sequences are left unchanged. Lines in other languages, comments
    and truncated lines are dropped.
    """
    start = F.instr("line_text", ' "') + 2
    end = F.instr("line_text", f'"@{language} .')
    has_subject = start > 3
    abstract = F.replace(
        F.substr("line_text", start, end - start), F.lit('\\"'), F.lit('"')
    )
    return (
        lines.filter(has_subject & (end >= start))
        .withColumn("abstract", abstract)
        .drop("line_text")
    )

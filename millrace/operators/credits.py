"""Parse, deduplicate, aggregate and format acting credits."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions.arrays import materialize_column
from millrace.functions.fields import INTEGER_PATTERN, extract_between, strip, to_number
from millrace.functions.labels import MISSING_NUMBER, format_nullable_number
from millrace.functions.records import tsv_line
from millrace.functions.titles import (
    THEATRICAL_MOVIE,
    TITLE_TYPES,
    classify_title,
    is_tv_series,
)
from millrace.plans.ranking import Order, top_per_group

# Patterns for a credit's year marker, such as (1999) or (1999/II), and its unknown-year variant.
YEAR_MARKER = r"\([12][890][0-9]{2}/?[IVX]*\)"
UNKNOWN_YEAR_MARKER = r"\(\?\?\?\?[^)]*\)"

CREDIT_FIELDS = (
    "title",
    "title_year",
    "title_num",
    "title_type",
    "episode",
    "billing",
    "char_name",
)
# Deduplication keys for a star's credits. Episode is excluded, so a recurring role counts once.
CREDIT_DEDUPE_KEYS = ("title", "title_year", "title_type", "char_name", "billing")


def filter_by_title_type(
    titles: DataFrame, title_type: str = THEATRICAL_MOVIE
) -> DataFrame:
    """Filter credits or ratings to one title type."""
    return titles.filter(F.col("title_type") == title_type)


def with_credit_fields(df: DataFrame, credit: Column) -> DataFrame:
    """Add the ``CREDIT_FIELDS`` parsed from strings like ``Title (1999/II) (TV) [Character] <3>``.

    The title is split from the details at the last year marker, falling back to the first unknown-year marker.
    ``title`` is null if the credit has no marker or no text before it.
    """
    text, raw_title, marker, details = map(
        F.col, ("_credit", "_name", "_marker", "_details")
    )
    title_pattern = rf"(?s)^(?:.*(?={YEAR_MARKER})|.*?(?={UNKNOWN_YEAR_MARKER}))"
    credit_parts = (
        df.withColumn("_credit", strip(credit))
        .withColumn("_name", F.regexp_extract(text, title_pattern, 0))
        .withColumn(
            "_marker",
            F.substring_index(F.substr(text, F.length(raw_title) + 1), ")", 1),
        )
        .withColumn(
            "_details", F.substr(text, F.length(raw_title) + F.length(marker) + 2)
        )
    )
    quote_width = is_tv_series(text).cast("int")
    title = F.substr(
        raw_title, 1 + quote_width, F.length(raw_title) - 1 - 2 * quote_width
    )
    numeral = F.when(marker.contains("/"), F.substr(marker, F.instr(marker, "/") + 1))
    fields = F.struct(
        F.nullif(title, F.lit("")).alias("title"),
        to_number(F.substring(marker, 2, 4), "int", INTEGER_PATTERN).alias(
            "title_year"
        ),
        numeral.alias("title_num"),
        classify_title(text, details).alias("title_type"),
        F.when(is_tv_series(text), extract_between(details, "{", "}")).alias("episode"),
        to_number(extract_between(details, "<", ">"), "int", INTEGER_PATTERN).alias(
            "billing"
        ),
        extract_between(details, "[", "]").alias("char_name"),
    )
    return credit_parts.withColumn("_fields", materialize_column(fields)).select(
        *df.columns, "_fields.*"
    )


def parse_credits(df: DataFrame, credit: Column) -> DataFrame:
    """Add the ``CREDIT_FIELDS`` and drop rows whose ``credit`` is malformed."""
    return with_credit_fields(df, credit).filter(F.col("title").isNotNull())


def dedupe_credits(
    credits: DataFrame, group_keys: Sequence[str], order: Order
) -> DataFrame:
    """Deduplicate credits within each group, such as a star, keeping the first by ``order``."""
    return top_per_group(credits, [*group_keys, *CREDIT_DEDUPE_KEYS], order, 1).drop(
        "pos"
    )


def build_filmographies(credits: DataFrame) -> DataFrame:
    """Return one row per star with ``n_credits`` and ``credits``, a sorted array of their distinct credits.

    Deduplication runs in parallel first, so a task collects only the credits that end up in the result.
    """
    type_position = F.array_position(F.lit(list(TITLE_TYPES)), F.col("title_type"))
    type_rank = (
        F.when(type_position > 0, type_position)
        .otherwise(len(TITLE_TYPES) + 1)
        .alias("type_rank")
    )
    sortable = F.struct(
        "title", "title_year", type_rank, "title_type", "char_name", "billing"
    )
    sorted_credits = F.transform(
        F.sort_array(F.collect_list(sortable)),
        lambda credit: credit.dropFields("type_rank"),
    )
    return (
        credits.select("star", *CREDIT_DEDUPE_KEYS)
        .distinct()
        .groupBy("star")
        .agg(F.count("*").alias("n_credits"), sorted_credits.alias("credits"))
    )


def display_text() -> Column:
    """Format a credit as human-readable text, omitting missing details."""

    def enclose(prefix: str, value: Column, suffix: str) -> Column:
        return F.concat(F.lit(prefix), value.cast("string"), F.lit(suffix))

    return F.concat_ws(
        "\t",
        "title",
        enclose("(", format_nullable_number(F.col("title_year")), ")"),
        F.concat_ws(
            "",
            enclose(":", F.col("title_type"), ":"),
            enclose("#", F.col("title_num"), "#"),
        ),
        enclose("{", F.col("episode"), "}"),
        enclose("<", F.nullif("billing", F.lit(MISSING_NUMBER)), ">"),
        enclose("[", F.col("char_name"), "]"),
    )


def format_credits(credits: DataFrame) -> DataFrame:
    """Return ``star``, ``tsv_line`` and ``display_text`` for each credit."""
    return credits.select(
        "star",
        tsv_line(credits.schema).alias("tsv_line"),
        display_text().alias("display_text"),
    )

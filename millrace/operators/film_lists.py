"""Parse raw film lists into tables.

The input is numbered lines with a ``list_kind``: actors, actresses or ratings. Each non-blank line
after the header is parsed into fields and a rejection ``reason``, which is null for valid lines.
The tables and the quarantine are both derived from that result, so they are always consistent.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions.fields import strip, to_number
from millrace.operators.credits import (
    CREDIT_FIELDS,
    dedupe_credits,
    parse_credits,
    with_credit_fields,
)
from millrace.operators.lines import FILE_ORDER
from millrace.plans.scans import last_before, scan

# List layout: header lengths in lines, and fixed-width rating fields as (one-based start, width).
CAST_HEADER_LINES = 239
RATING_HEADER_LINES = 296
DIST_FIELD = (7, 10)
VOTES_FIELD = (18, 8)
SCORE_FIELD = (27, 5)
RATED_TITLE_START = 33

GENDER_BY_LIST_KIND = {"actors": "MALE", "actresses": "FEMALE"}


def _skip_headers(
    lines: DataFrame, list_kinds: list[str], header_lines: int
) -> DataFrame:
    return lines.filter(
        F.col("list_kind").isin(list_kinds) & (F.col("line_no") > header_lines)
    )


def _after_first_tab() -> Column:
    tab_position = F.instr("line_text", "\t")
    return F.when(tab_position > 0, F.substr("line_text", tab_position + 1))


def extract_credit_strings(
    lines: DataFrame, header_lines: int = CAST_HEADER_LINES
) -> DataFrame:
    """Parse valid credits from the text after each cast list line's first tab, without resolving the star."""
    body = _skip_headers(lines, list(GENDER_BY_LIST_KIND), header_lines)
    return parse_credits(body, _after_first_tab()).select(*FILE_ORDER, *CREDIT_FIELDS)


def parse_cast_lists(
    lines: DataFrame, header_lines: int = CAST_HEADER_LINES
) -> DataFrame:
    """Parse the actor and actress lists, assigning each line the star of its block.

    Blank lines separate blocks, and only a block's first line names the star. The name is
    forward-filled by an ordered scan, so neither a file nor a block has to fit in one task.
    """
    is_blank = F.col("is_blank")
    line_heading = F.struct("line_no", "star")
    is_block_start = ~is_blank & F.coalesce("after_blank", F.lit(True))
    body = _skip_headers(lines, list(GENDER_BY_LIST_KIND), header_lines).withColumns(
        {
            "is_blank": strip("line_text") == "",
            "star": strip(F.substring_index("line_text", "\t", 1)),
        }
    )
    scanned = scan(
        body,
        "line_no",
        ["file_name"],
        {"after_blank": last_before(is_blank)},
        {"heading": last_before(F.when(is_block_start, line_heading))},
    )
    heading = F.when(is_block_start, line_heading).otherwise(F.col("heading"))
    gender_map = F.create_map(
        *[F.lit(text) for pair in GENDER_BY_LIST_KIND.items() for text in pair]
    )
    credit_lines = scanned.filter(~is_blank).select(
        *FILE_ORDER,
        "line_text",
        heading["line_no"].alias("block"),
        heading["star"].alias("star"),
        gender_map[F.col("list_kind")].alias("gender"),
        F.when(is_block_start, _after_first_tab())
        .otherwise(F.col("line_text"))
        .alias("credit"),
    )
    reason = F.when(F.col("star") == "", "no_star").when(
        F.col("title").isNull(), "bad_credit"
    )
    return (
        with_credit_fields(credit_lines, F.col("credit"))
        .withColumn("reason", reason)
        .drop("credit")
    )


def parse_rating_lists(
    lines: DataFrame, header_lines: int = RATING_HEADER_LINES
) -> DataFrame:
    """Parse the fixed-width rating lists line by line, without a shuffle."""
    ratings = (
        _skip_headers(lines, ["ratings"], header_lines)
        .filter(strip("line_text") != "")
        .select(
            *FILE_ORDER,
            "line_text",
            F.substring("line_text", *DIST_FIELD).alias("dist"),
            to_number(
                strip(F.substring("line_text", *VOTES_FIELD)), "int", "[0-9]+"
            ).alias("votes"),
            to_number(
                strip(F.substring("line_text", *SCORE_FIELD)),
                "double",
                r"[0-9]+(\.[0-9]+)?",
            ).alias("score"),
        )
    )
    reason = (
        F.when(F.length("line_text") < RATED_TITLE_START, "short_line")
        .when(F.col("votes").isNull() | F.col("score").isNull(), "bad_number")
        .when(F.col("title").isNull(), "bad_credit")
    )
    credit = F.substr("line_text", F.lit(RATED_TITLE_START))
    return (
        with_credit_fields(ratings, credit)
        .withColumn("reason", reason)
        .drop("billing", "char_name")
    )


def accepted_credits(parsed: DataFrame) -> DataFrame:
    """Build the credits table from valid parsed cast lines, deduplicated within each block."""
    credits = parsed.filter(F.col("reason").isNull()).select(
        *FILE_ORDER, "star", *CREDIT_FIELDS, "gender", "block"
    )
    return dedupe_credits(credits, ["block", "file_name"], ["line_no"]).drop("block")


def accepted_ratings(parsed: DataFrame) -> DataFrame:
    """Build the ratings table from valid parsed rating lines."""
    return parsed.filter(F.col("reason").isNull()).drop("line_text", "reason")


def get_rejected_lines(parsed: DataFrame) -> DataFrame:
    """Return the malformed lines of parsed cast or rating lists, with their rejection reasons."""
    return parsed.filter(F.col("reason").isNotNull()).select(
        *FILE_ORDER, "reason", "line_text"
    )


def find_malformed_lines(lines: DataFrame) -> DataFrame:
    """Parse raw cast and rating lists and return the rejected lines from both."""
    return get_rejected_lines(parse_cast_lists(lines)).unionByName(
        get_rejected_lines(parse_rating_lists(lines))
    )

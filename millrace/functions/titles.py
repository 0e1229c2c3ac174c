"""Join keys, type classification and rating thresholds for film and television titles."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from millrace.functions.labels import composite_key, format_nullable_number

# Title types, in filmography order.
THEATRICAL_MOVIE = "THEATRICAL_MOVIE"
TV_SERIES = "TV_SERIES"
TV_MINI_SERIES = "TV_MINI_SERIES"
TV_MOVIE = "TV_MOVIE"
VIDEO_MOVIE = "VIDEO_MOVIE"
VIDEO_GAME = "VIDEO_GAME"
TITLE_TYPES = (
    THEATRICAL_MOVIE,
    TV_SERIES,
    TV_MINI_SERIES,
    TV_MOVIE,
    VIDEO_MOVIE,
    VIDEO_GAME,
)

# Minimum vote count and score (inclusive) for a title to count as highly rated.
GOOD_MIN_VOTES = 10001
GOOD_MIN_SCORE = 7.8

TITLE_KEY = ("title", "title_year", "title_num")


def title_key() -> Column:
    """Build a struct join key from title, year and numeral. Unlike plain columns, null struct fields match in joins."""
    return F.struct(*TITLE_KEY)


def title_label(key: Column, separator: str, numeral: bool = True) -> Column:
    """Format a title key as a string. With ``numeral=False``, titles with the same name and year share a label."""
    parts = [key["title"], format_nullable_number(key["title_year"]), key["title_num"]]
    return composite_key(*(parts if numeral else parts[:2]), separator=separator)


def is_tv_series(credit: Column) -> Column:
    """Check whether a credit is for a TV series, indicated by a quoted title."""
    return credit.startswith('"')


def classify_title(credit: Column, details: Column) -> Column:
    """Return a credit's title type. ``details`` is the text that follows the year."""
    return (
        F.when(is_tv_series(credit) & credit.contains("(mini"), TV_MINI_SERIES)
        .when(is_tv_series(credit), TV_SERIES)
        .when(details.contains("(TV)"), TV_MOVIE)
        .when(details.contains("(V)"), VIDEO_MOVIE)
        .when(details.contains("(VG)"), VIDEO_GAME)
        .otherwise(THEATRICAL_MOVIE)
    )


def is_highly_rated(
    min_votes: int = GOOD_MIN_VOTES, min_score: float = GOOD_MIN_SCORE
) -> Column:
    """Return true if a rating meets both thresholds, false if it fails either, and null if the result is unknown."""
    return (F.col("votes") >= min_votes) & (F.col("score") >= min_score)

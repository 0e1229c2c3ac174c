"""Clean raw tab-separated exports of tweets and accounts, given as numbered lines.

The first line of a file sets its expected field count and is treated as data even if it is a header.
"""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions.arrays import materialize_column
from millrace.functions.fields import field_count, split_fields, strip
from millrace.operators.lines import FILE_ORDER, prefilter_head_lines
from millrace.plans.joins import lookup_join

# Export layout: the null marker and the zero-based index of each selected field.
NULL_MARKER = "NULL"
TWEET_FIELDS = {
    "seen_at": 1,
    "written_at": 2,
    "tweet_id": 3,
    "user_id": 5,
    "kind": 9,
    "lang": 10,
    "tweet_text": 11,
    "retweets": 13,
}
GEO_FIELDS = {
    "seen_at": 1,
    "written_at": 2,
    "tweet_id": 3,
    "latitude": 28,
    "longitude": 29,
    "place": 31,
    "place_kind": 32,
    "country": 33,
}
USER_FIELDS = {
    "user_id": 1,
    "screen_name": 4,
    "display_name": 5,
    "description": 6,
    "lang": 8,
    "followers": 9,
    "friends": 10,
    "tweets": 11,
    "favourites": 12,
    "created_at": 16,
    "home_place": 17,
    "utc_offset": 18,
    "verified": 19,
}
# A tweet without geo data has exactly this many null markers in its geo fields.
NO_GEO_NULL_COUNT = 5


def present(value: Column) -> Column:
    """Convert empty strings and ``NULL_MARKER`` to null."""
    return F.when(~value.isin("", NULL_MARKER), value)


def with_field_counts(
    lines: DataFrame, first_lines: DataFrame | None = None
) -> DataFrame:
    """Add the field counts of the file's first line (``expected_fields``) and of each line (``found_fields``).

    Pass ``first_lines`` if the first line of each file is cheaply available.
    """
    if first_lines is None:
        first_lines = prefilter_head_lines(lines, 1)
    num_fields = field_count(F.col("line_text"))
    expected_counts = first_lines.groupBy("file_name").agg(
        F.min_by(num_fields, "line_no").alias("expected_fields")
    )
    return lookup_join(lines, expected_counts, ["file_name"]).select(
        *FILE_ORDER, "expected_fields", num_fields.alias("found_fields"), "line_text"
    )


def uneven_lines(measured: DataFrame) -> DataFrame:
    """Filter the output of ``with_field_counts`` to lines with an unexpected field count."""
    return measured.filter(F.col("found_fields") != F.col("expected_fields"))


def report_field_count_mismatches(exports: Mapping[str, DataFrame]) -> DataFrame:
    """Union the field count mismatches of several ``with_field_counts`` outputs, tagged by ``dump_name``."""
    reports = [
        uneven_lines(df).select(F.lit(name).alias("dump_name"), "*")
        for name, df in exports.items()
    ]
    return reduce(DataFrame.unionByName, reports)


def project_fields(measured: DataFrame, field_indices: Mapping[str, int]) -> DataFrame:
    """Select and trim the given fields, skipping field count mismatches and files with too few fields."""
    expected_count = F.col("expected_fields")
    return (
        measured.filter(expected_count > max(field_indices.values()))
        .withColumn("fields", materialize_column(split_fields(F.col("line_text"))))
        .filter(F.size("fields") == expected_count)
        .select(
            *FILE_ORDER,
            *[
                strip(F.get("fields", index)).alias(name)
                for name, index in field_indices.items()
            ]
        )
    )


def clean_tweets(measured: DataFrame) -> DataFrame:
    """Extract the eight core tweet fields."""
    return project_fields(measured, TWEET_FIELDS)


def format_tweet_lines(measured: DataFrame) -> DataFrame:
    """Clean tweets and format them as numbered, tab-separated lines."""
    return clean_tweets(measured).select(
        *FILE_ORDER, F.concat_ws("\t", *TWEET_FIELDS).alias("line_text")
    )


def clean_users(measured: DataFrame) -> DataFrame:
    """Extract the thirteen core account fields."""
    return project_fields(measured, USER_FIELDS)


def clean_geo(measured: DataFrame) -> DataFrame:
    """Extract the timestamps, ID and geo fields of tweets that have geo data."""
    null_count = sum((F.col(name) == NULL_MARKER).cast("int") for name in GEO_FIELDS)
    return project_fields(measured, GEO_FIELDS).filter(null_count != NO_GEO_NULL_COUNT)


def get_latest_accounts(users: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate cleaned accounts by ``user_id``, keeping ``columns`` from the last line in file order."""
    return (
        users.filter(present(F.col("user_id")).isNotNull())
        .groupBy("user_id")
        .agg(F.max_by(F.struct(*columns), F.struct(*FILE_ORDER)).alias("latest"))
        .select("user_id", "latest.*")
    )

"""Unit tests for column expressions on hand-picked inputs."""

import pytest
from pyspark.sql import functions as F

from millrace.functions import arrays, fields, labels, text, times, titles
from tests.support import make_df, collect_tuples


@pytest.fixture
def check(spark):
    def check_cases(expression, cases: dict, value_type: str = "string"):
        df = make_df(spark, [(value,) for value in cases], f"value {value_type}")
        assert (
            dict(collect_tuples(df.select("value", expression(F.col("value")))))
            == cases
        )

    return check_cases


def test_words_splits_on_non_letters_before_lowercasing(check):
    cases = {
        "¡El Niño, 2x el-niño!": ("el", "niño", "x", "el", "niño"),
        "cafés 漢字😀𝒜": ("cafe", "s", "漢字", "𝒜"),
        "İz": ("i̇z",),
        "123": (),
        None: None,
    }
    check(text.words, cases)


def test_search_terms_keep_decimal_digits(check):
    check(text.search_terms, {"R2-D2 x² ٣": ("r2", "d2", "x", "٣")})


def test_space_tokens_keep_empty_strings(check):
    check(text.space_tokens, {"a  A\tb ": ("a", "", "A\tb", ""), "": ("",)})


def test_first_and_last_words(check):
    check(
        lambda value: text.first_words(value, 2),
        {"1 A, b c": ("a", "b"), "a": ("a",), "?": ()},
    )
    check(
        lambda value: text.last_words(value, 2),
        {"a 𝒜B cd 1": ("𝒜b", "cd"), "a": ("a",), "?": ()},
    )


def test_ngrams_require_at_least_n_tokens(check):
    check(
        lambda value: text.ngrams(text.words(value), 3),
        {"a b c d": ("a b c", "b c d"), "a b": (), "": ()},
    )


def test_ngrams_reject_size_below_one(spark):
    with pytest.raises(ValueError, match="at least one word"):
        text.ngrams(F.col("tokens"), 0)


def test_token_windows_are_right_padded_with_nulls(check):
    check(
        lambda value: text.token_windows(text.words(value), 2),
        {"a b": (("a", "b"), ("b", None)), "": ()},
    )


def test_keywords_match_substrings_case_insensitively(check):
    keywords = ["Sismo", "quake", "sismo"]
    check(
        lambda value: text.contains_any_keyword(value, keywords),
        {"EarthQUAKES": True, "sísmo": False, None: False},
    )
    check(
        lambda value: text.matched_keywords(value, keywords),
        {"quake SISMO sismo": ("sismo", "quake"), None: ()},
    )


def test_item_counts(check):
    check(
        lambda value: arrays.item_counts(text.words(value)),
        {"b a b b": (("a", 1), ("b", 3)), "": ()},
    )


def test_strip_removes_control_characters_but_keeps_non_breaking_spaces(check):
    check(fields.strip, {"\t\x01 a b\r ": "a b", " a ": " a", " ": ""})


def test_split_fields_drops_only_trailing_empty_fields(check):
    cases = {"a\t\tc": ("a", "", "c"), "\ta\t\t": ("", "a"), "": ("",), "\t\t": ()}
    check(fields.split_fields, cases)
    check(
        fields.field_count,
        {line: len(expected_fields) for line, expected_fields in cases.items()},
    )


def test_field_at(check):
    check(
        lambda value: fields.field_at(value, 1),
        {"a\tb\tc\td": "b", "a\t": "", "a": None},
    )


def test_extract_between_returns_first_match(check):
    check(
        lambda value: fields.extract_between(value, "[", "]"),
        {"] [a[b] [c]": "a[b", "[]": "", "[a": None},
    )


def test_to_number_returns_null_for_invalid_input(check):
    cases = {
        "-7": -7,
        "+7": 7,
        " 7": None,
        "7\n": None,
        "7.0": None,
        "2147483648": None,
        "": None,
    }
    check(lambda value: fields.to_number(value, "int", fields.INTEGER_PATTERN), cases)


def test_sortable_count_zero_pads_without_truncating(check):
    check(
        labels.sortable_count, {2: "0000000002", 12345678901: "12345678901"}, "bigint"
    )


def test_plain_decimal_avoids_scientific_notation(check):
    cases = {
        7.0: "7.0",
        1.2345678901234567e-05: "0.000012345678901234568",
        1e10: "10000000000.0",
    }
    check(labels.plain_decimal, cases, "double")


def test_composite_key_uses_placeholder_for_nulls(check):
    check(
        lambda value: labels.composite_key(value, F.lit(1)),
        {"a": "a##1", None: "null##1"},
    )


def test_timestamp_parsing_is_independent_of_session_time_zone(check, configure):
    configure({"spark.sql.session.timeZone": "America/New_York"})
    invalid = dict.fromkeys(
        ["Start_Time", "2021-02-29 00:00:00", "2021-03-14", "2021-03-14 24:00:00", None]
    )
    weekdays = {"2017-09-19 00:07:03.5 rest": 3, "2021-03-14 02:30:00": 1}
    check(
        lambda value: times.day_of_week(times.parse_timestamp_ntz(value)),
        weekdays | invalid,
    )
    millis = {"2017-09-19 00:07:03": 1505779623000}
    check(
        lambda value: times.epoch_millis(times.parse_timestamp_utc(value)),
        millis | invalid,
    )


def test_is_highly_rated_requires_both_thresholds(spark):
    cases = [
        (10001, 7.8, True),
        (10000, 9.0, False),
        (20000, 7.7, False),
        (None, 7.7, False),
        (None, 9.0, None),
    ]
    ratings_df = make_df(spark, [case[:2] for case in cases], "votes int, score double")
    assert (
        collect_tuples(ratings_df.withColumn("good", titles.is_highly_rated())) == cases
    )

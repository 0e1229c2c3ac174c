"""Expressions for tokenisation, n-grams and keyword matching."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

from millrace.functions.arrays import let

WORD_PATTERN = r"\p{L}+"
SEARCH_TERM_PATTERN = r"[\p{L}\p{Nd}]+"
# last_words searches a suffix of this many characters per word before falling back to the full text.
_CHARACTERS_PER_WORD = 24


def _lowercase_tokens(tokens: Column) -> Column:
    # Lowercase after tokenising, because lowercasing can expand a letter into a letter plus a combining mark.
    # Joining and re-splitting supports codegen, whereas a lambda over the tokens would be interpreted.
    return F.array_remove(F.split(F.lower(F.array_join(tokens, " ")), " "), "")


def extract_letter_tokens(text: Column | str) -> Column:
    """Extract maximal runs of Unicode letters, preserving case."""
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def words(text: Column | str) -> Column:
    """Tokenise text into lowercase runs of Unicode letters. All other characters are delimiters."""
    return _lowercase_tokens(extract_letter_tokens(text))


def has_word(text: Column | str) -> Column:
    """Check whether the text contains any ``words``, without tokenising it."""
    return F.rlike(text, F.lit(WORD_PATTERN))


def search_terms(text: Column | str) -> Column:
    """Tokenise text into lowercase runs of Unicode letters and decimal digits."""
    return _lowercase_tokens(F.regexp_extract_all(text, F.lit(SEARCH_TERM_PATTERN), 0))


def space_tokens(text: Column | str) -> Column:
    """Split text on single spaces, preserving case, punctuation and empty tokens."""
    return F.split(text, " ", -1)


def _truncate_to_words(text: Column | str, count: int) -> Column:
    return F.regexp_extract(text, rf"^(?:\P{{L}}*+\p{{L}}++){{0,{count}}}", 0)


def first_words(text: Column | str, count: int) -> Column:
    """Return the first ``count`` tokens of ``words(text)`` without tokenising the rest."""
    return words(_truncate_to_words(text, count))


def last_words(text: Column | str, count: int) -> Column:
    """Return the last ``count`` tokens of ``words(text)`` without tokenising the rest."""
    reversed_suffix = F.reverse(F.right(text, F.lit(_CHARACTERS_PER_WORD * count)))
    suffix_match = F.regexp_extract(
        reversed_suffix, rf"^(?:\P{{L}}*+\p{{L}}++){{{count}}}\P{{L}}", 0
    )
    return words(
        F.reverse(
            F.coalesce(
                F.nullif(suffix_match, F.lit("")),
                _truncate_to_words(F.reverse(text), count),
            )
        )
    )


def validate_ngram_size(n: int) -> None:
    """Raise ``ValueError`` if the n-gram size is less than 1."""
    if n < 1:
        raise ValueError(f"an n-gram needs at least one word, but n is {n}")


def ngrams(tokens: Column, n: int) -> Column:
    """Build space-separated n-grams. Returns an empty array if there are fewer than ``n`` tokens."""
    validate_ngram_size(n)
    if n == 1:
        return tokens

    def build_ngrams(items: Column) -> Column:
        start_tokens = F.slice(items, 1, F.greatest(F.size(items) - (n - 1), F.lit(0)))
        return F.transform(
            start_tokens,
            lambda first, i: F.concat_ws(
                " ", first, *[items[i + offset] for offset in range(1, n)]
            ),
        )

    return let(tokens, build_ngrams)


def token_windows(tokens: Column, n: int) -> Column:
    """Build a sliding window of ``n`` tokens at each position, as a null-padded struct of ``token1``, ``token2``, etc.

    Unlike ``ngrams``, this uses no lambda and so supports codegen. ``tokens`` is evaluated ``n`` times.
    """
    validate_ngram_size(n)
    shifted = [
        F.slice(tokens, position, F.size(tokens)).alias(f"token{position}")
        for position in range(2, n + 1)
    ]
    return F.arrays_zip(tokens.alias("token1"), *shifted)


def window_ngram(n: int) -> Column:
    """Join the first ``n`` tokens of a ``token_windows`` row into an n-gram, or return null if there are too few."""
    suffix_parts = [
        part
        for position in range(2, n + 1)
        for part in (F.lit(" "), F.col(f"token{position}"))
    ]
    return F.concat("token1", *suffix_parts)


def contains_any_keyword(text: Column | str, keywords: Sequence[str]) -> Column:
    """Check whether the text contains any keyword as a case-insensitive substring. Returns false for null text."""
    lower_text = F.lower(text)
    has_match = reduce(
        or_,
        (lower_text.contains(keyword.lower()) for keyword in keywords),
        F.lit(False),
    )
    return F.coalesce(has_match, F.lit(False))


def matched_keywords(text: Column | str, keywords: Sequence[str]) -> Column:
    """Return the keywords found in the text, lowercased and deduplicated."""
    candidates = F.array(
        *[F.lit(keyword) for keyword in dict.fromkeys(map(str.lower, keywords))]
    )
    return let(
        F.lower(text),
        lambda lower_text: F.filter(
            candidates, lambda keyword: lower_text.contains(keyword)
        ),
    )

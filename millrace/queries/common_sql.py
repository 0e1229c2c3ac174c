"""Shared DuckDB SQL fragments."""


def trim_text(text: str) -> str:
    """Return SQL that trims leading and trailing characters up to U+0020."""
    return rf"regexp_replace({text}, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')"


def word_list(text: str) -> str:
    """Return SQL that tokenizes the text into lowercase sequences of letters."""
    return rf"[lower(w) FOR w IN regexp_extract_all({text}, '\p{{L}}+')]"


def parse_timestamp(text: str) -> str:
    """Return SQL that parses the text's leading timestamp, or yields null if it is missing or invalid."""
    return f"""CASE WHEN regexp_matches({text}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
        THEN try_strptime(left({text}, 19), '%Y-%m-%d %H:%M:%S') END"""


def mentions_quake(text: str) -> str:
    """Return a SQL predicate that checks whether the text contains an earthquake keyword."""
    return f"coalesce(regexp_matches(lower({text}), 'terremoto|temblor|sismo|quake'), false)"


def title_keys_equal(left: str, right: str) -> str:
    """Return a SQL join condition on the title key, null-safe on year and number."""
    return f"""{left}.title = {right}.title AND {left}.title_year IS NOT DISTINCT FROM {right}.title_year
        AND {left}.title_num IS NOT DISTINCT FROM {right}.title_num"""

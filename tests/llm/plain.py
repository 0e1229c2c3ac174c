"""Pure-Python reference implementations of the operators."""

import base64
import hashlib
import re
from collections import Counter
from fractions import Fraction
from itertools import combinations

from tests.llm.support import split_on_ascii_whitespace, ascii_lower

BASE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def is_valid(pii_type: str, value: str) -> bool:
    digits = [int(character) for character in reversed(value) if character.isdigit()]
    if pii_type == "ip":
        return all(int(octet) <= 255 for octet in value.split("."))
    if pii_type == "card":
        return (
            12 <= len(digits) <= 19
            and sum(digits[::2] + [sum(divmod(2 * d, 10)) for d in digits[1::2]]) % 10
            == 0
        )
    return pii_type == "email" or 9 <= len(digits) <= 15


def find_base_pii_spans(text: str | None) -> list[tuple]:
    matches = [
        (pii_type, match)
        for pii_type, pattern in BASE_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
    ]
    return sorted(
        [
            (pii_type, *match.span())
            for pii_type, match in matches
            if is_valid(pii_type, match[0])
        ],
        key=lambda span: span[1],
    )


def compute_base_quality_counts(text: str | None) -> tuple:
    words = split_on_ascii_whitespace(text)
    lines = [
        line for line in (text or "").split("\n") if split_on_ascii_whitespace(line)
    ]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(words) < 50 or 2 * len(repeated_positions) > len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        failed,
    )


def shingles(text: str | None, width: int) -> set[tuple]:
    words = split_on_ascii_whitespace(ascii_lower(text))
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, 1))
    } - {()}


def meets_jaccard_threshold(left: set, right: set, threshold: Fraction) -> bool:
    overlap = len(left & right)
    return overlap > 0 and overlap >= threshold * (len(left) + len(right) - overlap)


def brute_force_jaccard_join(
    texts: list[str | None], width: int, threshold: Fraction
) -> tuple[list[tuple], list[tuple]]:
    """Return the document groups and the links between first occurrences of each text. Document IDs start at 0."""
    texts = [text or "" for text in texts]
    shingle_sets, components = [shingles(text, width) for text in texts], list(
        range(len(texts))
    )
    links = [
        pair
        for pair in combinations(components, 2)
        if meets_jaccard_threshold(
            shingle_sets[pair[0]], shingle_sets[pair[1]], threshold
        )
    ]
    for pair in links:
        low, high = sorted(components[doc_id] for doc_id in pair)
        components = [
            low if component == high else component for component in components
        ]
    degrees = Counter(doc_id for pair in links for doc_id in pair)
    canonical_ids = [texts.index(text) for text in texts]
    groups = [
        (n, len(shingle_sets[n]), components[n], degrees[n], canonical_ids[n])
        for n in range(len(texts))
    ]
    return groups, [
        pair
        for pair in links
        if all(canonical_ids[doc_id] == doc_id for doc_id in pair)
    ]


def payload_length_and_digest(html: str | None) -> tuple[int, str]:
    payload = (html or "").encode()
    return len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode()

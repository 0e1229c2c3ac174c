"""Test exact deduplication against a pure-Python reference implementation."""

import random
from collections import defaultdict

import pytest

from millrace.llm.exact_dedup import drop_copies, find_exact_duplicates
from tests.llm.support import (
    DOCS_SCHEMA,
    corpus,
    ascii_lower,
    generate_text,
    is_jvm_only_plan,
    sha256,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, make_df, collect_tuples


def expected_groups(rows: list[tuple]) -> list[tuple]:
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[ascii_lower(text)].append(doc_id)
    result = []
    for text, ids in groups.items():
        ids.sort(key=lambda doc_id: (doc_id is None, -(doc_id or 0)))
        result += [
            (doc_id, ids[0], len(ids), rank == 0, sha256(text))
            for rank, doc_id in enumerate(ids)
        ]
    return result


def test_distinguishes_texts_when_all_hashes_collide(spark):
    rng = random.Random(1)
    texts = [
        "".join(rng.choices("aAbé", [6, 6, 1, 1], k=rng.randrange(12)))
        for _ in range(400)
    ]
    rows = [
        *enumerate([*texts, None, "", "É", "é", "a\0", "a "]),
        (None, "x"),
        (None, "X"),
        (None, "a"),
    ]
    rows += [(999, "twice"), (999, "twice"), (999, "Twice"), (999, "other")]
    assert_same_rows(
        find_exact_duplicates(
            make_df(spark, rows, DOCS_SCHEMA), block_bytes=3, buckets=1
        ),
        expected_groups(rows),
    )


def test_distinguishes_long_texts_differing_by_one_byte(spark):
    long_text = generate_text(150_000, 1)
    rows = list(
        enumerate(
            [
                long_text,
                long_text.upper(),
                long_text + " ",
                long_text[:400_000] + "#" + long_text[400_001:],
                long_text[: 2**18],
            ]
        )
    )
    result = find_exact_duplicates(make_df(spark, rows, DOCS_SCHEMA), block_bytes=2**17)
    assert_same_rows(result, expected_groups(rows))
    assert is_jvm_only_plan(result)


def test_counts_all_rows_in_skewed_group(spark, as_if_large):
    rows = [(n, "One Text" if n % 3 else f"text {n}") for n in range(900)]
    assert_same_rows(
        find_exact_duplicates(make_df(spark, rows, DOCS_SCHEMA), block_bytes=5),
        expected_groups(rows),
    )


def test_deduplication_preserves_columns_and_values(spark):
    docs = with_conflicting_columns(
        make_df(
            spark, [(1, "a"), (2, "A"), (2, "A"), (3, None), (None, "b")], DOCS_SCHEMA
        ),
        "kept",
    )
    deduplicated = drop_copies(docs)
    assert deduplicated.columns == docs.columns
    expected = [(2, "A", "mine"), (3, None, "mine"), (None, "b", "mine")]
    assert_same_rows(deduplicated.select("doc_id", "text", "row_key"), expected)


def test_empty_input_returns_no_rows(spark):
    assert collect_tuples(find_exact_duplicates(corpus(spark, []))) == []


def test_rejects_zero_block_size(spark):
    with pytest.raises(ValueError, match="at least one byte"):
        find_exact_duplicates(corpus(spark, ["a"]), block_bytes=0)

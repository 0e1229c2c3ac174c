"""Test source mixing: hand-computed targets, exact word budgets and output texts."""

import random
from collections import Counter

import pytest

from millrace.llm.mixing import named_weights, plan_mix, plan_default_mix
from tests.llm.support import (
    DOCS_WITH_SOURCE_SCHEMA,
    split_on_ascii_whitespace,
    generate_text,
    is_jvm_only_plan,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, make_df, collect_tuples


def generate_documents(word_counts: dict[str | None, int]) -> list[tuple]:
    """Generate random-length documents that add up to the given word count for each source."""
    rng, rows = random.Random(1), []
    for source, remaining in word_counts.items():
        while remaining:
            n_words = min(remaining, rng.randint(1, 12))
            rows.append((len(rows), generate_text(n_words, len(rows)), source))
            remaining -= n_words
    return rows


# The weights are 5, 2, 1, 5 and 2, and the budget is 9,150 words. "B" and "empty" are capped immediately at twice their
# size. Redistributing the remainder caps "é" and then the null source, leaving 2,950 words for "a".
SOURCE_WORD_COUNTS = {"B": 100, "a": 3000, "é": 2000, None: 1000}
TARGET_WORD_COUNTS = {"B": 200, "a": 2950, "empty": 0, "é": 4000, None: 2000}
ROWS = [
    *generate_documents(SOURCE_WORD_COUNTS),
    (9000, None, "empty"),
    (9001, " \n", "a"),
    (None, "", None),
]


@pytest.fixture(scope="module")
def mix(spark):
    return plan_default_mix(
        with_conflicting_columns(
            make_df(spark, ROWS, DOCS_WITH_SOURCE_SCHEMA), "epoch", "copies", "target"
        )
    )


@pytest.fixture(scope="module")
def allocation(mix):
    return mix.allocation().collect()


def test_allocation_matches_target_for_each_source(allocation):
    assert {row.source: row.target for row in allocation} == pytest.approx(
        TARGET_WORD_COUNTS
    )
    assert {
        source: sum(row.taken for row in allocation if row.source == source)
        for source in TARGET_WORD_COUNTS
    } == TARGET_WORD_COUNTS
    expected = [
        (
            doc_id,
            len(split_on_ascii_whitespace(text)),
            SOURCE_WORD_COUNTS.get(source, 0),
        )
        for doc_id, text, source in ROWS
    ]
    assert_same_rows(
        [(row.doc_id, row.size, row.source_size) for row in allocation], expected
    )


def test_each_epoch_completes_before_next_starts(allocation):
    assert all(row.taken == 2 * row.size for row in allocation if row.source != "a")
    assert all(row.taken <= row.size for row in allocation if row.source == "a")
    assert sum(0 < row.taken < row.size for row in allocation) <= 1


def test_output_word_counts_match_allocation(mix, allocation):
    documents = mix.documents("epoch")
    texts_by_id = {doc_id: text for doc_id, text, _ in ROWS}
    word_counts = Counter()
    rows = documents.collect()
    for row in rows:
        assert texts_by_id[row.doc_id].startswith(row.text) and row.copies == "mine"
        word_counts[row.doc_id] += len(split_on_ascii_whitespace(row.text))
    assert word_counts == {row.doc_id: row.taken for row in allocation if row.taken}
    assert len({(row.doc_id, row.epoch) for row in rows}) == len(rows)
    assert is_jvm_only_plan(documents)


def test_allocation_is_independent_of_row_order_and_partitioning(
    spark, allocation, as_if_large, configure
):
    configure({"spark.sql.shuffle.partitions": "3"})
    assert_same_rows(
        plan_default_mix(
            make_df(spark, ROWS[::-1], DOCS_WITH_SOURCE_SCHEMA)
        ).allocation(),
        allocation,
    )


def test_truncation_is_exact_for_duplicate_rows_and_long_texts(spark):
    rows = [(None, "one two\tthree", "copies")] * 300 + [
        (1, generate_text(100_000, 1), "long"),
        (2, "left out", "unlisted"),
    ]
    weights = named_weights({"copies": 1201, "long": 99_701})
    mixed = collect_tuples(
        plan_mix(make_df(spark, rows, DOCS_WITH_SOURCE_SCHEMA), weights)
        .documents()
        .select("source", "text")
    )
    assert Counter(text for source, text in mixed if source == "copies") == {
        "one two\tthree": 400,
        "one": 1,
    }
    assert [
        (source, len(split_on_ascii_whitespace(text)))
        for source, text in mixed
        if source != "copies"
    ] == [("long", 99_701)]


def test_empty_input_returns_empty_mix(spark):
    empty_mix = plan_default_mix(make_df(spark, [], DOCS_WITH_SOURCE_SCHEMA))
    assert empty_mix.allocation().collect() == empty_mix.documents().collect() == []


def test_rejects_negative_weight(spark):
    with pytest.raises(ValueError, match="weight of zero or more"):
        plan_mix(
            make_df(spark, ROWS[:3], DOCS_WITH_SOURCE_SCHEMA), named_weights({"B": -1})
        )

"""Tests for order-dependent text operators on input that spans many scan cells."""

import random
from collections import Counter
from itertools import groupby

import pytest

from millrace.operators import film_lists, lines, ngrams
from millrace.queries.text import ngram_count_per_document
from millrace.sources.schemas import DOCUMENTS, FILM_LISTS, NUMBERED_LINES
from millrace.sources.tables import read_table
from tests.odd_tables import make_numbered_lines
from tests.support import (
    assert_same_rows,
    make_df,
    max_partition_fraction,
    reference_tokenize,
    get_physical_plan,
    measure_shuffle_bytes,
    write_table,
)

TEXTS = list(
    enumerate(
        random.Random(5).choices([None, "", "42", "a", "B", "a, b", "c a b c a"], k=60)
    )
)


def all_ngrams(n: int) -> list[str]:
    words = [word for _, text in TEXTS for word in reference_tokenize(text)]
    return [" ".join(words[start : start + n]) for start in range(len(words) - n + 1)]


def random_words(count: int, seed: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices("abcdefghijklmnop", k=7)) for _ in range(count)]


@pytest.mark.parametrize("n", [1, 4])
def test_ngram_sequence_spans_short_and_empty_texts(spark, tiny_cells, n):
    sequence = ngrams.ngram_sequence(
        make_df(spark, TEXTS, DOCUMENTS), "text", ["doc_id"], n
    )
    assert_same_rows(sequence, enumerate(all_ngrams(n), start=1))


def test_ngrams_that_span_several_texts_are_counted_once(spark, tiny_cells):
    occurrences = ngrams.ngrams_across_texts(
        make_df(spark, TEXTS, DOCUMENTS), "text", ["doc_id"], [1, 2, 5]
    )
    expected = [
        (n, *entry) for n in (1, 2, 5) for entry in Counter(all_ngrams(n)).items()
    ]
    assert_same_rows(ngrams.count_ngrams(occurrences), expected)


def test_count_ngrams_shuffles_fewer_bytes_than_group_by(spark, configure):
    configure({"spark.sql.adaptive.enabled": "false"})
    rng = random.Random(7)
    # Use random words so that nearly every n-gram is unique.
    texts = [
        (doc_id, "".join(rng.choices("abcdefghijkl  ", k=2000))) for doc_id in range(40)
    ]
    occurrences = ngrams.ngrams_within_texts(
        make_df(spark, texts, DOCUMENTS), "text", [2, 3]
    )
    counts = ngrams.count_ngrams(occurrences)
    baseline = occurrences.groupBy("n", "ngram").count()
    assert measure_shuffle_bytes(counts) < 0.65 * measure_shuffle_bytes(baseline)
    assert_same_rows(counts, baseline)


def test_count_ngrams_merges_chunks_with_nulls_and_special_characters(
    spark, configure, monkeypatch
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    monkeypatch.setattr("millrace.operators.ngrams._BATCHES_AT_ONCE", 2)
    keys = [
        (2, "a b"),
        (3, "a b"),
        (3, "a b c"),
        (3, "a b \n"),
        (3, "a b ñ"),
        (1, ""),
        (2, None),
        (None, "a"),
    ]
    occurrences = random.Random(7).choices(keys, k=300)
    expected = [(*key, count) for key, count in Counter(occurrences).items()]
    assert_same_rows(
        ngrams.count_ngrams(make_df(spark, occurrences, "n int, ngram string")),
        expected,
    )


def test_ngrams_with_shared_prefix_are_spread_across_partitions(spark):
    occurrences = [(3, f"of the {i}") for i in range(2000)]
    counts = ngrams.count_ngrams(make_df(spark, occurrences * 2, "n int, ngram string"))
    assert_same_rows(counts, [(*occurrence, 2) for occurrence in occurrences])
    assert max_partition_fraction(counts) < 0.5


def test_colocating_trigrams_with_their_prefix_bigram_reduces_shuffle_bytes(
    spark, configure, tmp_path
):
    configure({"spark.sql.adaptive.enabled": "false"})
    for doc_id in range(4):
        document = (doc_id, " ".join(random_words(5000, doc_id)))
        write_table(
            tmp_path / "documents.parquet" / f"{doc_id}.parquet", [document], DOCUMENTS
        )
    occurrences = ngrams.ngrams_within_texts(
        read_table(spark, str(tmp_path), "documents"), "text", [2, 3]
    )
    colocated = ngram_count_per_document(spark, str(tmp_path))
    baseline = ngrams.count_ngrams(occurrences)
    assert measure_shuffle_bytes(colocated) < 0.85 * measure_shuffle_bytes(baseline)
    assert_same_rows(colocated, baseline)


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_hot_bigram_in_one_long_text_is_spread_across_partitions(
    spark, configure, broadcast_limit
):
    configure({"spark.sql.autoBroadcastJoinThreshold": broadcast_limit})
    texts = make_df(spark, [(1, " of the ".join(random_words(150_000, 1)))], DOCUMENTS)
    counts = ngrams.count_ngrams(
        ngrams.ngrams_within_texts(texts, "text", [3]),
        ngrams.find_hot_bigrams(texts, "text"),
    )
    assert ("Broadcast" in get_physical_plan(counts)) == (broadcast_limit != "-1")
    assert (
        max_partition_fraction(counts.filter(counts.ngram.startswith("of the "))) < 0.5
    )


@pytest.mark.parametrize("common_from", [0, 20, 10**6])
def test_edge_case_ngram_counts_do_not_depend_on_hot_bigram_threshold(
    spark, monkeypatch, tmp_path, common_from
):
    monkeypatch.setattr("millrace.operators.ngrams._PROBED_SHARE", 1.0, raising=False)
    monkeypatch.setattr(
        "millrace.operators.ngrams._COMMON_PAIR_COUNT", common_from, raising=False
    )
    texts = [*TEXTS, *TEXTS, (None, "Año\nb  c")]
    write_table(tmp_path / "documents.parquet", texts, DOCUMENTS)
    expected = Counter(
        (n, " ".join(words[start : start + n]))
        for words in (reference_tokenize(text) for _, text in texts)
        for n in (2, 3)
        for start in range(len(words) - n + 1)
    )
    assert_same_rows(
        ngram_count_per_document(spark, str(tmp_path)),
        [(*key, cnt) for key, cnt in expected.items()],
    )


@pytest.mark.parametrize("count, gap", [(200, 1), (800, 1), (200, 9)])
def test_boundary_ngrams_per_task_stay_bounded_as_input_grows(
    spark, monkeypatch, count, gap
):
    monkeypatch.setattr("millrace.plans.scans.ROW_CELL_BITS", 2)
    monkeypatch.setattr("millrace.plans.scans.SUMMARY_CELL_BITS", 5)
    monkeypatch.setattr("millrace.plans.scans._ROWS_PER_TASK", 50, raising=False)
    texts = make_df(spark, [(i * gap, "ab"[i % 2]) for i in range(count)], DOCUMENTS)
    boundary_ngrams = ngrams.ngrams_across_texts(
        texts, "text", ["doc_id"], [2]
    ).checkpoint()
    assert_same_rows(
        boundary_ngrams, [(2, "b a" if i % 2 else "a b") for i in range(count - 1)]
    )
    assert max_partition_fraction(boundary_ngrams) * count < 100


def test_runs_span_cells_but_not_files(spark, tiny_cells):
    rows = make_numbered_lines(
        "one", ["a"] * 50 + ["b", "a", "", ""] + ["a"] * 9
    ) + make_numbered_lines("two", "aab", step=30)
    runs = [list(run) for _, run in groupby(rows, lambda row: (row[0], row[2]))]
    expected = [(*run[0], len(run), f"{len(run):010}") for run in runs]
    assert_same_rows(lines.run_lengths(make_df(spark, rows, NUMBERED_LINES)), expected)


def test_star_name_is_forward_filled_across_cells(spark, tiny_cells):
    block = ["Long, Lee\tFilm 1 (2000)", *[f"\tFilm {n} (2000)" for n in range(2, 71)]]
    rows = make_numbered_lines(
        "list", [*block, "", "", "Next, Ned\tFilm 73 (2000)"], "actors"
    )
    parsed = film_lists.parse_cast_lists(
        make_df(spark, rows, FILM_LISTS), header_lines=0
    )
    expected = [(n, "Long, Lee", f"Film {n}") for n in range(1, 71)] + [
        (73, "Next, Ned", "Film 73")
    ]
    assert_same_rows(
        film_lists.accepted_credits(parsed).select("line_no", "star", "title"), expected
    )

"""Test the named corpus queries on the sample tables against SQL, Python, SentencePiece or held-out labels."""

import os
import zlib
from collections import Counter
from fractions import Fraction

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor

from millrace.llm import queries, queries_sql
from millrace.llm.piece_model import DEFAULT_MODEL
from tests.llm import plain
from tests.llm.support import split_on_ascii_whitespace, sha256
from tests.support import assert_same_rows, run_sql, sample_folder


@pytest.fixture(scope="module")
def folder():
    return sample_folder("sf0.01")


def read_column_by_id(folder: str, table_name: str, column: str) -> dict:
    table = pq.read_table(f"{folder}/{table_name}.parquet")
    return dict(zip(table[0].to_pylist(), table[column].to_pylist()))


@pytest.fixture(scope="module")
def texts(folder):
    return read_column_by_id(folder, "documents", "text")


def assign_fold(doc_id: int, num_folds: int) -> int:
    return zlib.crc32(str(doc_id).encode()) % num_folds


@pytest.mark.parametrize("name", ["exact_copies", "boilerplate_removal"])
def test_matches_sql(spark, folder, name):
    result = getattr(queries, name)(spark, folder)
    expected = run_sql(getattr(queries_sql, name.upper()), folder)
    assert result.columns == expected.column_names
    assert_same_rows(result, expected)


def test_pii_detection_matches_python_reference(spark, folder, texts):
    rows = queries.personal_data(spark, folder).collect()
    assert sorted(row.doc_id for row in rows) == sorted(texts)
    for row in rows:
        spans = plain.find_base_pii_spans(text := texts[row.doc_id])
        serialized_spans = [":".join(map(str, span)) for span in spans]
        counts = [
            sum(span[0] == pii_type for span in spans)
            for pii_type in plain.BASE_PATTERNS
        ]
        assert row[1:6] == (*counts, sha256(",".join(serialized_spans))) and set(
            serialized_spans
        ) <= set(row.spans.split(","))
        assert not row.spans or any(char.isdigit() for char in text) or "AKIA" in text


def test_token_digests_match_sentencepiece(spark, folder, texts):
    tokenizer = SentencePieceProcessor(
        model_file=os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    )
    expected = [
        (
            doc_id,
            len(ids),
            sha256(",".join(map(str, ids))),
            sha256(tokenizer.decode(ids)),
        )
        for doc_id, ids in zip(texts, tokenizer.encode(list(texts.values())))
    ]
    assert_same_rows(queries.token_digests(spark, folder), expected)


def test_source_mix_meets_word_targets(spark, folder, texts):
    rows = queries.source_mix(spark, folder).collect()
    sampled_words = Counter()
    assert {row.doc_id: row.size for row in rows} == {
        doc_id: len(split_on_ascii_whitespace(text)) for doc_id, text in texts.items()
    }
    for row in rows:
        assert row.taken <= 2 * row.size
        sampled_words[row.source, row.target] += row.taken
    assert all(
        abs(word_count - target) <= 0.5
        for (_, target), word_count in sampled_words.items()
    )
    assert sum(target for _, target in sampled_words) == pytest.approx(
        1.5 * sum(row.size for row in rows)
    )


def test_near_duplicates_match_brute_force(spark, folder, texts):
    groups, _ = plain.brute_force_jaccard_join(
        [texts[doc_id] for doc_id in range(len(texts))], 4, Fraction(85, 100)
    )
    assert_same_rows(queries.near_copies(spark, folder), groups)


def test_archived_pages_match_python_reference(spark, folder):
    pages = read_column_by_id(folder, "pages", "html")
    first_ids = {html: page_id for page_id, html in sorted(pages.items(), reverse=True)}
    record_info = {
        id_: (
            ("response", None)
            if first_ids[html] == id_
            else ("revisit", first_ids[html])
        )
        for id_, html in pages.items()
    }
    expected = [
        (page_id, *plain.payload_length_and_digest(html), *record_info[page_id])
        for page_id, html in pages.items()
    ]
    assert_same_rows(queries.archived_pages(spark, folder), expected)


def test_language_detection_is_accurate_on_held_out_docs_without_label_leakage(
    spark, folder, tmp_path
):
    table = pq.read_table(f"{folder}/documents.parquet")
    true_labels = read_column_by_id(folder, "documents", "lang")
    masked_labels = pa.array(
        [
            "xx" if assign_fold(doc_id, 4) == 2 else lang
            for doc_id, lang in true_labels.items()
        ]
    )
    pq.write_table(
        table.drop_columns("lang").append_column("lang", masked_labels),
        tmp_path / "documents.parquet",
    )
    rows = queries.languages(spark, str(tmp_path)).collect()
    assert {row.doc_id: row.held_out for row in rows} == {
        doc_id: assign_fold(doc_id, 4) == 2 for doc_id in true_labels
    }
    correct = [row.lang_pred == true_labels[row.doc_id] for row in rows if row.held_out]
    assert sum(correct) >= 0.98 * len(correct)


def test_quality_scores_are_accurate_on_held_out_docs(spark, folder, texts):
    labels = read_column_by_id(folder, "labels", "quality")
    rows = queries.quality_scores(spark, folder).collect()
    assert {row.doc_id: row.held_out for row in rows} == {
        doc_id: assign_fold(doc_id, 5) == 0 for doc_id in texts
    }
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in rows
    )
    correct = [
        row.predicted == labels[row.doc_id]
        for row in rows
        if row.held_out and row.doc_id in labels
    ]
    assert sum(correct) >= 0.95 * len(correct)


def test_quality_verdicts_keep_clean_and_reject_low_quality_docs(spark, folder, texts):
    labels = read_column_by_id(folder, "labels", "quality")
    rows = queries.quality_verdicts(spark, folder).collect()
    assert_same_rows(
        [row[:7] for row in rows],
        [
            (doc_id, *plain.compute_base_quality_counts(text))
            for doc_id, text in texts.items()
        ],
    )
    correct = [
        row.kept == labels[row.doc_id]
        for row in rows
        if row.doc_id in labels and not row.base_failed
    ]
    assert sum(correct) >= 0.99 * len(correct)

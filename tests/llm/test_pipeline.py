"""Test the corpus pipeline and CLI jobs on synthetic documents with injected data quality issues."""

import json
from collections import Counter

import pytest

import corpus_pipeline
from millrace.llm import cli
from millrace.plans.checkpoints import checkpoint_as_table
from tests.llm.support import (
    split_on_ascii_whitespace,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, make_df, collect_tuples, write_table

DOCUMENTS = "doc_id bigint, text string, lang string, source string, n_chars bigint"
CLEAN_TEXTS = {doc_id: generate_text(80, doc_id) for doc_id in range(10, 30)} | {
    None: generate_text(80, 1),
    30: generate_text(60_000, 2),
}
REJECTED_TEXTS = {0: None, 1: "", 2: "too short", 3: "spam ### " * 60}
DUPLICATES = {4: CLEAN_TEXTS[10], 5: CLEAN_TEXTS[10].capitalize()}
NEAR_DUPLICATES = {40: f"{CLEAN_TEXTS[11]} more", 41: f"even {CLEAN_TEXTS[11]} more"}
TEXTS = {**CLEAN_TEXTS, **REJECTED_TEXTS, **DUPLICATES, **NEAR_DUPLICATES}
ROWS = [
    (doc_id, TEXTS[doc_id], None, [None, "web"][(doc_id or 0) % 2], None)
    for doc_id in [*TEXTS, 12]
]


def test_each_stage_transforms_rows_and_preserves_columns(spark):
    docs = with_conflicting_columns(
        make_df(spark, ROWS, DOCUMENTS), "kept", "ids", "epoch"
    )
    rows_by_stage = {}
    input_dtypes = docs.dtypes
    for name, stage in corpus_pipeline.PIPELINE_STAGES:
        assert docs.dtypes == input_dtypes
        docs = checkpoint_as_table(stage(spark, docs, "unused"), name)
        rows_by_stage[name] = docs.collect()
    id_counts = {
        name: Counter(row.doc_id for row in rows)
        for name, rows in rows_by_stage.items()
    }
    assert id_counts["quality_rules"] == Counter(
        [*CLEAN_TEXTS, *DUPLICATES, *NEAR_DUPLICATES, 12]
    )
    assert id_counts["exact_dedup"] == Counter([*CLEAN_TEXTS, *NEAR_DUPLICATES])
    assert id_counts["jaccard_join"] == Counter([*CLEAN_TEXTS])
    assert sum(
        len(split_on_ascii_whitespace(row.text))
        for row in rows_by_stage["source_mixing"]
    ) == 1.5 * (21 * 80 + 60_000)
    assert all(row.n_chars == len(row.text) for row in rows_by_stage["source_mixing"])
    assert id_counts["sentencepiece"] == id_counts["source_mixing"]
    assert all(
        row.round_trips and row.n_tokens == len(row.ids) > 0
        for row in rows_by_stage["sentencepiece"]
    )


def test_empty_input_returns_no_rows(spark, tmp_path):
    write_table(tmp_path / "documents.parquet", [], DOCUMENTS)
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


@pytest.fixture
def command(spark, capsys):
    """Return a function that runs a CLI command and parses its JSON report."""

    def run(*args) -> dict:
        cli.main([*map(str, args)])
        return json.loads(capsys.readouterr().out)

    return run


@pytest.fixture
def documents(tmp_path):
    duplicates = [
        (1, "Mail a@b.cc\nMenu", "en", "a", 0),
        (2, "mail a@b.cc\nMenu", "en", "b", 0),
    ]
    return write_table(
        tmp_path / "documents",
        [*duplicates, (3, generate_text(60, 1), "xx", "c", 0)],
        DOCUMENTS,
    )


@pytest.mark.parametrize(
    "job, options, report",
    [
        ("apply-quality-rules", [], {"documents": 1}),
        ("redact", [], {"documents": 3, "spans": 2}),
        ("drop-copies", [], {"documents": 2}),
        ("drop-near-copies", ["--width", 1], {"documents": 2}),
        (
            "remove-boilerplate",
            ["--min-sites", 2],
            {"documents": 3, "removed_lines": 2},
        ),
        ("mix-sources", ["a=1", "--max-epochs", 5], {"documents": 5}),
    ],
)
def test_job_writes_documents_and_reports_counts(
    spark, command, documents, output, job, options, report
):
    assert command(job, documents, output, *options) == report
    assert spark.read.parquet(output).count() == report["documents"]


def test_jobs_add_languages_quality_scores_and_token_ids(
    spark, command, documents, tmp_path, output
):
    labels = write_table(
        tmp_path / "labels", [(1, 0), (3, 1)], "doc_id bigint, quality int"
    )
    command("identify-languages", documents, documents, tmp_path / "identified")
    command("score-quality", tmp_path / "identified", labels, tmp_path / "scored")
    report = command("tokenise", tmp_path / "scored", output)
    result = spark.read.parquet(output)
    assert_same_rows(
        result.selectExpr("lang = lang_pred", "round(score)"),
        [(True, 0.0), (True, 0.0), (True, 1.0)],
    )
    assert report == {
        "documents": 3,
        "tokens": sum(len(ids) for (ids,) in collect_tuples(result.select("ids"))),
    }


def test_pages_round_trip_through_archive_jobs(spark, command, tmp_path, output):
    rows = [(1, "u:1", "<p>"), (2, "u:2", "<p>")]
    pages = write_table(
        tmp_path / "pages", rows, "page_id bigint, url string, html string"
    )
    command("write-archives", pages, tmp_path / "whole")
    report = command("normalise-archives", tmp_path / "whole", tmp_path / "seekable")
    assert (report["records"], report["damaged"]) == (2, 0)
    assert command("read-archives", tmp_path / "seekable", output) == {"pages": 2}
    assert_same_rows(
        spark.read.parquet(output).select("html", "refers_to"),
        [("<p>", None), ("<p>", 1)],
    )

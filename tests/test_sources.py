"""Tests for readers, writers and stored tables."""

from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from millrace.sources import delimited, schemas
from millrace.sources.lines import (
    read_first_lines,
    read_numbered_lines,
    read_sequenced_lines,
    write_lines,
)
from millrace.sources.stored import TableSpec, merge_latest_by, merge_sum_by
from tests.support import (
    assert_same_rows,
    make_df,
    collect_tuples,
    write_file,
    read_output_lines,
)

COUNTS = TableSpec("word string, cnt bigint", merge_sum_by("word"))


def test_line_numbers_are_preserved_across_input_splits(spark, tmp_path, configure):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "300",
            "spark.sql.files.openCostInBytes": "10",
        }
    )
    files = {
        "a b.txt": [f"línea {n}" * (n % 4) for n in range(150)],
        "b.gz": ["x", "", "y"],
        "c.txt": [],
    }
    for name, lines in files.items():
        write_file(tmp_path / name, lines)

    numbered = collect_tuples(
        read_numbered_lines(spark, str(tmp_path), skip=1).orderBy(
            "file_name", "line_no"
        )
    )
    assert [row[1:] for row in numbered] == [
        row for lines in files.values() for row in list(enumerate(lines, 1))[1:]
    ]
    assert_same_rows(
        read_sequenced_lines(spark, str(tmp_path)),
        enumerate(files["a b.txt"] + files["b.gz"], 1),
    )


def test_line_numbers_are_stable_when_split_size_changes(spark, tmp_path, configure):
    lines = [f"line {n}" for n in range(200)]
    configure({"spark.sql.files.maxPartitionBytes": "500"})
    numbered = read_sequenced_lines(spark, write_file(tmp_path / "in", lines))
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "170",
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    assert_same_rows(numbered, enumerate(lines, 1))


@pytest.mark.parametrize("k, one_task_lines", [(3, 0), (70, 0), (70, 100)])
def test_first_lines_are_exact_within_and_across_splits(
    spark, tmp_path, configure, monkeypatch, k, one_task_lines
):
    monkeypatch.setattr("millrace.sources.lines._ONE_TASK_LINES", one_task_lines)
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "400",
            "spark.sql.execution.arrow.maxRecordsPerBatch": "16",
        }
    )
    long_input = [f"line {n}" for n in range(200)]
    short_input = ["x", ""]
    paths = [
        write_file(tmp_path / "long", long_input),
        write_file(tmp_path / "short.gz", short_input),
    ]
    expected = [*enumerate(long_input[:k], 1), *enumerate(short_input, 1)]
    assert_same_rows(read_first_lines(spark, paths, k).drop("file_name"), expected)


def test_sorted_lines_stay_in_order_across_gzipped_files(spark, tmp_path, as_if_large):
    lines = [f"{n * 7 % 100:03}" for n in range(100)]
    sorted_df = make_df(spark, zip(lines), "line string").orderBy("line")
    assert write_lines(sorted_df, str(tmp_path / "out"), gzip=True) == 100
    assert len(list(tmp_path.glob("out/*.gz"))) > 1
    assert read_output_lines(tmp_path / "out") == sorted(lines)


def test_existing_output_is_not_overwritten(spark, tmp_path):
    existing_file = Path(write_file(tmp_path / "kept.txt", ["mine"]))
    with pytest.raises(PySparkException, match="already exists"):
        write_lines(make_df(spark, [("new",)], "line string"), str(tmp_path))
    assert existing_file.read_text() == "mine\n"


def test_tsv_round_trip_preserves_values_and_nulls(spark, tmp_path):
    schema = "text string, whole int, fraction double"
    rows = [(' "a", \\b ', 0, 1.2345678901234567e-9), ("", None, None), (None, -2, 7.0)]
    delimited.write_tsv(make_df(spark, rows, schema), str(tmp_path / "out"))
    assert_same_rows(delimited.read_tsv(spark, str(tmp_path / "out"), schema), rows)


def test_write_tsv_rejects_field_containing_tab(spark, tmp_path):
    with pytest.raises(Exception, match="a field holds a tab"):
        delimited.write_tsv(
            make_df(spark, [("a\tb",)], "text string"), str(tmp_path / "out")
        )


def test_read_csv_returns_leading_fields_verbatim(spark, tmp_path):
    source = write_file(tmp_path / "in.csv", ['"a,b",null,,extra', "short"])
    expected = [('"a', 'b"', "null", ""), ("short", None, None, None)]
    assert_same_rows(delimited.read_csv(spark, source, schemas.ACCIDENTS), expected)


def test_read_edges_separates_malformed_lines_or_raises_in_strict_mode(spark, tmp_path):
    source = write_file(tmp_path / "edges.tsv", ["a\tb\textra", "a", "a\t"])
    edges, malformed_lines = delimited.read_edges(spark, source)
    assert_same_rows(edges, [("a", "b")])
    assert_same_rows(malformed_lines, [("a",), ("a\t",)])
    with pytest.raises(ValueError, match="source and a target"):
        delimited.read_edges(spark, source, strict=True)


def test_stored_table_ignores_replayed_and_uncommitted_batches(spark, tmp_path):
    table = COUNTS.at(spark, str(tmp_path))
    batch_df = make_df(spark, [("a", 1)], COUNTS.schema)
    assert collect_tuples(table.read()) == []
    table.add(0, batch_df)
    table.add(0, batch_df)
    table.add(1, batch_df)
    (tmp_path / "batch-1-0" / "_SUCCESS").unlink()
    assert collect_tuples(table.read()) == [("a", 1)]
    table.add(1, batch_df)
    assert collect_tuples(table.read()) == [("a", 2)]


def test_stored_table_is_compacted_at_snapshot_interval(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("millrace.sources.stored.SNAPSHOT_INTERVAL", 2)
    table = COUNTS.at(spark, str(tmp_path))
    for batch_id in range(3):
        table.add(batch_id, make_df(spark, [("a", 10**batch_id)], COUNTS.schema))
    assert collect_tuples(table.read()) == [("a", 111)]
    assert collect_tuples(table.read(through=0)) == [("a", 1)]
    assert {Path(name).parent.name for name in table.read().inputFiles()} == {
        "snapshot-1-0",
        "batch-2-0",
    }


def test_table_without_keys_uses_tiered_compaction(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("millrace.sources.stored.SNAPSHOT_INTERVAL", 2)
    table = TableSpec("id bigint").at(spark, str(tmp_path / "with,comma"))
    for batch_id in range(7):
        table.add(batch_id, spark.range(batch_id, batch_id + 1, numPartitions=1))
    assert_same_rows(table.read(), zip(range(7)))
    assert_same_rows(table.read(through=4), zip(range(5)))
    assert {Path(name).parent.name for name in table.read().inputFiles()} == {
        "snapshot-3-0",
        "pack-5-0",
        "batch-6-0",
    }


def test_upsert_keeps_highest_version(spark, tmp_path):
    spec = TableSpec(
        "key string, value string, version int", merge_latest_by("version", "key")
    )
    table = spec.at(spark, str(tmp_path))
    table.add(0, make_df(spark, [("a", "old", 1), ("b", "new", 2)], spec.schema))
    table.add(1, make_df(spark, [("a", None, 2), ("b", "old", 1)], spec.schema))
    assert_same_rows(table.read(), [("a", None, 2), ("b", "new", 2)])

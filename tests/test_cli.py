"""Test the command-line interface."""

import json

import pytest

from millrace import cli
from millrace.jobs import text


def test_job_parameters_become_typed_arguments():
    args = cli.build_parser().parse_args(
        ["sort-lines", "in", "out", "--reverse", "--k", "5"]
    )
    assert vars(args) == dict(
        job=text.sort_lines, source="in", output="out", reverse=True, k=5, gzip=False
    )


def test_list_parameter_accepts_multiple_values():
    assert cli.build_parser().parse_args(
        ["merge-word-counts", "a", "b", "out"]
    ).counts == ["a", "b"]


def test_help_lists_every_job():
    help_text = cli.build_parser().format_help()
    assert all(name.replace("_", "-") in help_text for name in cli.JOBS)


def test_named_query_runs_and_prints_report(spark, odd_folder, output, capsys):
    cli.main(["query", "accidents_by_weekday", odd_folder, output])
    assert json.loads(capsys.readouterr().out) == {
        "rows_written": spark.read.parquet(output).count()
    }


def test_rejects_unknown_query(spark, odd_folder, output):
    with pytest.raises(ValueError, match="there is no query"):
        cli.main(["query", "nothing", odd_folder, output])

"""Tests for every named query, compared with its reference SQL where available."""

import importlib
import re
from pathlib import Path

import pytest

from millrace.queries.catalog import QUERIES
from tests.support import assert_same_rows, get_physical_plan, run_sql, sample_folder

SQL_STATEMENTS = {
    name: sql
    for name, query in QUERIES.items()
    if (
        sql := getattr(
            importlib.import_module(f"{query.__module__}_sql"), name.upper(), None
        )
    )
}
SLOW_OPERATORS = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython")


def assert_matches_sql(spark, name, data_dir):
    result = QUERIES[name](spark, data_dir)
    expected = run_sql(SQL_STATEMENTS[name], data_dir)
    assert result.columns == expected.column_names
    assert_same_rows(result, expected)
    plan = get_physical_plan(result)
    assert [operator for operator in SLOW_OPERATORS if operator in plan] == []


@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_matches_sql_on_sample_tables(spark, name):
    assert_matches_sql(spark, name, sample_folder("sf0.001"))


@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_matches_sql_on_edge_cases_without_broadcasts_in_non_default_time_zone(
    spark, name, odd_folder, as_if_large, configure
):
    configure({"spark.sql.session.timeZone": "America/St_Johns"})
    assert_matches_sql(spark, name, odd_folder)


@pytest.mark.parametrize("name", QUERIES)
def test_runs_on_empty_tables(spark, name, empty_folder):
    if name in SQL_STATEMENTS:
        expected = run_sql(SQL_STATEMENTS[name], empty_folder)
    else:
        expected = (
            [(n, 0, 0) for n in range(1, 6)] if name == "approx_distinct_ngrams" else []
        )
    assert_same_rows(QUERIES[name](spark, empty_folder), expected)


def test_every_query_is_documented():
    docs = (Path(__file__).parents[1] / "docs" / "queries.md").read_text()
    assert re.findall(r"^\| `(\w+)` \|", docs, re.MULTILINE) == list(QUERIES)

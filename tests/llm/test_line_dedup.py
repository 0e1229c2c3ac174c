"""Test boilerplate removal against a pure-Python count of distinct sites per line. All text is synthetic."""

from collections import defaultdict

from millrace.llm.line_dedup import remove_boilerplate
from tests.llm.support import (
    DOCS_WITH_SOURCE_SCHEMA,
    is_jvm_only_plan,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, make_df, collect_tuples

WHITESPACE_CHARS = " \t\v\f\r"


def cleaned(rows: list[tuple], min_sites: int) -> list[tuple]:
    sites_by_line = defaultdict(set)
    for _, text, site in rows:
        for line in (text or "").split("\n"):
            sites_by_line[line.strip(WHITESPACE_CHARS)] |= {site} - {None}
    boilerplate = {
        line
        for line, sites in sites_by_line.items()
        if line and len(sites) >= min_sites
    }
    result = []
    for doc_id, text, site in rows:
        lines = (text or "").split("\n")
        content_lines = [
            line for line in lines if line.strip(WHITESPACE_CHARS) not in boilerplate
        ]
        result.append(
            (
                doc_id,
                text and "\n".join(content_lines),
                site,
                len(lines) - len(content_lines),
            )
        )
    return result


def test_removes_only_lines_meeting_min_sites(spark):
    long_text = "\n".join(f"line {n}\nAccept cookies" for n in range(20_000))
    rows = [
        *[
            (n, f"Accept cookies\n\nstory {n}\nHouse footer\nTwo sites\n", "a")
            for n in range(5)
        ],
        (5, "  Accept cookies\r\n\nTwo sites\naccept cookies", "b"),
        *[(6, "Accept cookies", "c")] * 2,
        (6, "same id\nAccept cookies", "c"),
        (None, "Two sites\nAccept cookies", None),
        (7, None, "d"),
        (8, "", "d"),
        (9, long_text, "a"),
    ]
    result = remove_boilerplate(
        with_conflicting_columns(
            make_df(spark, rows, DOCS_WITH_SOURCE_SCHEMA), "places"
        ),
        min_sites=3,
    )
    assert_same_rows(
        result.select("doc_id", "text", "source", "n_removed_lines"), cleaned(rows, 3)
    )
    assert collect_tuples(result.select("places", "row").distinct()) == [
        ("mine", "mine")
    ]
    assert is_jvm_only_plan(result)


def test_threshold_is_exact_with_low_precision_sketch(spark, as_if_large):
    site_counts = [*range(280, 320), 2, 900]
    rows = [
        (
            n,
            "\n".join(f"on {k} sites" for k in site_counts if (n + k * 7) % 900 < k),
            f"s{n}",
        )
        for n in range(900)
    ]
    result = remove_boilerplate(
        make_df(spark, rows, DOCS_WITH_SOURCE_SCHEMA), min_sites=300, sketch_bits=7
    )
    assert_same_rows(result, cleaned(rows, 300))


def test_empty_input_returns_no_rows(spark):
    assert (
        collect_tuples(remove_boilerplate(make_df(spark, [], DOCS_WITH_SOURCE_SCHEMA)))
        == []
    )

"""Compare triangle counts and strongly connected components (SCCs) with pure-Python reference implementations."""

import random
from collections import defaultdict
from itertools import combinations, pairwise

import pytest

from millrace.jobs import graphs
from millrace.operators.strong_components import rank_traps
from millrace.operators.triangles import triangle_counts
from millrace.sources.schemas import LINKS
from tests.odd_tables import LINKS as ODD_LINKS
from tests.support import (
    assert_same_rows,
    make_df,
    measure_checkpoint_bytes,
    measure_shuffle_bytes,
    write_file,
    read_output_lines,
)


def random_links(num_pages: int, num_links: int) -> list[tuple]:
    rng = random.Random(num_pages)
    return [
        (f"p{rng.randrange(num_pages)}", f"p{rng.randrange(num_pages)}")
        for _ in range(num_links)
    ]


def build_adjacency_sets(links: list[tuple]) -> dict[str, set[str]]:
    adjacency = defaultdict(set)
    for source, target in filter(all, links):
        adjacency[source].add(target)
        adjacency.setdefault(target, set())
    return adjacency


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_triangle_counts_match_linked_neighbour_pairs(
    spark, configure, broadcast_limit
):
    configure({"spark.sql.autoBroadcastJoinThreshold": broadcast_limit})
    links = [*random_links(40, 200), *[(f"p{n}", "hub") for n in range(40)], *ODD_LINKS]
    undirected_adjacency = build_adjacency_sets(links + [link[::-1] for link in links])
    expected = []
    for page, neighbours in undirected_adjacency.items():
        is_closed = [
            v in undirected_adjacency[u]
            for u, v in combinations(neighbours - {page}, 2)
        ]
        expected.append(
            (
                page,
                len(neighbours - {page}),
                sum(is_closed),
                sum(is_closed) / max(len(is_closed), 1),
            )
        )
    assert_same_rows(triangle_counts(make_df(spark, links, LINKS)), expected)


@pytest.mark.parametrize("largest_int", [2**31 - 1, 2])
def test_triangle_counts_ignore_duplicates_self_loops_and_missing_endpoints(
    spark, as_if_large, monkeypatch, largest_int
):
    monkeypatch.setattr(
        "millrace.operators.triangles._LARGEST_INT", largest_int, raising=False
    )
    duplicate_links = [*pairwise("acba"), *[("leaf", "a")] * 20]
    ignored_links = [
        ("a", "a"),
        ("alone", "alone"),
        ("a", None),
        (None, "lost"),
        ("", "b"),
        (None, None),
    ]
    counts_df = triangle_counts(
        make_df(spark, [*pairwise("abca"), *duplicate_links, *ignored_links], LINKS)
    )
    expected = [
        ("a", 3, 1, 1 / 3),
        ("b", 2, 1, 1.0),
        ("c", 2, 1, 1.0),
        ("leaf", 1, 0, 0.0),
        ("alone", 0, 0, 0.0),
    ]
    assert_same_rows(counts_df, expected)
    assert [dtype for _, dtype in counts_df.dtypes] == [
        "string",
        "bigint",
        "bigint",
        "double",
    ]


def test_triangle_counts_do_not_shuffle_full_adjacency_list_per_link(
    spark, as_if_large, configure
):
    configure(
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "32"}
    )
    links = random_links(1000, 20_000)
    assert measure_shuffle_bytes(
        triangle_counts(make_df(spark, links, LINKS))
    ) < 120 * len(links)


def test_sccs_and_rank_traps_match_brute_force_reachability(spark):
    cycle = [f"ring{n % 150}" for n in range(151)]
    links = [*random_links(30, 45), *pairwise(["p0", *"abcde", *cycle]), *ODD_LINKS]
    adjacency = build_adjacency_sets(links)
    reachable = {}
    for page in adjacency:
        reachable[page] = frontier = {page}
        while frontier := set().union(*map(adjacency.get, frontier)) - reachable[page]:
            reachable[page] = reachable[page] | frontier
    scc_by_page = {
        page: {other for other in reachable[page] if page in reachable[other]}
        for page in adjacency
    }
    expected = [
        (page, min(scc), len(scc), bool(adjacency[page]) and scc == reachable[page])
        for page, scc in scc_by_page.items()
    ]
    assert_same_rows(rank_traps(make_df(spark, links, LINKS)), expected)


def test_tree_is_trimmed_without_label_propagation(spark, monkeypatch):
    monkeypatch.delattr("millrace.operators.strong_components._smallest_ids")
    links = [(f"p{n // 3}", f"p{n}") for n in range(1, 27)] + [("p26", "p26")]
    assert_same_rows(
        rank_traps(make_df(spark, links, LINKS)),
        [(f"p{n}", f"p{n}", 1, n == 26) for n in range(27)],
    )


def test_large_graph_is_not_checkpointed_for_every_join(spark, as_if_large):
    pages = [f"p{n}" for n in range(200)]
    links = [(source, target) for source in pages for target in pages]
    expected = [(page, "p0", 200, True) for page in pages]
    checkpoint_bytes = measure_checkpoint_bytes(
        spark,
        lambda: assert_same_rows(rank_traps(make_df(spark, links, LINKS)), expected),
    )
    assert checkpoint_bytes < 16 * len(links)


def test_scc_can_extend_beyond_initial_hub_search_depth(spark, monkeypatch):
    monkeypatch.setattr("millrace.operators.strong_components._HEAD_START", 2)
    links = [*pairwise("abcdefa"), *pairwise("xyxa"), *pairwise("auvu")]
    is_trap_by_scc = {"abcdef": False, "xy": False, "uv": True}
    expected = [
        (page, scc[0], len(scc), is_trap)
        for scc, is_trap in is_trap_by_scc.items()
        for page in scc
    ]
    assert_same_rows(rank_traps(make_df(spark, links, LINKS)), expected)


def test_jobs_write_one_line_per_page(spark, tmp_path, output):
    edges_path = write_file(tmp_path / "edges", ["a\tb", "b\tc", "c\ta", "short"])
    assert graphs.count_triangles(spark, edges_path, output) == {
        "pages": 3,
        "short_lines": 1,
    }
    assert sorted(read_output_lines(output)) == [f"{page}\t2\t1\t1.0" for page in "abc"]
    graphs.find_rank_traps(spark, edges_path, f"{output}-traps")
    assert sorted(read_output_lines(f"{output}-traps")) == [
        f"{page}\ta\t3\ttrue" for page in "abc"
    ]

"""Compare graph operators with brute-force reference implementations on small graphs."""

import random
from collections import Counter, defaultdict
from itertools import combinations, pairwise, permutations

import numpy as np
import pytest
from pyspark.sql import functions as F

from millrace.operators import costar_graph, costars
from millrace.operators.co_citations import compute_co_citations
from millrace.operators.components import connected_components
from millrace.operators.costar_votes import LabelVoter, top_costars
from millrace.operators.pagerank import converged_pagerank, pagerank
from millrace.queries import graphs, graphs_sql
from millrace.sources.schemas import CREDITS, LINKS, RATINGS
from tests import odd_tables
from tests.odd_tables import credit, make_rating
from tests.support import (
    assert_same_rows,
    make_df,
    run_sql,
    sample_folder,
    collect_tuples,
)


def random_links(num_pages: int, num_links: int, seed: int) -> list[tuple]:
    rng = random.Random(seed)
    return [
        (f"p{rng.randrange(num_pages)}", f"p{int(num_pages * rng.random() ** 3)}")
        for _ in range(num_links)
    ]


def reference_pagerank(links: list[tuple], iterations: int) -> dict[str, float]:
    links = [link for link in links if all(link)]
    page_index = {
        page: index
        for index, page in enumerate(
            sorted({endpoint for link in links for endpoint in link})
        )
    }
    transitions = np.zeros((len(page_index), len(page_index)))
    for source, target in links:
        transitions[page_index[source], page_index[target]] += 1
    transitions[transitions.sum(axis=1) == 0] = 1
    transitions = 0.85 * transitions / transitions.sum(
        axis=1, keepdims=True
    ) + 0.15 / len(page_index)
    ranks = np.full(len(page_index), 1 / len(page_index))
    for _ in range(iterations):
        ranks = ranks @ transitions
    return dict(zip(page_index, ranks.tolist()))


def make_skewed_casts() -> list[tuple]:
    """Return (star, movie) pairs, including duplicates, for two large overlapping casts and many small ones."""
    rng = random.Random(3)
    cast_sizes = [25, 20, *[rng.randint(1, 4) for _ in range(25)]]
    return [
        (f"s{rng.randrange(45)}", f"m{movie}")
        for movie, size in enumerate(cast_sizes)
        for _ in range(size)
    ]


def count_costars(roles) -> dict[str, Counter]:
    costar_counts = defaultdict(Counter)
    for (star, movie), (costar, other_movie) in permutations(roles, 2):
        if movie == other_movie and star != costar:
            costar_counts[star][costar] += 1
    return costar_counts


def sort_by_count_desc(counts: Counter) -> list[tuple]:
    return sorted(counts.items(), key=lambda entry: (-entry[1], entry[0]))


def test_pagerank_matches_hand_computed_ranks(spark):
    links_df = make_df(spark, ["ab", "ac", "bc", "ca", "cd"], LINKS)
    assert_same_rows(
        pagerank(links_df, iterations=1),
        zip("abcd", [0.196875, 0.196875, 0.409375, 0.196875]),
    )


def test_pagerank_is_unchanged_when_large_adjacency_list_is_split(spark, monkeypatch):
    monkeypatch.setattr("millrace.operators.random_walk.LOOKUP_SLICE", 5)
    monkeypatch.setattr("millrace.plans.iteration._SMALL_PARTITION_ROWS", 10)
    links = (
        random_links(30, 60, seed=1)
        + [("index", f"p{n}") for n in range(30)]
        + odd_tables.LINKS
    )
    assert_same_rows(
        pagerank(make_df(spark, links, LINKS), iterations=3),
        reference_pagerank(links, 3).items(),
    )


@pytest.mark.parametrize(
    "links",
    [odd_tables.LINKS, [*pairwise("abcdefghijkl"), "lk", "xy", "yz", "zx", "ax"]],
    ids=["odd rows", "a chain into traps"],
)
def test_converged_pagerank_is_within_tolerance(spark, links):
    result = converged_pagerank(make_df(spark, links, LINKS))
    assert dict(collect_tuples(result.ranks)) == pytest.approx(
        reference_pagerank(links, 300), rel=1e-3
    )


def test_converged_pagerank_matches_reference_on_sample_graph(spark):
    folder = sample_folder("sf0.01")
    expected = reference_pagerank(
        collect_tuples(run_sql("SELECT src, dst FROM wiki_links", folder)), 200
    )
    assert dict(
        collect_tuples(graphs.pagerank_converged(spark, folder))
    ) == pytest.approx(expected, rel=1e-3)


def test_ranking_numbers_all_pages_by_descending_pagerank(spark, odd_folder):
    positions, urls, ranks = zip(
        *sorted(collect_tuples(graphs.pagerank_ranking(spark, odd_folder)))
    )
    assert positions == tuple(range(1, len(positions) + 1))
    assert list(ranks) == sorted(ranks, reverse=True)
    assert_same_rows(zip(urls, ranks), run_sql(graphs_sql.PAGERANK, odd_folder))


def test_connected_components_are_merged_across_small_batches(spark, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "20"})
    links = (
        random_links(150, 100, seed=2)
        + [(f"c{n}", f"c{n + 1}") for n in range(100)]
        + [("loop", "loop")]
    )
    random.Random(2).shuffle(links)
    component_by_page = {page: {page} for link in links for page in link}
    for source, target in links:
        merged = component_by_page[source] | component_by_page[target]
        component_by_page.update(dict.fromkeys(merged, merged))
    expected = [
        (page, min(component), len(component))
        for page, component in component_by_page.items()
    ]
    assert_same_rows(
        connected_components(make_df(spark, links, LINKS), batches_at_once=2), expected
    )


@pytest.mark.parametrize("min_count", [1, 3, 12])
def test_co_citations_match_reference_for_low_and_high_degree_targets(spark, min_count):
    links = random_links(40, 500, seed=4) + [
        (f"index{n}", f"p{page}") for n in (1, 2, 3) for page in range(0, 40, n)
    ]
    adjacency = defaultdict(set)
    for source, target in links:
        adjacency[source].add(target)
    counts = Counter(
        pair
        for targets in adjacency.values()
        for pair in combinations(sorted(targets), 2)
    )
    expected = [(*pair, count) for pair, count in counts.items() if count >= min_count]
    assert_same_rows(
        compute_co_citations(
            make_df(spark, links, LINKS), min_count, gathered_partners=500
        ),
        expected,
    )


def test_top_costars_are_exact_for_large_casts(spark):
    roles = make_skewed_casts()
    expected = [
        (star, pos, *entry)
        for star, counts in count_costars(roles).items()
        for pos, entry in enumerate(sort_by_count_desc(counts)[:3], start=1)
    ]
    assert_same_rows(
        top_costars(
            make_df(spark, [credit(*role) for role in roles], CREDITS), crowd_size=5
        ),
        expected,
    )


def test_communities_are_exact_for_large_casts(spark):
    roles = make_skewed_casts()
    costar_counts = count_costars(set(roles))
    labels = {star: star for star, _ in roles}
    for _ in range(2):
        votes = {
            star: Counter(map(labels.get, counts.elements()))
            for star, counts in costar_counts.items()
        }
        labels |= {
            star: sort_by_count_desc(counts)[0][0] for star, counts in votes.items()
        }
    community_sizes = Counter(labels.values())
    result_df = costar_graph.communities(
        make_df(spark, [credit(*role) for role in roles], CREDITS), 2, crowd_size=5
    )
    assert_same_rows(
        result_df,
        [(star, label, community_sizes[label]) for star, label in labels.items()],
    )


@pytest.mark.parametrize("operator", [costar_graph.communities, top_costars])
def test_vote_aggregation_partitions_scale_with_vote_count(
    spark, monkeypatch, operator
):
    monkeypatch.setattr("millrace.operators.costar_votes.HELD_ROWS", 200, raising=False)
    original_contenders = LabelVoter.contenders
    partition_sizes = []

    def record_partition_sizes(*args):
        totals_df = original_contenders(*args)
        partition_sizes.extend(
            size
            for _, size in totals_df.groupBy(F.spark_partition_id()).count().collect()
        )
        return totals_df

    monkeypatch.setattr(LabelVoter, "contenders", record_partition_sizes)
    roles = [credit(f"s{star}", f"m{star // 20}") for star in range(100)]
    assert operator(make_df(spark, roles, CREDITS), 1).count() == 100
    assert sum(partition_sizes) == 100 * 19 and max(partition_sizes) < 300


def test_good_movie_costars_count_shared_movies_with_large_casts(spark):
    roles = make_skewed_casts()
    good_movies = {f"m{movie}" for movie in range(1, 20)}
    shared_counts = count_costars(set(roles))
    shared_good_counts = count_costars(
        {role for role in roles if role[1] in good_movies}
    )
    expected = [
        (star, costar, count, shared_counts[star][costar])
        for star, counts in shared_good_counts.items()
        for costar, count in counts.items()
        if star < costar
    ]
    credits_df = make_df(spark, [credit(*role) for role in roles], CREDITS)
    ratings_df = make_df(
        spark, [make_rating(movie, 20000, 9.0) for movie in good_movies], RATINGS
    )
    assert_same_rows(
        costars.good_movie_costars(credits_df, ratings_df, crowd_size=5), expected
    )


def test_degrees_of_separation_counts_hops_from_given_origin(spark, monkeypatch):
    monkeypatch.setattr("millrace.operators.costar_graph._LEVELS_PER_CHECKPOINT", 2)
    roles = [
        credit(star, "".join(pair)) for pair in pairwise("abcdef") for star in pair
    ] + [credit("z", "alone")]
    expected = [
        (star, "b", hops) for star, hops in zip("abcdefz", [1, 0, 1, 2, 3, 4, None])
    ]
    assert_same_rows(
        costar_graph.degrees_of_separation(make_df(spark, roles, CREDITS), origin="b"),
        expected,
    )


def test_duplicate_credits_multiply_costar_pairs(spark):
    credits_df = make_df(
        spark, [credit("A", "M")] * 250 + [credit("B", "M")] * 2, CREDITS
    )
    assert Counter(collect_tuples(costars.costar_pairs(credits_df, ordered=False))) == {
        ("M##2000##null", "A", "B"): 500
    }

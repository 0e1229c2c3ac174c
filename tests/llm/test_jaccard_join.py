"""Test the Jaccard join and its index search against brute-force pairwise comparison."""

import random
from fractions import Fraction

import numpy as np
import pytest

from millrace.llm.divide_skip import InvertedIndex, JaccardIndex
from millrace.llm.jaccard_join import jaccard_join
from millrace.llm.jaccard_tiles import TILE, assign_tiles, find_cliques
from tests.llm.plain import meets_jaccard_threshold, brute_force_jaccard_join
from tests.llm.support import (
    DOCS_SCHEMA,
    corpus,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, make_df, collect_tuples


def apply_random_edits(text: str, n_edits: int, rng: random.Random) -> str:
    words = text.split()
    for _ in range(n_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randrange(2)] = [f"w{rng.randrange(50)}"] * rng.randrange(
            2
        )
    return " ".join(words)


def make_mixed_corpus() -> list[str | None]:
    rng = random.Random(1)
    passage = generate_text(60, 0)
    chain_words = generate_text(150, 1).split()
    small_clusters = [
        apply_random_edits(
            generate_text(20 + 10 * (n % 12), 2 + n % 12), rng.randrange(4), rng
        )
        for n in range(90)
    ]
    large_cluster = [
        apply_random_edits(generate_text(70, 20), rng.randrange(4), rng)
        for _ in range(150)
    ]
    chain_texts = [
        " ".join(chain_words[start : start + 60]) for start in range(0, 90, 3)
    ]
    shared_suffix_texts = [
        f"{generate_text(n % 25, 30 + n)} {passage}" for n in range(50)
    ]
    short_texts = [" ".join(rng.choices("ab", k=rng.randint(1, 9))) for _ in range(60)]
    return [
        None,
        "",
        " \n",
        " \n",
        "One",
        "one\t",
        "É",
        "é",
        *small_clusters,
        *large_cluster,
        *chain_texts,
        *shared_suffix_texts,
        *short_texts,
    ]


@pytest.mark.parametrize("needed", [1, 2, 5, 9])
def test_inverted_index_finds_sets_with_minimum_overlap(needed):
    rng = random.Random(needed)
    sets = [
        set(rng.choices(range(25), [1 / (n + 1) for n in range(25)], k=22))
        for _ in range(150)
    ]
    set_ids, tokens = np.array(
        [(set_id, token) for set_id, tokens in enumerate(sets) for token in tokens]
    ).T
    index = InvertedIndex(tokens, set_ids, len(sets))
    for query_id, query_set in enumerate(sets):
        expected = {
            set_id: len(query_set & sets[set_id])
            for set_id in range(0, query_id, 2)
            if len(query_set & sets[set_id]) >= needed
        }
        assert (
            dict(zip(*index.search(query_id, needed, np.arange(query_id) % 2 == 0)))
            == expected
        )


@pytest.mark.parametrize("dense_list", [1, 32, 1000])
@pytest.mark.parametrize("threshold", [Fraction(1, 2), Fraction(17, 20), Fraction(1)])
def test_complemented_posting_lists_do_not_change_results(
    monkeypatch, dense_list, threshold
):
    monkeypatch.setattr("millrace.llm.divide_skip.DENSE_LIST", dense_list)
    rng = random.Random(2)
    sets = [
        set(range(30)) ^ set(rng.sample(range(45), rng.choice([0, 1, 2, 3, 5, 20])))
        for _ in range(120)
    ]
    index = JaccardIndex(
        np.array([token for tokens in sets for token in tokens]),
        np.array([*map(len, sets)]),
        threshold,
    )
    for query_id, query_set in enumerate(sets):
        expected = [
            set_id
            for set_id in range(query_id)
            if meets_jaccard_threshold(query_set, sets[set_id], threshold)
        ]
        assert index.similar(query_id, np.ones(query_id, bool)).tolist() == expected


def test_groups_and_links_match_brute_force(spark):
    texts = make_mixed_corpus()
    expected_groups, expected_links = brute_force_jaccard_join(
        texts, 4, Fraction(17, 20)
    )
    joined = jaccard_join(corpus(spark, texts), width=4, threshold=0.85)
    assert_same_rows(joined.groups(), expected_groups)
    assert_same_rows(joined.links(), expected_links)


def test_tiling_large_cluster_preserves_all_links(spark, as_if_large, monkeypatch):
    monkeypatch.setattr("millrace.llm.jaccard_join.BROADCAST_CANDIDATES", 0)
    texts = make_mixed_corpus()
    joined = jaccard_join(corpus(spark, texts), slice_shingles=5000)
    expected_groups, _ = brute_force_jaccard_join(texts, 5, Fraction(4, 5))
    assert_same_rows(joined.groups(), expected_groups)
    assert_same_rows(
        joined.representatives().select("doc_id"),
        {(component,) for _, _, component, _, _ in expected_groups},
    )
    tiles = assign_tiles(joined.members, joined.sets, joined.slice_shingles)
    assert max(size for *_, size in collect_tuples(tiles.groupBy(*TILE).count())) < 60
    assert (
        find_cliques(
            joined.members, joined.sets, joined.threshold, joined.slice_shingles
        ).rows.count()
        > 1
    )


def test_links_templated_pages_without_pairwise_comparison(spark):
    template, n_pages = generate_text(100, 6), 5000
    texts = [f"{template} page {n}" for n in range(n_pages)] + [
        f"{template} {generate_text(15, 7)}"
    ]
    joined = jaccard_join(corpus(spark, texts), slice_shingles=20_000)
    assert collect_tuples(
        joined.groups().select("component_id", "n_links").distinct()
    ) == [(0, n_pages)]
    cliques = find_cliques(
        joined.members, joined.sets, joined.threshold, joined.slice_shingles
    )
    assert (
        assign_tiles(
            joined.members, joined.sets, joined.slice_shingles, cliques
        ).count()
        < 3 * n_pages
    )


def test_threshold_is_inclusive_and_long_texts_are_not_truncated(spark):
    words = [f"w{n}" for n in range(23)]
    long_text = generate_text(100_000, 3)
    other_words = [word.replace("w", "v") for word in words]
    texts = [*map(" ".join, (words, words[:20], other_words, other_words[:19]))]
    texts += [long_text, f"{long_text} end", f"{long_text} {generate_text(30_000, 4)}"]
    groups = (
        jaccard_join(corpus(spark, texts), width=4, threshold=0.85)
        .groups()
        .orderBy("doc_id")
    )
    assert [row.component_id for row in groups.collect()] == [0, 0, 2, 3, 4, 4, 6]


def test_keeps_one_row_per_component_and_preserves_columns(spark):
    text = generate_text(100, 5)
    rows = [
        (None, text),
        (7, text),
        (3, f"{text} more"),
        (3, f"{text} more"),
        (None, "alone"),
        (4, None),
        (5, ""),
    ]
    docs = with_conflicting_columns(
        make_df(spark, rows, DOCS_SCHEMA), "text_id", "n_shingles"
    )
    representatives = jaccard_join(docs).representatives()
    assert representatives.columns == docs.columns
    assert_same_rows(representatives.select("doc_id", "text"), rows[3:])


def test_empty_input_returns_no_rows(spark):
    assert collect_tuples(jaccard_join(corpus(spark, [])).groups()) == []


def test_rejects_zero_threshold(spark):
    with pytest.raises(ValueError, match="above 0"):
        jaccard_join(corpus(spark, ["a"]), threshold=0)

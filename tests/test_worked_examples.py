"""Test named queries on small tables against hand-computed results. All names and tweets are synthetic."""

from datetime import datetime
from math import log

import pytest

from millrace.queries.catalog import QUERIES
from millrace.sources.schemas import TABLES
from tests.odd_tables import (
    MOVIE,
    SERIES,
    credit,
    make_numbered_lines,
    make_rating,
    record,
    tweet_line,
    user_line,
)
from tests.support import assert_same_rows, collect_tuples, write_table

EXAMPLE_TABLES = {
    "wiki_articles": [
        (1, "a", "Río", "sol mar sol mar sol mar sol mar sol mar"),
        (2, "b", "Río Azul", "sismo, sol"),
        (3, "o", "Olvido", None),
        (4, "gap", None, "12"),
    ],
    "wiki_links": [
        ("a", "b"),
        ("a", "b"),
        ("b", "b"),
        ("o", "o"),
        ("o", "gap"),
        ("o", "gap"),
        ("a", None),
    ],
    "search_queries": [(1, "río"), (2, "sol azul"), (3, "nada")],
    "phrase_queries": [(1, '"Sol, mar sol"'), (2, "azul río"), (3, '"azul sismo"')],
    "search_log": [(1, "sil sil"), (2, "sil mar"), (3, "qqq")],
    "documents": [(1, "A a\na!"), (2, "b"), (3, "a b"), (4, None)],
    "film_lists": make_numbered_lines(
        "list", ["Ana\tDawn (1999/)"], "actresses", start=240
    ),
    "star_roles": [
        credit("Ana", "Dawn", role="Lead"),
        credit("Ana", "Dusk", year=None, num="II"),
        credit("Bob", "Dawn", gender="MALE"),
        credit("Cy", "Dusk", year=None, num="II", gender=None),
        *[
            credit("Cy", "Bay", kind=SERIES, episode=episode, gender=None)
            for episode in "12"
        ],
    ],
    "title_ratings": [
        make_rating("Dawn", 10001, 7.8),
        make_rating("Dusk", None, 9.0, year=None, num="II"),
        *[
            make_rating("Cove", 5, score, kind=SERIES, episode=name)
            for name, score in [("(#1.1)", 6.0), ("B (#1.2)", 7.0)]
        ],
        make_rating("Cove", 5, 9.0, kind=SERIES, episode="Special"),
    ],
    "road_accidents": [
        ("A", "2", "2021-03-07 10:00:00", "OH"),
        ("B", "2", "soon", "OH"),
    ],
    "tweet_dump": make_numbered_lines(
        "export",
        [
            *[tweet_line("1", "7", "SISMO", "Talca")] * 2,
            tweet_line("2", "8", "temblores", "Talca"),
            tweet_line("3", "NULL", "sismo", "Talca"),
            tweet_line("4", "7", "lluvia", "Talca", seen="ayer"),
            tweet_line("5", "7", "sismo"),
        ],
    ),
    "user_dump": make_numbered_lines(
        "export",
        [user_line("7", "siete", "1", verified="1"), user_line("8", "ocho", "1")],
    ),
    "tweet_topic": [
        record(offset, minutes, "7", "sismo")
        for offset, minutes in enumerate([1, 2, 61, 3, 62, 63])
    ],
}

# IDF by document frequency. The three titles have 4 terms in total, and the two abstracts have 12.
TITLE_IDF = {1: log(1 + 2.5 / 1.5), 2: log(1 + 1.5 / 2.5)}
ABSTRACT_IDF = {1: log(2), 2: log(1.2)}


def bm25_tf_weight(tf: int, relative_length: float) -> float:
    return 2.2 * tf / (tf + 0.3 + 0.9 * relative_length)


# Ana co-stars with Bob and Cy, so her PageRank converges from 1/3 to 18/37; each iteration scales the error by -0.85.
ANA_RANK = 18 / 37 + (1 / 3 - 18 / 37) * 0.85**10

EXPECTED_RESULTS = {
    "bigram_collocations": [("sol", "mar", 5, log((5 / 10) / (6 / 12 * 5 / 12)))],
    "corpus_stats": [(1, 12, 3), (2, 11, 4), (3, 10, 4), (4, 9, 4)],
    "ngram_count_per_document": [(2, "a a", 2), (2, "a b", 1), (3, "a a a", 1)],
    "parse_credit_strings": [("list", 240, "Dawn", 1999, "", MOVIE, None, None, None)],
    "credits_with_ratings": [
        ("Dawn", 2000, None, "Ana", "FEMALE", None, 10001, 7.8, True),
        ("Dawn", 2000, None, "Bob", "MALE", None, 10001, 7.8, True),
        ("Dusk", None, "II", "Ana", "FEMALE", None, None, 9.0, None),
        ("Dusk", None, "II", "Cy", None, None, None, 9.0, None),
    ],
    "unmatched_titles": [
        ("Bay", 2000, None, "ratings", 2),
        ("Cove", 2000, None, "credits", 3),
    ],
    "format_credits": [
        (
            "Ana",
            f"Ana\tDawn\t2000\tnull\t{MOVIE}\tnull\t4\tLead\tFEMALE",
            f"Dawn\t(2000)\t:{MOVIE}:\t<4>\t[Lead]",
        ),
        (
            "Ana",
            f"Ana\tDusk\t-1\tII\t{MOVIE}\tnull\t-1\tnull\tFEMALE",
            f"Dusk\t(-1)\t:{MOVIE}:#II#",
        ),
        (
            "Bob",
            f"Bob\tDawn\t2000\tnull\t{MOVIE}\tnull\t-1\tnull\tMALE",
            f"Dawn\t(2000)\t:{MOVIE}:",
        ),
        (
            "Cy",
            f"Cy\tDusk\t-1\tII\t{MOVIE}\tnull\t-1\tnull\tnull",
            f"Dusk\t(-1)\t:{MOVIE}:#II#",
        ),
        (
            "Cy",
            "Cy\tBay\t2000\tnull\tTV_SERIES\t1\t-1\tnull\tnull",
            "Bay\t(2000)\t:TV_SERIES:\t{1}",
        ),
        (
            "Cy",
            "Cy\tBay\t2000\tnull\tTV_SERIES\t2\t-1\tnull\tnull",
            "Bay\t(2000)\t:TV_SERIES:\t{2}",
        ),
    ],
    "star_filmographies": [
        (
            "Ana",
            2,
            [("Dawn", 2000, MOVIE, "Lead", 4), ("Dusk", None, MOVIE, None, None)],
        ),
        ("Bob", 1, [("Dawn", 2000, MOVIE, None, None)]),
        (
            "Cy",
            2,
            [("Bay", 2000, SERIES, None, None), ("Dusk", None, MOVIE, None, None)],
        ),
    ],
    "series_season_ratings": [
        ("Cove#2000#null", 1, 2, 6.5),
        ("Cove#2000#null", None, 1, 9.0),
    ],
    "costar_pagerank": [
        ("Ana", ANA_RANK),
        ("Bob", (1 - ANA_RANK) / 2),
        ("Cy", (1 - ANA_RANK) / 2),
    ],
    "accident_breakdown": [
        *[
            (0, "OH", 1, "2", 1),
            (0, "OH", None, "2", 1),
            (1, "OH", 1, None, 1),
            (1, "OH", None, None, 1),
        ],
        *[(2, "OH", None, "2", 2), (3, "OH", None, None, 2)],
        *[
            (4, None, 1, "2", 1),
            (4, None, None, "2", 1),
            (5, None, 1, None, 1),
            (5, None, None, None, 1),
        ],
        *[(6, None, None, "2", 2), (7, None, None, None, 2)],
    ],
    "quake_tweets_by_place": [("CL", "Talca", 3, 2, 1)],
    "unpublished_tweets_stream": [
        ("bad_date", "ayer", "ayer\tayer\t4\t7\ttweet\tes\tlluvia\t0")
    ],
    "record_lateness": [("tweets", 0, 6, 1, 58 * 60_000)],
    "quake_periods": [
        (datetime(2021, 3, 8, 9, 55), datetime(2021, 3, 8, 10, 10), 2, 3, 1.0),
        (datetime(2021, 3, 8, 10, 55), datetime(2021, 3, 8, 11, 10), 2, 3, 1.0),
    ],
    "explain_search_scores": [
        (
            1,
            1,
            1,
            "title",
            "río",
            1,
            1,
            1,
            2,
            TITLE_IDF[2],
            5 * TITLE_IDF[2] * bm25_tf_weight(1, 3 / 4),
        ),
        (
            1,
            2,
            2,
            "title",
            "río",
            1,
            1,
            2,
            2,
            TITLE_IDF[2],
            5 * TITLE_IDF[2] * bm25_tf_weight(1, 6 / 4),
        ),
        (
            2,
            1,
            2,
            "title",
            "azul",
            1,
            1,
            2,
            1,
            TITLE_IDF[1],
            5 * TITLE_IDF[1] * bm25_tf_weight(1, 6 / 4),
        ),
        (
            2,
            1,
            2,
            "abstract",
            "sol",
            1,
            1,
            2,
            2,
            ABSTRACT_IDF[2],
            ABSTRACT_IDF[2] * bm25_tf_weight(1, 2 / 6),
        ),
        (
            2,
            2,
            1,
            "abstract",
            "sol",
            1,
            5,
            10,
            2,
            ABSTRACT_IDF[2],
            ABSTRACT_IDF[2] * bm25_tf_weight(5, 10 / 6),
        ),
    ],
    "search_phrases": [
        (
            1,
            1,
            1,
            "a",
            "Río",
            0,
            4,
            (2 * ABSTRACT_IDF[2] + ABSTRACT_IDF[1]) * bm25_tf_weight(4, 10 / 6),
        )
    ],
    "search_match_counts": [(1, 2, 2), (2, 2, 1), (3, 0, 0)],
    "search_rank_comparison": [
        (1, 1, "a", 1, 2),
        (1, 2, "b", 2, 1),
        (2, 2, "b", 1, 1),
        (2, 1, "a", 2, 2),
    ],
    "search_log_corrections": [("sil", 2, "sol", 6), ("qqq", 1, None, None)],
    "article_keywords": [
        *[(1, 1, "mar", 5 * ABSTRACT_IDF[1]), (1, 2, "sol", 5 * ABSTRACT_IDF[2])],
        *[(2, 1, "sismo", ABSTRACT_IDF[1]), (2, 2, "sol", ABSTRACT_IDF[2])],
    ],
    "link_degrees": [
        ("a", 2, 0, False),
        ("b", 1, 3, False),
        ("o", 3, 1, False),
        ("gap", 0, 2, True),
    ],
    "missing_link_targets": [("gap", 2, 1)],
    "orphan_articles": [(1, "a", "Río"), (3, "o", "Olvido")],
    "link_rank_traps": [
        ("a", "a", 1, False),
        ("b", "b", 1, True),
        ("o", "o", 1, False),
        ("gap", "gap", 1, False),
    ],
    "topic_pagerank": [("a", 0.0), ("b", 1.0), ("o", 0.0), ("gap", 0.0)],
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("examples")
    for name, rows in EXAMPLE_TABLES.items():
        write_table(path / f"{name}.parquet", rows, TABLES[name])
    return str(path)


@pytest.mark.parametrize("name", EXPECTED_RESULTS)
def test_query_matches_hand_computed_result(spark, folder, name):
    assert_same_rows(QUERIES[name](spark, folder), EXPECTED_RESULTS[name])


def test_published_tweets_preserve_input_line_order(spark, folder):
    records = QUERIES["topic_round_trip_stream"](spark, folder).orderBy("msg_offset")
    expected = [(key, datetime(2021, 3, 8, 10), True) for key in "11235"]
    assert (
        collect_tuples(records.select("msg_key", "event_ts", "mentions_quake"))
        == expected
    )
    assert records.select("partition_no", "msg_offset").dropna().distinct().count() == 5

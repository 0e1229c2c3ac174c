"""Tests for model quality on held-out data and model behaviour on edge cases."""

import math
import random
from collections import Counter, defaultdict
from itertools import islice, product

import numpy as np
import pytest

from millrace.models.article_topics import TopicModel
from millrace.models.movie_scores import CastModel, compute_cast_shares, split_movies
from millrace.models.quake_tweets import QuakeTweetModel
from millrace.queries import accidents, films, search, tweets
from millrace.sources.schemas import ARTICLES, CREDITS, RATINGS, TABLES
from tests.odd_tables import EDGE_CASE_TABLES, credit, make_rating, record
from tests.support import (
    make_df,
    reference_tokenize,
    run_sql,
    sample_folder,
    collect_tuples,
    write_table,
)


def area_under_roc(rows: list[tuple]) -> float:
    """Return the probability that a positive outranks a negative (ROC AUC), for rows ending in (label, score)."""
    positives, negatives = (
        np.sort([row[-1] for row in rows if row[-2] == label])
        for label in (True, False)
    )
    doubled_ranks = np.searchsorted(negatives, positives, "left") + np.searchsorted(
        negatives, positives, "right"
    )
    return doubled_ranks.mean() / 2 / len(negatives)


def cohesion(
    word_counts: dict[int, Counter], cluster_by_article: dict[int, int]
) -> float:
    """Sum the L2-normalised TF-IDF vectors within each cluster and return the total of the resulting norms."""
    doc_freq = Counter(word for counts in word_counts.values() for word in counts)
    cluster_sums = defaultdict(Counter)
    for article, counts in word_counts.items():
        weights = {
            word: count * math.log((len(word_counts) + 1) / doc_freq[word])
            for word, count in counts.items()
        }
        norm = math.hypot(*weights.values())
        cluster_sums[cluster_by_article[article]].update(
            {word: weight / norm for word, weight in weights.items()}
        )
    return sum(math.hypot(*vector.values()) for vector in cluster_sums.values())


def write_tables_with_edge_cases(folder, **tables: list[tuple]) -> str:
    """Write each table with its edge-case rows appended, and return the folder path."""
    for name, rows in tables.items():
        write_table(
            folder / f"{name}.parquet", rows + EDGE_CASE_TABLES[name], TABLES[name]
        )
    return str(folder)


def test_learns_synthetic_star_effects(spark, tmp_path):
    rng = random.Random(8)
    casts = {(f"m{n}", 1980 + n % 20): rng.sample(range(2, 10), 2) for n in range(200)}
    credits = [
        credit(f"s{star}", title, year)
        for (title, year), cast in casts.items()
        for star in cast
    ]
    ratings = [
        make_rating(title, 1, sum(cast) / 2, year)
        for (title, year), cast in casts.items()
    ]
    rows = collect_tuples(
        films.movie_score_model(
            spark,
            write_tables_with_edge_cases(
                tmp_path, star_roles=credits, title_ratings=ratings
            ),
        )
    )
    errors = [
        score - predicted
        for title, year, _, score, predicted in rows
        if (title, year) in casts
    ]
    assert len(errors) == 40 and np.sqrt(np.mean(np.square(errors))) < 0.5


def test_learns_synthetic_accident_risks(spark, tmp_path):
    rows = [
        (
            "A",
            "4" if state == "WY" or hour == 3 else "2",
            f"2021-03-{day:02} {hour:02}:00:00",
            state,
        )
        for day in range(1, 29)
        for hour in (3, 12, 17)
        for state in ("WY", "OH", None)
    ]
    folder = write_tables_with_edge_cases(tmp_path, road_accidents=rows)
    assert (
        area_under_roc(collect_tuples(accidents.accident_severity_model(spark, folder)))
        > 0.95
    )


def test_learns_quake_terms_from_synthetic_tweets(spark, tmp_path):
    # These tweets are synthetic test data.
    texts = [
        "sismo se mueve todo",
        "hoy se come bien",
        "temblor mueve la casa",
        "todo bien en la casa",
    ]
    records = [record(n, n / 60, "7", texts[n % 4], partition=9) for n in range(200)]
    folder = write_tables_with_edge_cases(tmp_path, tweet_topic=records)
    assert (
        area_under_roc(collect_tuples(tweets.quake_tweet_classifier(spark, folder)))
        > 0.95
    )


def test_movie_score_model_beats_mean_baseline(spark):
    *_, scores, predicted = map(
        np.array,
        zip(*collect_tuples(films.movie_score_model(spark, sample_folder("sf0.1")))),
    )
    assert len(scores) >= 500
    assert np.sqrt(np.mean((scores - predicted) ** 2)) <= 0.9 * scores.std()


def test_movie_score_model_handles_edge_cases(spark, odd_folder):
    rows = collect_tuples(films.movie_score_model(spark, odd_folder))
    assert sorted(title for title, *_ in rows) == [
        "Good",
        "Good",
        "Tab\tinside",
        'Uncast "quoted" \\',
        "null",
    ]
    assert all(1 <= predicted <= 10 for *_, predicted in rows)


def test_held_out_scores_do_not_leak_into_predictions(spark):
    years = {"a": 2001, "b": 2001, "c": 2002, "d": None, "new": 2005}
    stars = {"a": "Good", "b": "Good", "c": "Bad", "d": "Bad", "new": "Good"}
    shares_df = compute_cast_shares(
        make_df(
            spark,
            [credit(stars[title], title, years[title]) for title in years],
            CREDITS,
        )
    )

    def fit_and_predict(held_out_score: float) -> float:
        ratings = [
            make_rating(title, 1, score, years[title])
            for title, score in zip(years, (9.0, 8.0, 2.0, 3.0))
        ]
        train_df, test_df = split_movies(
            make_df(
                spark, [*ratings, make_rating("new", 1, held_out_score, 2005)], RATINGS
            )
        )
        return (
            CastModel.fit(train_df, shares_df)
            .predict(test_df, shares_df)
            .first()
            .predicted
        )

    assert 7 < fit_and_predict(1.0) == fit_and_predict(10.0)


def test_accident_severity_model_beats_random_baseline(spark):
    assert (
        area_under_roc(
            collect_tuples(
                accidents.accident_severity_model(spark, sample_folder("sf0.1"))
            )
        )
        >= 0.62
    )
    assert (
        area_under_roc(
            collect_tuples(
                accidents.accident_severity_model(spark, sample_folder("sf0.01"))
            )
        )
        >= 0.62
    )


def test_accident_severity_model_scores_null_and_unseen_states(spark, odd_folder):
    rows = sorted(collect_tuples(accidents.accident_severity_model(spark, odd_folder)))
    assert [(row[0], row[2], row[3]) for row in rows] == [
        ("A-3", None, True),
        ("A-4", "??", False),
    ]
    assert all(0 <= row[-1] <= 1 for row in rows)


def test_quake_classifier_detects_tweets_without_keyword_features(spark):
    assert (
        area_under_roc(
            collect_tuples(tweets.quake_tweet_classifier(spark, sample_folder("sf0.1")))
        )
        >= 0.8
    )
    assert (
        area_under_roc(
            collect_tuples(
                tweets.quake_tweet_classifier(spark, sample_folder("sf0.01"))
            )
        )
        >= 0.6
    )


def test_quake_classifier_handles_edge_cases(spark, odd_folder):
    rows = sorted(collect_tuples(tweets.quake_tweet_classifier(spark, odd_folder)))
    assert [row[1:4] for row in rows] == [
        (0, 0, True),
        (0, 1, True),
        (0, 4, False),
        (1, 0, True),
        (1, 7, True),
    ]
    assert all(0 <= row[-1] <= 1 for row in rows)


def test_keywords_are_excluded_from_quake_model_features(spark):
    # These tweets are synthetic test data.
    train_df = make_df(
        spark,
        [("sismo fuerte", True), ("lluvia suave", False)],
        "text string, has_keyword boolean",
    )
    test_df = make_df(
        spark, [("fuerte",), ("MegaSISMO fuerte",), ("suave",), (None,)], "text string"
    )
    probabilities = dict(collect_tuples(QuakeTweetModel.fit(train_df).score(test_df)))
    assert (
        probabilities["fuerte"]
        == probabilities["MegaSISMO fuerte"]
        > probabilities[None]
        > probabilities["suave"]
    )


def test_topic_cohesion_beats_round_robin_baseline(spark):
    folder = sample_folder("sf0.1")
    abstracts = collect_tuples(
        run_sql(
            "SELECT article_id, abstract FROM wiki_articles ORDER BY article_id", folder
        )
    )
    word_counts = {
        article: Counter(words)
        for article, abstract in abstracts
        if (words := reference_tokenize(abstract))
    }
    topics = dict(collect_tuples(search.article_topics(spark, folder)))
    assert topics.keys() == word_counts.keys() and set(topics.values()) <= set(
        range(20)
    )
    round_robin_topics = {
        article: index % 20 for index, article in enumerate(word_counts)
    }
    assert cohesion(word_counts, topics) >= 1.4 * cohesion(
        word_counts, round_robin_topics
    )


def test_topic_model_handles_edge_cases(spark, odd_folder):
    topics = dict(collect_tuples(search.article_topics(spark, odd_folder)))
    assert sorted(topics) == [-5, 1, 4, 4095, 9000, 9001, 2**40]
    assert topics[4] == topics[4095]


@pytest.mark.parametrize(
    "abstracts, n_topics", [(["uno", "dos"], 2), (["uno", "uno"], 1)]
)
def test_topic_model_keeps_terms_found_in_one_or_all_articles(
    spark, abstracts, n_topics
):
    articles_df = make_df(
        spark,
        [(n, "u", "t", abstract) for n, abstract in enumerate(abstracts)],
        ARTICLES,
    )
    assert (
        len(
            {
                topic
                for _, topic in collect_tuples(
                    TopicModel.fit(articles_df, topics=2).place(articles_df)
                )
            }
        )
        == n_topics
    )


def test_topic_model_separates_groups_differing_only_in_rare_terms(spark):
    common_text = " ".join(
        islice(map("".join, product("bcdfghjklmnp", repeat=4)), 20_000)
    )
    group_sizes = {common_text: 8, "mar ola": 4, "roca cima": 4}
    abstracts = [
        abstract for abstract, size in group_sizes.items() for _ in range(size)
    ]
    articles_df = make_df(
        spark,
        [(n, "u", "t", abstract) for n, abstract in enumerate(abstracts)],
        ARTICLES,
    )
    assignments = {
        (abstracts[n], topic)
        for n, topic in collect_tuples(
            TopicModel.fit(articles_df, topics=3).place(articles_df)
        )
    }
    assert sorted(topic for _, topic in assignments) == [0, 1, 2]

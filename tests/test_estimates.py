"""Compare approximate query results with exact ones on edge-case data and the largest sample."""

from collections import Counter, defaultdict

import pytest

from millrace.queries import films, films_sql, text, tweets, tweets_sql
from tests.support import reference_tokenize, run_sql, sample_folder, collect_tuples


@pytest.fixture(params=["odd rows", "sample"])
def folder(request, odd_folder):
    return odd_folder if request.param == "odd rows" else sample_folder("sf0.1")


def count_ngrams(folder: str, n: int) -> Counter:
    documents = [
        reference_tokenize(abstract)
        for (abstract,) in collect_tuples(
            run_sql("SELECT abstract FROM wiki_articles", folder)
        )
    ]
    return Counter(
        " ".join(words[start : start + n])
        for words in documents
        for start in range(len(words) - n + 1)
    )


def is_within_tolerance(
    estimate: int, exact: int, rel_tol: float, abs_tol: int
) -> bool:
    return abs(estimate - exact) <= max(rel_tol * exact, abs_tol)


def test_distinct_ngrams(spark, folder):
    rows = sorted(collect_tuples(text.approx_distinct_ngrams(spark, folder)))
    assert [n for n, _, _ in rows] == [1, 2, 3, 4, 5]
    for n, total, estimate in rows:
        exact = count_ngrams(folder, n)
        assert total == exact.total()
        assert is_within_tolerance(estimate, len(exact), 0.05, 2)


def test_frequent_trigrams(spark, folder):
    exact = count_ngrams(folder, 3)
    total = exact.total()
    rows = collect_tuples(text.approx_frequent_trigrams(spark, folder))
    reported_ngrams = {ngram for ngram, _, _ in rows}
    assert len(reported_ngrams) == len(rows)
    assert reported_ngrams >= {
        ngram for ngram, count in exact.items() if count >= 0.001 * total
    }
    for ngram, estimate, reported_total in rows:
        assert reported_total == total
        assert exact[ngram] >= 0.0005 * total >= abs(estimate - exact[ngram])


def test_distinct_costars(spark, folder):
    costar_counts = Counter(
        star for star, *_ in collect_tuples(run_sql(films_sql.COSTAR_COUNTS, folder))
    )
    roles_sql = "SELECT DISTINCT star, title, title_year, title_num FROM star_roles WHERE title_type = 'THEATRICAL_MOVIE'"
    movie_counts = Counter(
        star for star, *_ in collect_tuples(run_sql(roles_sql, folder))
    )
    rows = collect_tuples(films.approx_distinct_costars(spark, folder))
    assert sorted(row[:2] for row in rows) == sorted(movie_counts.items())
    assert all(
        is_within_tolerance(estimate, costar_counts[star], 0.1, 2)
        for star, _, estimate in rows
    )


def test_rating_quantiles(spark, folder):
    values = defaultdict(list)
    for title_type, *metric_values in collect_tuples(
        run_sql("SELECT title_type, votes, score FROM title_ratings", folder)
    ):
        for metric, value in zip(("votes", "score"), metric_values):
            if value is not None:
                values[title_type, metric].append(value)
    rows = collect_tuples(films.approx_rating_quantiles(spark, folder))
    assert sorted(row[:3] for row in rows) == sorted(
        (*key, pct) for key in values for pct in (25, 50, 75, 90, 99)
    )
    for title_type, metric, pct, n, estimate in rows:
        exact = values[title_type, metric]
        assert n == len(exact) and estimate in exact
        assert sum(value < estimate for value in exact) <= (pct / 100 + 0.005) * n + 1
        assert sum(value <= estimate for value in exact) >= (pct / 100 - 0.005) * n - 1


def test_distinct_quake_authors(spark, folder):
    authors_by_hour = defaultdict(list)
    for event_ts, user_id in collect_tuples(
        run_sql(
            f"SELECT event_ts, user_id FROM ({tweets_sql.QUAKE_AUTHORS_STREAM})", folder
        )
    ):
        authors_by_hour[event_ts.replace(minute=0, second=0, microsecond=0)].append(
            user_id
        )
    rows = collect_tuples(tweets.approx_quake_authors_stream(spark, folder))
    assert sorted(row[:2] for row in rows) == sorted(
        (hour, len(user_ids)) for hour, user_ids in authors_by_hour.items()
    )
    assert all(
        is_within_tolerance(estimate, len(set(authors_by_hour[hour]) - {None}), 0.1, 2)
        for hour, _, estimate in rows
    )

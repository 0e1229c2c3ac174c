"""Credit, rating and co-star queries. See ``millrace.jobs.films`` for the file-based jobs."""

from pyspark.sql import DataFrame, SparkSession

from millrace.functions.records import is_tsv_safe
from millrace.models.movie_scores import CastModel, compute_cast_shares, split_movies
from millrace.operators import (
    costar_votes,
    costars,
    credits,
    film_lists,
    ratings,
    series,
    sketches,
    words,
)
from millrace.plans.checkpoints import scratch_path
from millrace.sources import schemas
from millrace.sources.delimited import parse_records, write_tsv
from millrace.sources.folders import spread
from millrace.sources.lines import read_lines
from millrace.sources.tables import read_table, stream_table
from millrace.streaming.films import track_costars, track_series


def _lists(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "film_lists")


def _read_credits(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "star_roles")


def _read_ratings(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "title_ratings")


def parse_credit_strings(spark: SparkSession, folder: str) -> DataFrame:
    """The fields of every well-formed credit string in the cast lists.

    This applies the credit grammar alone, without stars or blocks, which helps to check a new list.
    """
    return film_lists.extract_credit_strings(spread(_lists(spark, folder)))


def ingest_actor_lists(spark: SparkSession, folder: str) -> DataFrame:
    """Build the credits table from the raw actor and actress lists.

    Recurring series roles are deduplicated within each block, and gender is derived from the list type.
    """
    return film_lists.accepted_credits(
        film_lists.parse_cast_lists(_lists(spark, folder))
    )


def ingest_rating_list(spark: SparkSession, folder: str) -> DataFrame:
    """Build the ratings table from the raw fixed-width rating list.

    Malformed lines are dropped individually; ``film_list_rejects`` reports the reasons.
    """
    return film_lists.accepted_ratings(
        film_lists.parse_rating_lists(spread(_lists(spark, folder)))
    )


def film_list_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Return the malformed lines of the raw lists with their rejection reasons.

    Headers, blank lines and duplicate credits are not reported as rejects.
    """
    return film_lists.find_malformed_lines(_lists(spark, folder))


def lists_to_top_stars(spark: SparkSession, folder: str) -> DataFrame:
    """Count each star's movies and good movies directly from the raw lists.

    Both ingests and the aggregation run in one plan, so new lists need no intermediate tables.
    """
    return ratings.good_movie_counts(
        ingest_actor_lists(spark, folder), ingest_rating_list(spark, folder)
    )


def format_credits(spark: SparkSession, folder: str) -> DataFrame:
    """Format every credit as a TSV line and a display string.

    The TSV line uses null markers so that it can be parsed back. The display string omits missing values.
    """
    return credits.format_credits(_read_credits(spark, folder))


def ratings_tsv_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write the ratings to gzipped TSV and read them back, skipping rows that are not TSV-safe.

    Shows what consumers of the export see: values are unchanged, except that -1 and ``null`` become nulls.
    """
    ratings_df = _read_ratings(spark, folder)
    export_path = scratch_path(spark, "ratings")
    write_tsv(ratings_df.filter(is_tsv_safe(ratings_df.schema)), export_path, gzip=True)
    return parse_records(
        read_lines(spark, export_path), schemas.RATINGS
    ).withColumnRenamed("line_text", "tsv_line")


def star_filmographies(spark: SparkSession, folder: str) -> DataFrame:
    """Collect each star's distinct credits into a sorted array.

    Recurring series roles appear once. Arrays are not truncated, so row size grows with the credit count.
    """
    return credits.build_filmographies(_read_credits(spark, folder))


def costar_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Return the co-star pairs of every theatrical movie, in both directions.

    Duplicate credits multiply the pairs. The output is quadratic in cast size, so prefer ``costar_counts``.
    """
    return costars.costar_pairs(_read_credits(spark, folder))


def costar_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count how often each ordered pair of stars appears together.

    Both directions are included, so filtering on ``star1`` finds all of a star's co-stars.
    """
    return costars.costar_counts(_read_credits(spark, folder)).select(
        "star1", "star2", costars.pair_label("#"), "cnt"
    )


def costar_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Rank all ordered co-star pairs by descending count.

    Ties are broken by the two names in ascending order.
    """
    return words.rank_by_count(
        costars.costar_counts(_read_credits(spark, folder)), "star1", "star2"
    )


def costar_unique_pair_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count how often each unordered pair of stars appears together.

    Each pair is listed once, with ``star1 < star2``, which halves the output.
    """
    counts_df = costars.costar_counts(_read_credits(spark, folder), ordered=False)
    return counts_df.select("cnt", "star1", "star2", costars.pair_label("##"))


def top_costars_per_star(spark: SparkSession, folder: str) -> DataFrame:
    """Return each star's three most frequent co-stars.

    Co-stars are ranked by count, with ties broken by ascending name.
    """
    return costar_votes.top_costars(_read_credits(spark, folder))


def good_movie_costars(spark: SparkSession, folder: str) -> DataFrame:
    """Return the pairs of stars who appeared in good movies together.

    Includes each pair's total shared movie count, to distinguish successful pairs from prolific ones.
    """
    return costars.good_movie_costars(
        _read_credits(spark, folder), _read_ratings(spark, folder)
    )


def approx_distinct_costars(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the number of distinct co-stars for each star.

    No pairs are generated, so the cost is linear in the number of credits rather than quadratic in cast size.
    """
    return sketches.distinct_costars(_read_credits(spark, folder))


def top_stars(spark: SparkSession, folder: str) -> DataFrame:
    """Rank actors and actresses separately by their number of good theatrical movies.

    Each movie counts once regardless of duplicate credits or ratings. Stars with no good movies get 0.
    """
    return ratings.top_stars(_read_credits(spark, folder), _read_ratings(spark, folder))


def star_good_bad_union(spark: SparkSession, folder: str) -> DataFrame:
    """Union good credit counts across all title types with a zero-count row for each star with a bad credit.

    Each credit joins to every rating of its title, so series weigh heavily; ``top_stars`` counts movies.
    """
    return ratings.good_and_bad_counts(
        _read_credits(spark, folder), _read_ratings(spark, folder)
    )


def credits_with_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Join each credit to every rating of its title and flag it as good or bad.

    A series credit matches the ratings of all episodes. ``good`` is null if it depends on a missing value.
    """
    return ratings.join_ratings(
        _read_credits(spark, folder), _read_ratings(spark, folder)
    )


def unmatched_titles(spark: SparkSession, folder: str) -> DataFrame:
    """Return the titles that have no rating or no cast.

    This measures what an inner join of credits and ratings drops.
    """
    return ratings.unmatched_titles(
        _read_credits(spark, folder), _read_ratings(spark, folder)
    )


def series_average_rating(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the mean episode score for each TV series.

    The mean is not weighted by votes and excludes the series-level rating.
    """
    return series.series_averages(_read_ratings(spark, folder))


def series_average_by_title_year(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the mean episode score per series title and year.

    Episodes of series with the same title and year are pooled, for sources that do not distinguish them.
    """
    return series.series_averages(_read_ratings(spark, folder), merge_namesakes=True)


def series_best_episode(spark: SparkSession, folder: str) -> DataFrame:
    """Return each series' top-rated episode, its score and the series mean.

    Ties are broken by ascending episode name.
    """
    return series.series_summary(_read_ratings(spark, folder))


def series_season_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the mean episode score per series and season to show rating trends."""
    return series.season_averages(_read_ratings(spark, folder))


def approx_rating_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute approximate quantiles of votes and scores per title type.

    These show how strict the good-rating thresholds are for each type.
    """
    return sketches.rating_quantiles(_read_ratings(spark, folder))


def series_rating_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the ratings and return the stored series scores.

    New ratings for an episode are aggregated with earlier ones rather than replacing them.
    """
    return track_series(
        stream_table(spark, folder, "title_ratings"), scratch_path(spark, "series")
    )


def costar_counts_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the credits and return the stored co-star counts.

    Credits are paired even if a movie's cast arrives in different micro-batches.
    """
    return track_costars(
        stream_table(spark, folder, "star_roles"), scratch_path(spark, "costars")
    )


def movie_score_model(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the scores of the movies in the test set from their casts.

    Movies from every fifth year are held out, and their ratings are not used in training.
    """
    train_df, test_df = split_movies(_read_ratings(spark, folder))
    cast_shares_df = compute_cast_shares(_read_credits(spark, folder))
    return (
        CastModel.fit(train_df, cast_shares_df)
        .predict(test_df, cast_shares_df)
        .select("movie.*", "score", "predicted")
    )

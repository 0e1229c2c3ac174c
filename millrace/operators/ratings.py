"""Join credits with ratings to find the stars of highly rated titles."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.functions.titles import (
    GOOD_MIN_SCORE,
    GOOD_MIN_VOTES,
    TITLE_KEY,
    is_highly_rated,
    title_key,
)
from millrace.operators.credits import filter_by_title_type
from millrace.operators.words import count_order
from millrace.plans.joins import lookup_join, many_to_many_join
from millrace.plans.ranking import number_rows

GENDERS = ("MALE", "FEMALE")


def flag_good(
    ratings: DataFrame,
    min_votes: int = GOOD_MIN_VOTES,
    min_score: float = GOOD_MIN_SCORE,
) -> DataFrame:
    """Add a ``good`` flag for highly rated titles, null where missing votes or a missing score leave it undetermined."""
    return ratings.withColumn("good", is_highly_rated(min_votes, min_score))


def good_movies(
    ratings: DataFrame,
    min_votes: int = GOOD_MIN_VOTES,
    min_score: float = GOOD_MIN_SCORE,
) -> DataFrame:
    """Return one row per highly rated theatrical ``movie``, with ``good`` set to true."""
    highly_rated = flag_good(
        filter_by_title_type(ratings), min_votes, min_score
    ).filter("good")
    return highly_rated.select(title_key().alias("movie"), "good").distinct()


def _appearances(credits: DataFrame) -> DataFrame:
    return credits.filter(F.col("gender").isin(*GENDERS)).select(
        "gender", "star", title_key().alias("movie")
    )


def good_movie_counts(
    credits: DataFrame,
    ratings: DataFrame,
    min_votes: int = GOOD_MIN_VOTES,
    min_score: float = GOOD_MIN_SCORE,
) -> DataFrame:
    """Count each actor's and actress's distinct theatrical ``movies`` and how many are highly rated (``cnt``)."""
    highly_rated = good_movies(ratings, min_votes, min_score)
    return (
        lookup_join(
            _appearances(filter_by_title_type(credits)), highly_rated, ["movie"], "left"
        )
        .distinct()
        .groupBy("gender", "star")
        .agg(F.count("*").alias("movies"), F.count("good").alias("cnt"))
    )


def top_stars(
    credits: DataFrame,
    ratings: DataFrame,
    min_votes: int = GOOD_MIN_VOTES,
    min_score: float = GOOD_MIN_SCORE,
) -> DataFrame:
    """Rank actors and actresses separately by number of highly rated movies, including those with none."""
    counts = good_movie_counts(credits, ratings, min_votes, min_score).drop("movies")
    return number_rows(counts, count_order("star"), ["gender"]).select(
        "gender", "pos", "star", "cnt"
    )


def good_and_bad_counts(
    credits: DataFrame,
    ratings: DataFrame,
    min_votes: int = GOOD_MIN_VOTES,
    min_score: float = GOOD_MIN_SCORE,
) -> DataFrame:
    """Return a row counting each star's highly rated matches, and a row with ``cnt`` 0 if any fails a threshold.

    A match pairs a credit with any rating of its title, regardless of title type. Ratings are pre-aggregated
    by title, so the join does not fan out a series' credits across its episodes.
    """
    title_stats = (
        flag_good(ratings, min_votes, min_score)
        .groupBy(title_key().alias("movie"))
        .agg(F.count_if("good").alias("good"), F.bool_or(~F.col("good")).alias("bad"))
    )
    star_stats = (
        lookup_join(_appearances(credits), title_stats, ["movie"])
        .groupBy("star", "gender")
        .agg(F.sum("good").alias("good"), F.bool_or("bad").alias("bad"))
    )
    counts = F.array_compact(
        F.array(F.nullif("good", F.lit(0)), F.when(F.col("bad"), 0))
    )
    return star_stats.select(F.explode(counts).alias("cnt"), "star", "gender")


def join_ratings(
    credits: DataFrame,
    ratings: DataFrame,
    min_votes: int = GOOD_MIN_VOTES,
    min_score: float = GOOD_MIN_SCORE,
) -> DataFrame:
    """Join each credit to every rating of its title and add the ``good`` flag.

    Long-running series are joined in blocks to limit skew.
    """
    join_key = title_key().alias("key")
    keyed_credits = credits.select(join_key, "star", "gender")
    keyed_ratings = ratings.select(
        join_key, F.col("episode").alias("rated_episode"), "votes", "score"
    )
    joined = flag_good(
        many_to_many_join(keyed_credits, keyed_ratings, ["key"]), min_votes, min_score
    )
    return joined.select("key.*", *joined.drop("key").columns)


def unmatched_titles(credits: DataFrame, ratings: DataFrame) -> DataFrame:
    """Return titles found in only one table, with the missing side (``lacks``) and row count (``n_rows``).

    A single aggregation over the union of both tables avoids a join.
    """
    tagged = credits.select(*TITLE_KEY, F.lit(True).alias("is_credit")).unionByName(
        ratings.select(*TITLE_KEY, F.lit(False).alias("is_credit"))
    )
    missing_side = F.when(F.bool_and("is_credit"), "ratings").when(
        ~F.bool_or("is_credit"), "credits"
    )
    return (
        tagged.groupBy(*TITLE_KEY)
        .agg(missing_side.alias("lacks"), F.count("*").alias("n_rows"))
        .filter(F.col("lacks").isNotNull())
    )

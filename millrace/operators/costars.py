"""Generate and count pairs of stars who share a theatrical movie.

These operators materialise the pairs. Jobs that only need per-star aggregates avoid that cost;
see ``costar_graph`` and ``costar_votes``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions.labels import composite_key
from millrace.functions.titles import title_key, title_label
from millrace.operators.credits import filter_by_title_type
from millrace.operators.ratings import good_movies
from millrace.plans.checkpoints import checkpoint
from millrace.plans.joins import Lookup, lookup_join, many_to_many_join
from millrace.plans.pairs import member_pairs
from millrace.plans.skew import FAN_OUT_SLICE, HotKeys

# Maximum number of duplicate credits represented by a single row during pair generation.
_COPIES_PER_ROW = 100


def count_cast_credits(credits: DataFrame) -> DataFrame:
    """Return the number of ``credits`` per theatrical ``movie`` and ``star``."""
    return (
        filter_by_title_type(credits)
        .groupBy(title_key().alias("movie"), "star")
        .agg(F.count("*").alias("credits"))
    )


def symmetrize_pairs(pairs: DataFrame) -> DataFrame:
    """Emit each row twice: once unchanged and once with ``star1`` and ``star2`` swapped."""
    swapped = F.struct(F.col("star2").alias("star1"), F.col("star1").alias("star2"))
    directions = F.inline(F.array(F.struct("star1", "star2"), swapped))
    return pairs.select(*pairs.drop("star1", "star2").columns, directions).select(
        *pairs.columns
    )


def pair_label(separator: str) -> Column:
    """Combine ``star1`` and ``star2`` into a single ``pair_label`` column."""
    return composite_key(F.col("star1"), F.col("star2"), separator=separator).alias(
        "pair_label"
    )


def costar_pairs(credits: DataFrame, ordered: bool = True) -> DataFrame:
    """Return ``movie``, ``star1`` and ``star2`` for each pair of credits for different stars in the same movie.

    If ``ordered`` is true, both directions are returned; otherwise ``star1 < star2``. Duplicate credits
    are paired as weighted rows and exploded afterwards.
    """
    weighted_credits = (
        count_cast_credits(credits)
        .withColumn(
            "skipped",
            F.explode(
                F.sequence(F.lit(0), F.col("credits") - 1, F.lit(_COPIES_PER_ROW))
            ),
        )
        .withColumn(
            "copies",
            F.least(F.col("credits") - F.col("skipped"), F.lit(_COPIES_PER_ROW)).cast(
                "int"
            ),
        )
        .drop("credits")
    )
    repeated_titles = F.array_repeat(
        title_label(F.col("movie"), "##"), F.col("copies1") * F.col("copies2")
    )
    pairs = (
        member_pairs(weighted_credits, "movie")
        .filter(F.col("star1") != F.col("star2"))
        .select(F.explode(repeated_titles).alias("movie"), "star1", "star2")
    )
    return symmetrize_pairs(pairs) if ordered else pairs


def _sum_pair_counts(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy("star1", "star2").agg(
        F.sum(F.col("credits1") * F.col("credits2")).alias("cnt")
    )


def count_pairs_within(cast: DataFrame) -> DataFrame:
    """Return ``cnt`` per co-star pair (``star1 < star2``), weighting each movie by the product of their credit counts."""
    return _sum_pair_counts(member_pairs(cast, "movie"))


def count_pairs_between(left_cast: DataFrame, right_cast: DataFrame) -> DataFrame:
    """Count pairs as in ``count_pairs_within``, taking one credit from ``left_cast`` and one from ``right_cast``."""
    star, costar = F.col("star"), F.col("partner")
    joined = many_to_many_join(
        left_cast.withColumnRenamed("credits", "credits1"),
        right_cast.withColumnsRenamed({"star": "partner", "credits": "credits2"}),
        ["movie"],
    )
    return _sum_pair_counts(
        joined.filter(star != costar).withColumns(
            {"star1": F.least(star, costar), "star2": F.greatest(star, costar)}
        )
    )


def costar_counts(credits: DataFrame, ordered: bool = True) -> DataFrame:
    """Return ``star1``, ``star2`` and ``cnt``, the pair's row count in ``costar_pairs``.

    Each pair is counted in one direction and mirrored afterwards, which halves the shuffle size.
    """
    counts = count_pairs_within(count_cast_credits(credits))
    return symmetrize_pairs(counts) if ordered else counts


def good_movie_costars(
    credits: DataFrame, ratings: DataFrame, crowd_size: int = FAN_OUT_SLICE
) -> DataFrame:
    """Return the pairs who share a good movie, with counts of shared ``good_movies`` and all shared ``movies``.

    Stars with no good movie cannot appear in the result, so they are filtered out first. Movies that are not
    good add no new pairs either, so their large casts are only joined against the pairs already found.
    """
    cast = checkpoint(
        lookup_join(
            count_cast_credits(credits).drop("credits"),
            good_movies(ratings),
            ["movie"],
            "left",
        )
    )
    candidates = lookup_join(
        cast, cast.filter("good").select("star").distinct(), ["star"], "left_semi"
    )
    large_casts = HotKeys.find(
        candidates.filter(F.col("good").isNull()), ["movie"], crowd_size
    )
    with_slices = large_casts.with_slice_count(candidates)
    in_large_cast = (F.col("_slices") > 1) & F.col("good").isNull()
    pairs = (
        member_pairs(
            with_slices.filter(~in_large_cast).select("movie", "star", "good"), "movie"
        )
        .groupBy("star1", "star2")
        .agg(F.count("good1").alias("good_movies"), F.count("*").alias("movies"))
        .filter(F.col("good_movies") > 0)
    )
    return (
        _add_large_cast_counts(
            pairs, with_slices.filter(in_large_cast).select("movie", "star")
        )
        if large_casts
        else pairs
    )


def _add_large_cast_counts(pairs: DataFrame, members: DataFrame) -> DataFrame:
    pairs = checkpoint(pairs)
    members = Lookup.of(members)
    star1_movies = members.renamed("movie", "star1").join_to(pairs, ["star1"])
    shared_movies = members.renamed("movie", "star2").join_to(
        star1_movies, ["movie", "star2"], "left_semi"
    )
    return (
        pairs.union(shared_movies.select("star1", "star2", F.lit(0), F.lit(1)))
        .groupBy("star1", "star2")
        .agg(F.sum("good_movies").alias("good_movies"), F.sum("movies").alias("movies"))
    )

"""Incrementally update film statistics from streams of ratings and credits."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.operators.costars import (
    count_cast_credits,
    count_pairs_between,
    count_pairs_within,
)
from millrace.operators.series import series_episodes
from millrace.operators.words import merge_counts
from millrace.plans.checkpoints import checkpoint
from millrace.plans.joins import Lookup
from millrace.sources.stored import TableSpec, merge_sum_by
from millrace.streaming.sinks import for_each_batch, merge_batches


def _merge_scores(scores: DataFrame) -> DataFrame:
    return scores.groupBy("series").agg(
        F.sum("n_ratings").alias("n_ratings"),
        F.sum("total_score").alias("total_score"),
        F.max("best_rating").alias("best_rating"),
    )


SERIES_SCORES = TableSpec(
    "series string, n_ratings bigint, total_score double, best_rating double",
    _merge_scores,
)
CASTS = TableSpec(
    "movie struct<title: string, title_year: int, title_num: string>, star string, credits bigint",
    merge_sum_by("movie", "star"),
)
PAIR_COUNTS = TableSpec("star1 string, star2 string, cnt bigint", merge_counts)


def track_series(
    ratings: DataFrame, output: str, every: str | None = None
) -> DataFrame:
    """Maintain and return the count, mean and maximum of episode ratings per series."""

    def aggregate_batch(batch_df: DataFrame) -> DataFrame:
        row_stats = {
            "n_ratings": F.lit(1),
            "total_score": F.col("score"),
            "best_rating": F.col("score"),
        }
        return _merge_scores(batch_df.withColumns(row_stats))

    table = SERIES_SCORES.at(ratings.sparkSession, output)
    return merge_batches(
        series_episodes(ratings), aggregate_batch, table, every
    ).select(
        "series",
        "n_ratings",
        (F.col("total_score") / F.col("n_ratings")).alias("avg_rating"),
        "best_rating",
    )


def track_costars(
    credits: DataFrame, output: str, every: str | None = None
) -> DataFrame:
    """Maintain and return co-star pair counts, with the names in each pair in ascending order.

    Casts are stored alongside the counts. Each micro-batch adds the pairs within its own credits and those
    between its credits and earlier credits for the same movies; existing pairs are not recomputed.
    """
    casts_table = CASTS.at(credits.sparkSession, f"{output}/casts")
    counts_table = PAIR_COUNTS.at(credits.sparkSession, f"{output}/counts")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        casts_table.add(batch_id, count_cast_credits(batch_df))
        new_casts = casts_table.read_batch(batch_id)
        count_deltas = count_pairs_within(new_casts)
        if batch_id > 0:
            movies = Lookup.of(new_casts.select("movie").distinct())
            existing_casts = casts_table.read(
                batch_id - 1, lambda df: movies.join_to(df, ["movie"], "left_semi")
            )
            count_deltas = merge_counts(
                count_deltas, count_pairs_between(new_casts, checkpoint(existing_casts))
            )
        counts_table.add(batch_id, count_deltas)

    for_each_batch(credits, process_batch, output, every)
    return counts_table.read()

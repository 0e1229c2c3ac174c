"""Aggregate label votes from each star's co-stars without materialising every pair in a large cast."""

from contextlib import AbstractContextManager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.operators.costars import count_cast_credits
from millrace.plans.checkpoints import checkpoint, checkpoint_as_table
from millrace.plans.iteration import (
    HELD_ROWS,
    PartitionedTableFactory,
    PartitionedTable,
    fixed_layout,
)
from millrace.plans.joins import Lookup, lookup_join
from millrace.plans.ranking import top_per_group
from millrace.plans.skew import FAN_OUT_SLICE, HotKeys
from millrace.session import rebind_to_session


def _sum_votes(votes: DataFrame) -> DataFrame:
    return votes.groupBy("star", "label").agg(F.sum("votes").alias("votes"))


def voting_layout(
    movies: DataFrame, crowd_size: int
) -> AbstractContextManager[PartitionedTableFactory]:
    """Return a ``fixed_layout`` sized for the vote rows, which far outnumber the credits.

    The row count is estimated from each movie's ``stars`` count.
    """
    n_votes = movies.agg(
        F.sum(F.col("stars") * (F.least("stars", F.lit(crowd_size)) + 1))
    ).first()[0]
    return fixed_layout(movies.sparkSession, n_votes or 0, HELD_ROWS)


class LabelVoter:
    """Aggregates co-stars' votes for their own labels, weighted by the product of the two stars' credit counts.

    Labels are counted per movie and the counts are joined to the movie's cast. That join is quadratic for
    a large cast (a ``crowd``), so each star's largest such cast is handled separately: its counts are looked
    up only for its top labels and the labels from the star's other movies. No other label can rank in the top k.
    """

    def __init__(
        self,
        cast: DataFrame,
        large_casts: HotKeys,
        partition_table: PartitionedTableFactory = PartitionedTable.of,
    ):
        self._crowds = large_casts
        self._largest_crowd = None
        if large_casts:
            membership = F.struct(
                "_slices",
                F.col("movie").alias("crowd"),
                F.col("credits").alias("crowd_credits"),
            )
            largest = (
                large_casts.only_hot(cast)
                .groupBy("star")
                .agg(F.max(membership).alias("largest"))
            )
            self._largest_crowd = Lookup.of(
                largest.select("star", "largest.crowd", "largest.crowd_credits")
            )
            is_other_movie = ~F.col("movie").eqNullSafe(F.col("crowd"))
            cast = self._largest_crowd.join_to(cast, ["star"], "left").filter(
                is_other_movie
            )
        self._readers = partition_table(
            cast.select("movie", "star", "credits"), large_casts
        )

    def contenders(self, labelled_cast: DataFrame, k: int) -> DataFrame:
        """Return exact ``votes`` per ``star`` and candidate ``label``. Candidates include each star's top ``k``."""
        label_counts = labelled_cast.groupBy("movie", "label").agg(
            F.sum("credits").alias("tally")
        )
        star_credits = F.col("credits")
        votes = self._readers.join(label_counts).select(
            "star", "label", (star_credits * F.col("tally")).alias("votes")
        )
        # Subtract self-votes, since the per-movie counts include the star's own credits.
        votes = votes.union(
            labelled_cast.select("star", "label", -star_credits * star_credits)
        )
        totals = (
            self._totals_with_crowds(votes, label_counts, k)
            if self._crowds
            else _sum_votes(votes)
        )
        return totals.filter(F.col("votes") > 0)

    def _totals_with_crowds(
        self, votes: DataFrame, label_counts: DataFrame, k: int
    ) -> DataFrame:
        large_cast_counts = self._crowds.only_hot(label_counts).select(
            F.col("movie").alias("crowd"), "label", "tally"
        )
        label_counts = checkpoint_as_table(large_cast_counts, "crowd-tallies")
        # Take k + 1, since the star's own label may be among the top labels.
        top_labels = top_per_group(
            label_counts, ["crowd"], [F.desc("tally"), "label"], k + 1
        )
        seed_votes = lookup_join(
            self._largest_crowd.rows, top_labels, ["crowd"]
        ).select("star", "label", F.lit(0))
        candidates = self._largest_crowd.join_to(
            checkpoint(_sum_votes(votes.union(seed_votes))), ["star"], "left"
        )
        large_cast_votes = F.coalesce(F.col("crowd_credits") * F.col("tally"), F.lit(0))
        return lookup_join(candidates, label_counts, ["crowd", "label"], "left").select(
            "star", "label", (F.col("votes") + large_cast_votes).alias("votes")
        )


def top_costars(
    credits: DataFrame, k: int = 3, crowd_size: int = FAN_OUT_SLICE
) -> DataFrame:
    """Return each star's ``k`` most frequent co-stars with their counts. Ties go to the name that sorts first."""
    cast = checkpoint(count_cast_credits(credits))
    movies = checkpoint(cast.groupBy("movie").agg(F.count("*").alias("stars")))
    with voting_layout(movies, crowd_size) as partition_table:
        voter = LabelVoter(
            cast, HotKeys.among(movies, ["movie"], "stars", crowd_size), partition_table
        )
        costars = voter.contenders(cast.withColumn("label", F.col("star")), k).toDF(
            "star", "partner", "cnt"
        )
        top_k = checkpoint(
            top_per_group(costars, ["star"], [F.desc("cnt"), "partner"], k)
        )
    return rebind_to_session(credits.sparkSession, top_k).select(
        "star", "pos", "partner", "cnt"
    )

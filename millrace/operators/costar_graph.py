"""Co-star graph algorithms that traverse the bipartite graph of stars and theatrical movies.

The bipartite graph needs one row per credit, whereas explicit co-star edges would need one per pair.
"""

from dataclasses import dataclass
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.operators.costar_votes import LabelVoter, voting_layout
from millrace.operators.costars import count_cast_credits
from millrace.operators.pagerank import DAMPING, ITERATIONS
from millrace.plans.checkpoints import checkpoint, checkpoint_with_metrics
from millrace.plans.ids import build_id_encoder
from millrace.plans.iteration import fixed_layout
from millrace.plans.joins import lookup_join
from millrace.plans.ranking import number_rows
from millrace.plans.skew import FAN_OUT_SLICE, LOOKUP_SLICE, HotKeys

# Checkpoint the union of BFS levels at this interval to keep the query plan small.
_LEVELS_PER_CHECKPOINT = 32


@dataclass(frozen=True)
class _CastGraph:
    """The output of ``count_cast_credits`` with numeric ``movie`` and ``star`` IDs, so iterations shuffle no strings.

    The ``stars`` table holds each star's ``name`` and ``movies`` count. The ``movies`` table holds each
    movie's ``stars`` and ``cast_credits`` counts.
    """

    cast: DataFrame
    size: int
    stars: DataFrame
    movies: DataFrame

    @classmethod
    def of(cls, credits: DataFrame, in_name_order: bool = False) -> "_CastGraph":
        """Build the graph from credits.

        Star IDs are hashes by default. ``in_name_order`` assigns sequential IDs from 1 in name order,
        at the cost of a sort and a join.
        """
        named_cast = count_cast_credits(credits).select(
            F.to_json("movie").alias("movie"), F.col("star").alias("name"), "credits"
        )
        named_cast, metrics = checkpoint_with_metrics(named_cast, size=F.count("*"))
        stars = named_cast.groupBy("name").agg(F.count("*").alias("movies"))
        if in_name_order:
            stars = number_rows(stars, ["name"], name="star")
            cast = lookup_join(named_cast, stars.drop("movies"), ["name"])
        else:
            stars = checkpoint(stars)
            star_id = build_id_encoder(stars, "name")(F.col("name"))
            stars = stars.withColumn("star", star_id)
            cast = named_cast.withColumn("star", star_id)
        movies = checkpoint(
            named_cast.groupBy("movie").agg(
                F.count("*").alias("stars"), F.sum("credits").alias("cast_credits")
            )
        )
        movie_id = build_id_encoder(movies, "movie")(F.col("movie")).alias("movie")
        cast = cast.select(movie_id, "star", "credits")
        return cls(cast, metrics["size"], stars, movies.withColumn("movie", movie_id))

    def prolific_stars(self) -> HotKeys:
        """Return hot keys for stars with too many movies for a single task."""
        return HotKeys.among(self.stars, ["star"], "movies", LOOKUP_SLICE)

    def large_casts(self, threshold: int = LOOKUP_SLICE) -> HotKeys:
        """Return hot keys for movies with more than ``threshold`` stars."""
        return HotKeys.among(self.movies, ["movie"], "stars", threshold)

    def with_names(self, star_stats: DataFrame, how: str = "left") -> DataFrame:
        """Join ``stars`` to ``star_stats``, which must have at most one row per star."""
        return self.stars.join(star_stats.hint("merge"), "star", how)


def communities(
    credits: DataFrame, iterations: int = 10, crowd_size: int = FAN_OUT_SLICE
) -> DataFrame:
    """Compute each star's ``community`` and its size using label propagation.

    Each star is initially labelled with their own name. In each iteration, every star adopts the most
    frequent label among their co-stars, counted once per shared movie. Ties go to the smallest label.
    """
    graph = _CastGraph.of(credits, in_name_order=True)
    cast = graph.cast.withColumn("credits", F.lit(1))
    labels = graph.stars.select("star", F.col("star").alias("label"))
    top_label = F.min(F.struct(-F.col("votes"), "label"))["label"].alias("label")
    with voting_layout(graph.movies, crowd_size) as partition_table:
        by_star = partition_table(cast, graph.prolific_stars())
        voter = LabelVoter(cast, graph.large_casts(crowd_size), partition_table)
        for _ in range(iterations):
            labels = checkpoint(
                voter.contenders(by_star.join(labels), 1).groupBy("star").agg(top_label)
            )
    # Stars with no co-stars receive no votes and keep their initial label.
    members = checkpoint(
        graph.with_names(labels).select(
            "name", F.coalesce("label", "star").alias("label")
        )
    )
    sizes = graph.with_names(
        members.groupBy(F.col("label").alias("star")).count(), "inner"
    )
    community_lookup = sizes.select("star", "name", "count").toDF(
        "label", "community", "community_size"
    )
    return lookup_join(members, community_lookup, ["label"]).select(
        F.col("name").alias("star"), "community", "community_size"
    )


def degrees_of_separation(credits: DataFrame, origin: str | None = None) -> DataFrame:
    """Compute each star's ``hops`` from ``origin`` using breadth-first search. Unreachable stars get null.

    The default origin is the star with the most movies. Ties go to the name that sorts first.
    """
    graph = _CastGraph.of(credits)
    if origin is None and (
        most_prolific := graph.stars.orderBy(F.desc("movies"), "name").first()
    ):
        origin = most_prolific.name
    cast = graph.cast.drop("credits")
    frontier = previous_frontier = graph.stars.filter(F.col("name") == origin).select(
        "star"
    )
    visited = frontier.withColumn("hops", F.lit(0))
    with fixed_layout(credits.sparkSession, graph.size) as partition_table:
        by_star = partition_table(cast, graph.prolific_stars())
        by_movie = partition_table(cast, graph.large_casts())
        for hops in count(1):
            movies = by_star.join(frontier, "left_semi").select("movie").distinct()
            unvisited = by_movie.join(movies, "left_semi").select("star").distinct()
            # A co-star is at most one hop closer to the origin than the frontier, so earlier levels need no check.
            for level in (frontier, previous_frontier):
                unvisited = unvisited.join(level.hint("merge"), "star", "left_anti")
            previous_frontier = frontier
            frontier, metrics = checkpoint_with_metrics(unvisited, stars=F.count("*"))
            if not metrics["stars"]:
                break
            visited = visited.union(frontier.withColumn("hops", F.lit(hops)))
            if hops % _LEVELS_PER_CHECKPOINT == 0:
                visited = checkpoint(visited)
    origin_col = F.lit(origin).cast("string").alias("origin")
    return graph.with_names(visited).select(
        F.col("name").alias("star"), origin_col, "hops"
    )


def compute_star_pagerank(
    credits: DataFrame, iterations: int = ITERATIONS, damping: float = DAMPING
) -> DataFrame:
    """Compute PageRank (``star_rank``), weighted by co-star counts, for every star with at least one co-star.

    Each iteration sums the stars' rank contributions per movie and distributes the totals to the cast.
    Each star's self-loop contribution, weighted by the ``echo`` column, is then subtracted.
    """
    graph = _CastGraph.of(credits)
    star_credits = F.col("credits").cast("double")
    costar_credits = F.col("cast_credits") - F.col("credits")
    stars, metrics = checkpoint_with_metrics(
        lookup_join(graph.cast, graph.movies, ["movie"])
        .groupBy("star")
        .agg(
            F.sum(star_credits * costar_credits).alias("weight"),
            F.sum(star_credits * star_credits).alias("echo"),
        )
        .filter(F.col("weight") > 0),
        stars=F.count("*"),
    )
    uniform_rank = 1 / max(metrics["stars"], 1)
    ranks = stars.withColumn("star_rank", F.lit(uniform_rank))
    rank_per_weight = F.col("star_rank") / F.col("weight")
    movie_total = F.sum(star_credits * rank_per_weight).alias("pot")
    contribution = (star_credits * F.col("pot")).alias("income")
    self_loop_correction = -F.col("echo") * rank_per_weight
    new_rank = ((1 - damping) * uniform_rank + damping * F.sum("income")).alias(
        "star_rank"
    )
    with fixed_layout(credits.sparkSession, graph.size) as partition_table:
        by_star = partition_table(graph.cast, graph.prolific_stars())
        by_movie = partition_table(graph.cast, graph.large_casts())
        star_weights = partition_table(stars, HotKeys(["star"]))
        for _ in range(iterations):
            movie_totals = by_star.join(ranks).groupBy("movie").agg(movie_total)
            contributions = (
                by_movie.join(movie_totals)
                .select("star", contribution)
                .union(ranks.select("star", self_loop_correction))
            )
            ranks = checkpoint(
                star_weights.join(contributions.groupBy("star").agg(new_rank))
            )
    return graph.with_names(ranks, "inner").select(
        F.col("name").alias("star"), "star_rank"
    )

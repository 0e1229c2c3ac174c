"""The random walk over a link graph that underlies PageRank.

Links are encoded as ids, partitioned and cached once, so each iteration shuffles only partial sums.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.operators.links import degrees, edges
from millrace.plans.checkpoints import checkpoint_with_metrics
from millrace.plans.ids import build_id_encoder
from millrace.plans.iteration import PartitionedTable, fixed_layout
from millrace.plans.skew import LOOKUP_SLICE, HotKeys


def non_dangling_rank() -> Column:
    """Sum the ranks of the pages that have out-links."""
    return F.coalesce(F.sum(F.when(F.col("out_degree") > 0, F.col("rank"))), F.lit(0.0))


@dataclass(frozen=True)
class Ranks:
    """Rows of ``id``, ``out_degree`` and ``rank``, with their ``non_dangling_rank`` in ``linking``."""

    rows: DataFrame
    linking: float

    @classmethod
    def saved(cls, ranks_df: DataFrame) -> "Ranks":
        """Checkpoint the ranks and, in the same pass, compute the non-dangling rank for the next iteration."""
        ranks_df, metrics = checkpoint_with_metrics(
            ranks_df, linking=non_dangling_rank()
        )
        return cls(ranks_df, metrics["linking"])


@dataclass(frozen=True)
class RandomWalk:
    """A random walk that follows a link with probability ``damping`` and otherwise teleports.

    ``landing_pages`` is the size of the teleport set, and ``linking_landing_pages`` counts its non-dangling pages.
    """

    damping: float
    urls: DataFrame
    pages: PartitionedTable
    links: PartitionedTable
    landing_pages: int
    linking_landing_pages: int

    def start(self) -> Ranks:
        """Return the initial ranks, distributed uniformly over the teleport set."""
        initial_rank = 1 / max(self.landing_pages, 1)
        ranks_df = self.pages.rows.select(
            "id", "out_degree", (F.col("lands") * initial_rank).alias("rank")
        )
        return Ranks(ranks_df, self.linking_landing_pages * initial_rank)

    def jump(self, ranks: Ranks) -> float:
        """Return the teleport mass per page in the teleport set, including the rank of dangling pages."""
        return (1 - self.damping * min(ranks.linking, 1.0)) / self.landing_pages

    def step(self, ranks_df: DataFrame, teleport_mass: float) -> DataFrame:
        """Run one iteration. Partial aggregation by target prevents skew from pages with a high in-degree."""
        contributions = (
            self.links.join(ranks_df)
            .groupBy(F.col("target").alias("id"))
            .agg(F.sum(F.col("rank") / F.col("out_degree")).alias("inflow"))
        )
        # The array keeps the literal from being inlined in the generated code, which is then compiled only once.
        teleport_rank = F.array(F.lit(0.0), F.lit(teleport_mass))[F.col("lands")]
        rank = self.damping * F.coalesce("inflow", F.lit(0.0)) + teleport_rank
        return self.pages.join(contributions, "left").select(
            "id", "out_degree", rank.alias("rank")
        )

    def by_id(self, page_ranks: DataFrame) -> Ranks:
        """Convert rows of ``url`` and ``page_rank`` to ranks keyed by id. Missing ranks default to 0."""
        rank = F.coalesce("page_rank", F.lit(0.0)).alias("rank")
        return Ranks.saved(
            self.urls.join(page_ranks.hint("merge"), "url", "left").select(
                "id", "out_degree", rank
            )
        )

    def by_url(self, ranks: Ranks) -> DataFrame:
        """Convert ranks keyed by id to rows of ``url`` and ``page_rank``."""
        return self.urls.join(ranks.rows.hint("merge"), "id").select(
            "url", F.col("rank").alias("page_rank")
        )


@contextmanager
def random_walk(
    links: DataFrame, damping: float, topic: DataFrame | None = None
) -> Iterator[RandomWalk]:
    """Yield a walk whose tables stay cached until the context exits.

    The teleport set is all pages, or only those whose ``url`` is in ``topic`` if given.
    """
    if not 0 <= damping <= 1:
        raise ValueError(f"damping is a probability, but is {damping}")
    pages = degrees(links).select("url", "out_degree")
    if topic is None:
        pages = pages.withColumn("lands", F.lit(1))
    else:
        pages = pages.join(
            topic.select("url", F.lit(1).alias("lands")).distinct(), "url", "left"
        ).fillna(0)
    pages, metrics = checkpoint_with_metrics(
        pages,
        links=F.coalesce(F.sum("out_degree"), F.lit(0)),
        landing=F.count_if(F.col("lands") == 1),
        linking=F.count_if((F.col("lands") == 1) & (F.col("out_degree") > 0)),
    )
    encode_url = build_id_encoder(pages, "url")
    pages = pages.withColumn("id", encode_url(F.col("url")))
    encoded_links = edges(links).select(
        encode_url(F.col("src")).alias("id"), encode_url(F.col("dst")).alias("target")
    )
    hot_keys = HotKeys.among(pages, ["id"], "out_degree", LOOKUP_SLICE)
    with fixed_layout(links.sparkSession, metrics["links"]) as cache:
        cached_pages = cache(pages.drop("url"), HotKeys(["id"]))
        cached_links = cache(encoded_links, hot_keys)
        yield RandomWalk(
            damping,
            pages,
            cached_pages,
            cached_links,
            metrics["landing"],
            metrics["linking"],
        )

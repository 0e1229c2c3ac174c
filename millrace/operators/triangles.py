"""Exact triangle counts for a link graph, treated as undirected.

Each edge is oriented from its lower-degree node to its higher-degree node (Suri and Vassilvitskii, "Counting Triangles
and the Curse of the Last Reducer", WWW 2011). With m edges, this bounds every out-degree by sqrt(2m), so even a hub's
adjacency list fits in one row.

Adjacency lists make up most of the shuffled data. They identify nodes by degree rank, which takes half the space of
an id and shows which part of a list can close a triangle.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.functions.arrays import materialize_column
from millrace.operators.links import encode_graph
from millrace.plans.checkpoints import checkpoint, checkpoint_with_metrics
from millrace.plans.joins import Lookup
from millrace.plans.ranking import number_rows

_LARGEST_INT = 2**31 - 1


def _rank_by_degree(edges: DataFrame) -> Lookup:
    """Return the ``id`` and ``rank`` of every node that has an edge, ranked by ascending degree."""
    endpoints = edges.select(F.explode(F.array("src", "dst")).alias("id"))
    degrees, metrics = checkpoint_with_metrics(
        endpoints.groupBy("id").count(), pages=F.count("*")
    )
    rank = F.col("rank").cast("int" if metrics["pages"] <= _LARGEST_INT else "long")
    return Lookup.of(
        number_rows(degrees, ["count", "id"], name="rank").select("id", rank)
    )


def _higher_neighbours(edges: DataFrame, ranks: Lookup) -> Lookup:
    """Build adjacency lists: each rank (``first``) with its sorted, distinct higher neighbours (``after_first``)."""
    for endpoint in ("src", "dst"):
        edges = (
            ranks.renamed(endpoint, f"{endpoint}_rank")
            .join_to(edges, [endpoint])
            .drop(endpoint)
        )
    higher_ranks = F.sort_array(
        F.collect_set(F.greatest("src_rank", "dst_rank"))
    ).alias("after_first")
    return Lookup.of(
        edges.groupBy(F.least("src_rank", "dst_rank").alias("first")).agg(higher_ranks)
    )


def _partial_neighbour_counts(adjacency: Lookup) -> DataFrame:
    """Return partial ``neighbours`` counts to be summed by ``rank``."""
    nodes = F.posexplode(F.concat(F.array("first"), "after_first")).alias(
        "place", "rank"
    )
    partial_count = (
        F.when(F.col("place") == 0, F.col("ties")).otherwise(1).alias("neighbours")
    )
    return adjacency.rows.select(F.size("after_first").alias("ties"), nodes).select(
        "rank", partial_count
    )


def _partial_triangle_counts(adjacency: Lookup) -> DataFrame:
    """Return partial ``triangles`` counts to be summed by ``rank``."""
    # The third node has the highest rank, so only the list entries after the second node are candidates.
    candidates = F.slice(
        "after_first", F.col("place") + 2, F.size("after_first")
    ).alias("following")
    wedges = (
        adjacency.rows.select("*", F.posexplode("after_first").alias("place", "second"))
        .filter(F.col("place") + 1 < F.size("after_first"))
        .select("first", "second", candidates)
    )
    closed_wedges = (
        adjacency.renamed("second", "after_second")
        .join_to(wedges, ["second"])
        .withColumn(
            "thirds", materialize_column(F.array_intersect("following", "after_second"))
        )
        .withColumn("found", F.size("thirds"))
        .filter(F.col("found") > 0)
    )
    nodes = F.posexplode(F.concat(F.array("first", "second"), "thirds")).alias(
        "corner", "rank"
    )
    partial_count = (
        F.when(F.col("corner") < 2, F.col("found")).otherwise(1).alias("triangles")
    )
    return closed_wedges.select("found", nodes).select("rank", partial_count)


def triangle_counts(links: DataFrame) -> DataFrame:
    """Return each ``url`` with its distinct ``neighbours`` count, ``triangles`` count and ``clustering`` coefficient.

    Duplicate links count once and self-loops are ignored.
    """
    pages, edges = encode_graph(links)
    edges = checkpoint(edges.filter(F.col("src") != F.col("dst")))
    ranks = _rank_by_degree(edges)
    adjacency = _higher_neighbours(edges, ranks)
    counts = (
        _partial_neighbour_counts(adjacency)
        .unionByName(_partial_triangle_counts(adjacency), allowMissingColumns=True)
        .groupBy("rank")
        .agg(*[F.sum(name).alias(name) for name in ("neighbours", "triangles")])
    )

    page_counts = pages.join(
        ranks.join_to_even(counts, ["rank"]).hint("merge"), "id", "left"
    ).fillna(0)
    possible_triangles = F.col("neighbours") * (F.col("neighbours") - 1.0) / 2
    clustering = F.coalesce(
        F.try_divide("triangles", possible_triangles), F.lit(0.0)
    ).alias("clustering")
    return page_counts.select("url", "neighbours", "triangles", clustering)

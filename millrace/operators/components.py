"""Compute connected components by iterative graph contraction.

Each task runs union-find on its edges in bounded chunks and labels each local component with its smallest
vertex ID. Local components that share a vertex form the edges of the next, much smaller graph. This is the
filtering technique of Lattanzi, Moseley, Suri and Vassilvitskii, SPAA 2011.
"""

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from millrace.operators.links import encode_graph
from millrace.plans.checkpoints import checkpoint, checkpoint_with_metrics
from millrace.plans.joins import lookup_join

# Number of Arrow batches a task processes at once: two million edges at Spark's default batch size.
BATCHES_PER_CHUNK = 200


def _find_local_components(edges: DataFrame, batches_at_once: int) -> DataFrame:
    """Return each vertex ``id`` and its local component, ``piece``, for every chunk of the two-column ``edges``."""

    # Nested functions are pickled by value, so executors do not need this package installed.
    def union_find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        while chunk := list(islice(batches, batches_at_once)):
            endpoints = np.concatenate(
                [column.to_numpy() for column in pa.Table.from_batches(chunk).columns]
            )
            ids, indices = np.unique(endpoints, return_inverse=True)
            parent = np.arange(len(ids))
            pending_edges = indices.reshape(2, -1)
            while pending_edges.size:
                np.minimum.at(
                    parent, pending_edges.max(axis=0), pending_edges.min(axis=0)
                )
                while not np.array_equal(parent, grandparent := parent[parent]):
                    parent = grandparent
                pending_edges = parent[pending_edges]
                pending_edges = pending_edges[:, pending_edges[0] != pending_edges[1]]
            yield pa.record_batch({"id": ids, "piece": ids[parent]})

    return edges.mapInArrow(union_find, "id bigint, piece bigint")


def find_component_roots(
    edges: DataFrame, batches_at_once: int = BATCHES_PER_CHUNK
) -> DataFrame:
    """Return each vertex ``id`` in ``edges`` with ``leader``, the smallest ID in its component.

    Even a high-degree vertex has only one row per chunk, so the window partitions stay small.
    """
    needs_merge = F.col("piece") != F.col("leader")
    local_components, metrics = checkpoint_with_metrics(
        _find_local_components(edges, batches_at_once)
        .withColumn("leader", F.min("piece").over(Window.partitionBy("id")))
        .distinct(),
        seams=F.count_if(needs_merge),
    )
    roots = local_components.filter(~needs_merge).drop("piece")
    if not metrics["seams"]:
        return roots
    contracted_edges = local_components.filter(needs_merge).drop("id").distinct()
    root_mapping = find_component_roots(contracted_edges, batches_at_once).toDF(
        "leader", "merged_into"
    )
    joined = lookup_join(roots, root_mapping, ["leader"], "left")
    return joined.select("id", F.coalesce("merged_into", "leader").alias("leader"))


def connected_components(
    links: DataFrame, batches_at_once: int = BATCHES_PER_CHUNK
) -> DataFrame:
    """Return each ``url`` with its ``component`` (the component's smallest URL) and ``component_size``."""
    pages, edges = encode_graph(links)
    members = checkpoint(
        pages.join(
            find_component_roots(edges, batches_at_once).hint("merge"), "id"
        ).drop("id")
    )
    components = members.groupBy("leader").agg(
        F.min("url").alias("component"), F.count("*").alias("component_size")
    )
    return lookup_join(members, components, ["leader"]).drop("leader")

"""Strongly connected components (SCCs) of a link graph.

Label propagation gives each node the minimum id that can reach it and the minimum id that it can reach. Nodes in one
SCC share both labels, so edges between nodes with different labels are removed, and a node whose two labels are equal
has found its component's leader. The remaining graph is split again. Ids are random, so the subgraphs shrink quickly,
as in quicksort (Fleischer, Hendrickson and Pinar, "On Identifying Strongly Connected Components in Parallel", 2000).
Sources and sinks are trimmed before each split, which is far cheaper and removes most of the remaining graph.

A node resends its label whenever it receives a smaller one. The best-connected node is therefore used as a pivot: it
gets the lowest label, which propagates first, so most edges are traversed only once (Slota, Rajamanickam and Madduri,
IPDPS 2014).
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.operators.links import encode_graph
from millrace.plans.checkpoints import (
    checkpoint,
    checkpoint_as_table,
    attach_observation,
)
from millrace.plans.iteration import PartitionedTable, fixed_layout
from millrace.plans.joins import Lookup, lookup_join
from millrace.plans.skew import LOOKUP_SLICE, HotKeys
from millrace.session import rebind_to_session

_NODE_KEYS = ["forwards", "id"]
# Keep trimming while sources and sinks hold this fraction of the edges. A long chain has only two and is split instead.
_TRIM_THRESHOLD = 0.1
# Trim threshold when the nodes are too many to broadcast. A pass then shuffles the edges twice, as a split does.
_SHUFFLE_THRESHOLD = 0.5
# Maximum iterations that propagate only the pivot label. It advances one hop per iteration, too slow for a long path.
_HEAD_START = 10


def _has_in_and_out_edges() -> Column:
    return (F.col("out_degree") > 0) & (F.col("in_degree") > 0)


def _smallest_ids(edges: DataFrame, degrees: DataFrame) -> DataFrame:
    """Return each ``id`` with its ``marks``: the minimum id that can reach it and the minimum id that it can reach.

    Sources and sinks are excluded. Both directions propagate in the same iterations. Each node also adopts the label
    of the node that its own label points to (pointer jumping), so a path of n edges takes about log n iterations.
    """
    directions = [(True, "src", "dst"), (False, "dst", "src")]
    edge_structs = [
        F.struct(
            F.lit(is_forward), F.col(source).alias("id"), F.col(target).alias("target")
        )
        for is_forward, source, target in directions
    ]
    bidirectional_edges = edges.select(
        F.inline(F.array(*edge_structs)).alias(*_NODE_KEYS, "target")
    )
    nodes = degrees.withColumn("forwards", F.explode(F.lit([True, False])))
    nodes = nodes.withColumn(
        "steps",
        F.when(F.col("forwards"), F.col("out_degree")).otherwise(F.col("in_degree")),
    )
    pivot_expr = F.max(
        F.struct(F.col("out_degree").cast("double") * F.col("in_degree"), "id")
    )["id"]
    num_edges, pivot_id, pivot_label = degrees.agg(
        F.sum("out_degree"), pivot_expr, F.min("id") - 1
    ).first()
    label = (
        F.when(F.col("id") == pivot_id, pivot_label)
        .otherwise(F.col("id"))
        .alias("label")
    )
    with fixed_layout(edges.sparkSession, 2 * num_edges) as partition_and_cache:
        cached_edges = partition_and_cache(
            bidirectional_edges, HotKeys.among(nodes, _NODE_KEYS, "steps", LOOKUP_SLICE)
        )
        converged, labels = _propagate_min_label(
            cached_edges,
            nodes.filter(_has_in_and_out_edges()).select(*_NODE_KEYS, label),
            pivot_label,
        )
        messages = _send_labels(cached_edges, labels)
        while True:
            updated, num_changed = _update_min_labels(labels, messages)
            labels = updated.drop("has_changed")
            if not num_changed:
                break
            messages = _send_labels(cached_edges, updated.filter("has_changed")).union(
                _shortcut_labels(labels)
            )
    label_id = F.when(F.col("label") == pivot_label, pivot_id).otherwise(F.col("label"))
    min_ids = [
        F.min(F.when(F.col("forwards") == is_forward, label_id))
        for is_forward, _, _ in directions
    ]
    return (
        rebind_to_session(edges.sparkSession, labels.union(converged))
        .groupBy("id")
        .agg(F.array(*min_ids).alias("marks"))
    )


def _propagate_min_label(
    edges: PartitionedTable, labels: DataFrame, pivot_label: int
) -> tuple[DataFrame, DataFrame]:
    """Propagate only the pivot label. Return the converged nodes, which have already sent it, and all other nodes."""
    has_pivot_label = F.col("label") == pivot_label
    converged = labels.limit(0)
    for _ in range(_HEAD_START):
        frontier = labels.filter(has_pivot_label)
        converged = converged.union(frontier)
        updated, num_changed = _update_min_labels(
            labels.filter(~has_pivot_label), _send_labels(edges, frontier)
        )
        labels = updated.drop("has_changed")
        if not num_changed:
            break
    return converged, labels


def _send_labels(edges: PartitionedTable, labels: DataFrame) -> DataFrame:
    """Send each node's label along its edges, keeping only labels smaller than the target's id."""
    return (
        edges.join(labels)
        .filter(F.col("label") < F.col("target"))
        .select("forwards", "target", "label")
    )


def _update_min_labels(labels: DataFrame, messages: DataFrame) -> tuple[DataFrame, int]:
    """Return the nodes in ``labels`` with their new minimum label and ``has_changed`` flag, and the change count."""
    candidates = messages.toDF(*_NODE_KEYS, "label").unionByName(
        labels.withColumn("old", F.col("label")), True
    )
    updated, observation = attach_observation(
        candidates.groupBy(*_NODE_KEYS)
        .agg(
            F.min("label").alias("label"),
            (F.min("label") != F.min("old")).alias("has_changed"),
        )
        .filter(F.col("has_changed").isNotNull()),
        changes=F.count_if("has_changed"),
    )
    return checkpoint_as_table(updated, "labels"), observation.get["changes"]


def _shortcut_labels(labels: DataFrame) -> DataFrame:
    """For each node whose label points to a node with a smaller label, return that smaller label (pointer jumping)."""
    parent_ids = labels.select("forwards", F.col("label").alias("id")).distinct()
    parent_labels = labels.filter(F.col("label") != F.col("id")).join(
        parent_ids.hint("merge"), _NODE_KEYS
    )
    shortcuts = lookup_join(
        labels,
        parent_labels.toDF("forwards", "label", "smaller"),
        ["forwards", "label"],
    )
    return shortcuts.select(*_NODE_KEYS, "smaller")


def _join_endpoint_values(edges: DataFrame, node_values: Lookup) -> DataFrame:
    """Add ``src_value`` and ``dst_value`` from an (id, value) lookup table.

    Hot keys for both endpoints are detected on the checkpointed ``edges``, so no checkpoint is needed between joins.
    """
    joined = edges
    for endpoint in ("src", "dst"):
        endpoint_lookup = node_values.renamed(endpoint, f"{endpoint}_value")
        if endpoint_lookup.is_small:
            joined = endpoint_lookup.join_to(joined, [endpoint])
        else:
            hot_keys = HotKeys.find(edges, [endpoint], LOOKUP_SLICE)
            joined = hot_keys.join(joined, endpoint_lookup.rows)
    return joined


def _trim_sources_and_sinks(edges: DataFrame) -> tuple[DataFrame, DataFrame] | None:
    """Trim edges incident to a source or sink, which cannot be on a cycle, until too few are left to justify a pass.

    Return the remaining edges and their node degrees, or None if no edges remain.
    """
    while num_edges := edges.count():
        endpoints = edges.select(F.posexplode(F.array("src", "dst")).alias("end", "id"))
        is_outgoing = F.col("end") == 0
        degrees, observation = attach_observation(
            endpoints.groupBy("id").agg(
                F.count_if(is_outgoing).alias("out_degree"),
                F.count_if(~is_outgoing).alias("in_degree"),
            ),
            loose_ends=F.sum(
                F.when(_has_in_and_out_edges(), 0).otherwise(
                    F.col("out_degree") + F.col("in_degree")
                )
            ),
        )
        degrees = checkpoint_as_table(degrees, "degrees")
        internal_nodes = Lookup.of(
            degrees.filter(_has_in_and_out_edges()).select("id", "out_degree")
        )
        if (
            observation.get["loose_ends"]
            < (_TRIM_THRESHOLD if internal_nodes.is_small else _SHUFFLE_THRESHOLD)
            * num_edges
        ):
            return edges, degrees
        edges = checkpoint_as_table(
            _join_endpoint_values(edges, internal_nodes).select("src", "dst"), "arcs"
        )
    return None


def _find_component_leaders(edges: DataFrame) -> DataFrame:
    """Map each ``id`` to its component's ``leader``. Single-node components may be omitted."""
    leaders = edges.limit(0).toDF("id", "leader")
    edges = edges.filter(F.col("src") != F.col("dst"))
    while graph := _trim_sources_and_sinks(edges):
        edges, degrees = graph
        labels = checkpoint_as_table(_smallest_ids(edges, degrees), "marks")
        is_resolved = F.col("marks")[0] == F.col("marks")[1]
        leaders = leaders.union(
            labels.filter(is_resolved).select("id", F.col("marks")[0])
        )
        labelled_edges = _join_endpoint_values(
            edges, Lookup.of(labels.filter(~is_resolved))
        )
        edges = checkpoint_as_table(
            labelled_edges.filter(F.col("src_value") == F.col("dst_value")).select(
                "src", "dst"
            ),
            "arcs",
        )
    return leaders


def rank_traps(links: DataFrame) -> DataFrame:
    """Return each ``url`` with its component's minimum URL (``group_url``), ``group_size`` and ``is_trap`` flag.

    A component is a PageRank trap if it has at least one internal link and no outgoing links. A page that links only
    to itself is therefore a trap, while a page with no links is not.
    """
    pages, edges = encode_graph(links)
    edges = checkpoint_as_table(edges, "arcs")
    members = pages.join(
        _find_component_leaders(edges).hint("merge"), "id", "left"
    ).withColumn("leader", F.coalesce("leader", "id"))
    members = checkpoint(members)
    traps = (
        _join_endpoint_values(edges, Lookup.of(members.select("id", "leader")))
        .groupBy(F.col("src_value").alias("leader"))
        .agg(F.bool_and(F.col("src_value") == F.col("dst_value")).alias("is_trap"))
    )
    components = members.groupBy("leader").agg(
        F.min("url").alias("group_url"), F.count("*").alias("group_size")
    )
    components = components.join(traps.hint("merge"), "leader", "left").fillna(False)
    return lookup_join(members, components, ["leader"]).select(
        "url", "group_url", "group_size", "is_trap"
    )

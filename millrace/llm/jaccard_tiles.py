"""Similarity search within the blocks of a Jaccard join, partitioned into task-sized tiles.

A block too large for one task is split into slices, and each pair of slices forms a tile. Tiling alone would be
quadratic for a million pages from one template. However, texts that are all close enough to a core shingle set are
pairwise similar by the triangle inequality, so such a clique is linked as a whole and its members are compared only
with the rest of the block.
"""

from collections.abc import Callable, Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.llm.divide_skip import JaccardIndex
from millrace.plans.checkpoints import checkpoint_as_table
from millrace.plans.joins import Lookup, lookup_join
from millrace.session import get_shuffle_partitions

# Target number of shingles per slice. Each text adds a fixed overhead, which also bounds the texts per slice.
SLICE_SHINGLES = 500_000
_TEXT_OVERHEAD = 250
# Up to this many slices, comparing all pairs is cheaper than clique detection.
_PLAIN_SLICES = 4
TILE = ("block", "low_slice", "high_slice")


def _n_slices(slice_shingles: int, condition: Column) -> Column:
    total_cost = F.sum(F.when(condition, F.col("n_shingles") + _TEXT_OVERHEAD))
    return F.least(F.count_if(condition), F.ceil(total_cost / slice_shingles)).cast(
        "int"
    )


def find_cliques(
    members: DataFrame,
    shingle_sets: DataFrame,
    threshold: Fraction,
    slice_shingles: int,
) -> Lookup | None:
    """Map each ``text_id`` near a large block's core to a single ``clique``. Return None if there are no large blocks.

    The core is the set of shingles found in a majority of the texts in the block's first slice. The choice of core
    affects performance, not correctness.
    """

    def compute_core(sample: pa.Table) -> pa.Table:
        shingles, counts = np.unique(
            sample["shingles"].combine_chunks().flatten().to_numpy(), return_counts=True
        )
        return pa.table(
            {"block": sample["block"][:1], "core": [shingles[2 * counts > len(sample)]]}
        )

    block_sizes = members.groupBy("block").agg(
        _n_slices(slice_shingles, F.lit(True)).alias("n_slices")
    )
    if not (
        large_blocks := block_sizes.filter(F.col("n_slices") > _PLAIN_SLICES)
    ).count():
        return None
    candidates = lookup_join(members, large_blocks, ["block"]).join(
        shingle_sets.select("text_id", "shingles").hint("merge"), "text_id"
    )
    sample = candidates.filter(F.pmod("text_id", "n_slices") == 0).select(
        "block", "shingles"
    )
    cores = sample.groupBy("block").applyInArrow(
        compute_core, "block bigint, core array<bigint>"
    )

    (numerator, denominator), set_size = threshold.as_integer_ratio(), F.col(
        "n_shingles"
    )
    distance = (
        set_size + F.size("core") - 2 * F.size(F.array_intersect("shingles", "core"))
    )
    return Lookup.of(
        lookup_join(candidates, cores, ["block"])
        .filter(
            distance * (denominator + numerator) <= set_size * (denominator - numerator)
        )
        .groupBy("text_id")
        .agg(F.max(F.struct("n_slices", "block"))["block"].alias("clique"))
    )


def _with_cliques(members: DataFrame, cliques: Lookup | None) -> DataFrame:
    """Add each member's ``clique``, if any, and ``is_settled``, which flags members of the block's largest clique."""
    if cliques is None:
        return members.withColumns(
            {"clique": F.lit(None).cast("long"), "is_settled": F.lit(False)}
        )
    members = cliques.join_to_even(members, ["text_id"], "left")
    largest_cliques = (
        members.dropna()
        .groupBy("block")
        .agg(F.mode("clique", deterministic=True).alias("largest"))
    )
    in_largest_clique = F.coalesce(F.col("clique") == F.col("largest"), F.lit(False))
    flagged = lookup_join(members, largest_cliques, ["block"], "left").withColumn(
        "is_settled", in_largest_clique
    )
    return checkpoint_as_table(flagged.drop("largest"), "cliques")


def assign_tiles(
    members: DataFrame,
    shingle_sets: DataFrame,
    slice_shingles: int,
    cliques: Lookup | None = None,
) -> DataFrame:
    """Replicate each shingle set to all of its tiles, adding its ``slice``, ``clique`` and ``earlier_blocks``.

    The slices of a block's largest clique are numbered after its other slices and are never paired with each other.
    """
    in_largest_clique = F.col("is_settled")
    n_regular_slices = F.col("n_open")
    n_clique_slices = F.col("n_settled")
    slice_aggs = {
        "n_open": _n_slices(slice_shingles, ~in_largest_clique),
        "n_settled": _n_slices(slice_shingles, in_largest_clique),
    }
    members = _with_cliques(members, cliques)
    block_sizes = members.groupBy("block").agg(
        F.count("*").alias("size"),
        *[expr.alias(name) for name, expr in slice_aggs.items()],
    )
    blocks_by_text = (
        lookup_join(
            members, block_sizes.filter(F.col("size") > 1).drop("size"), ["block"]
        )
        .groupBy("text_id", "clique")
        .agg(
            F.sort_array(
                F.collect_list(F.struct("block", in_largest_clique, *slice_aggs))
            ).alias("blocks")
        )
    )
    slice_id = (
        F.when(in_largest_clique, n_regular_slices + F.pmod("text_id", n_clique_slices))
        .otherwise(F.pmod("text_id", n_regular_slices))
        .cast("int")
    )
    return (
        shingle_sets.join(blocks_by_text.hint("merge"), "text_id")
        .select("*", F.posexplode("blocks").alias("place", "membership"))
        .select("*", "membership.*")
        .filter(n_regular_slices > 0)
        .withColumn(
            "other",
            F.explode(
                F.sequence(
                    F.lit(0),
                    n_regular_slices
                    + F.when(in_largest_clique, 0).otherwise(n_clique_slices)
                    - 1,
                )
            ),
        )
        .select(
            "block",
            F.least(slice_id, "other").alias("low_slice"),
            F.greatest(slice_id, "other").alias("high_slice"),
            slice_id.alias("slice"),
            "clique",
            F.slice("blocks.block", 1, F.col("place")).alias("earlier_blocks"),
            *shingle_sets.columns,
        )
    )


def _search_tile(
    tile: pa.Table, threshold: Fraction
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each matching query row's index with the indices of earlier similar rows. The tile must be sorted by slice.

    Pairs that share a clique or an earlier block are skipped, so every link is found exactly once.
    """
    shingles = tile["shingles"].combine_chunks()
    index = JaccardIndex(
        shingles.flatten().to_numpy(), tile["n_shingles"].to_numpy(), threshold
    )
    exclusion_keys = [
        blocks if clique is None else [*blocks, ("clique", clique)]
        for blocks, clique in zip(
            tile["earlier_blocks"].to_pylist(), tile["clique"].to_pylist()
        )
    ]
    rows_by_key: dict[int | tuple, list[int]] = {}
    for row, keys in enumerate(exclusion_keys):
        for key in keys:
            rows_by_key.setdefault(key, []).append(row)
    row_arrays_by_key = {key: np.array(rows) for key, rows in rows_by_key.items()}

    low_slice = tile["low_slice"][0].as_py()
    high_slice = tile["high_slice"][0].as_py()
    high_slice_start = int(np.searchsorted(tile["slice"].to_numpy(), high_slice))
    for row in range(high_slice_start, len(tile)):
        candidate_mask = np.ones(len(tile), bool)
        for key in exclusion_keys[row]:
            candidate_mask[row_arrays_by_key[key]] = False
        candidate_mask = candidate_mask[
            : row if low_slice == high_slice else high_slice_start
        ]
        if candidate_mask.any() and len(matches := index.similar(row, candidate_mask)):
            yield row, matches


def _apply_per_tile(
    tiles: DataFrame, search_fn: Callable[[pa.Table], pa.Table], schema: str
) -> DataFrame:
    # Pin the partition count, because adaptive query execution would underestimate a tile's cost from its size.
    partitioned = tiles.repartition(get_shuffle_partitions(tiles.sparkSession), *TILE)
    return partitioned.groupBy(*TILE).applyInArrow(
        lambda tile: search_fn(tile.sort_by("slice")), schema
    )


def build_spanning_forests(tiles: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the tile-local component ``root`` and link count ``n_links`` of each linked ``text_id`` in each tile."""

    def build_tile_forest(tile: pa.Table) -> pa.Table:
        text_ids = tile["text_id"].to_numpy()
        doc_counts = tile["copies"].to_numpy()
        roots = np.arange(len(tile))
        link_counts = np.zeros(len(tile), np.int64)
        for row, matches in _search_tile(tile, threshold):
            link_counts[row] += doc_counts[matches].sum()
            link_counts[matches] += doc_counts[row]
            should_merge = np.zeros(len(tile), bool)
            should_merge[roots[matches]] = True
            roots[should_merge[roots]] = roots[row]
        return pa.table(
            {"text_id": text_ids, "root": text_ids[roots], "n_links": link_counts}
        ).filter(link_counts > 0)

    return _apply_per_tile(
        tiles, build_tile_forest, "text_id bigint, root bigint, n_links bigint"
    )


def build_clique_forests(cliques: Lookup, shingle_sets: DataFrame) -> DataFrame:
    """Return ``text_id``, ``root`` and ``n_links`` for links within cliques, as in ``build_spanning_forests``."""
    clique_members = cliques.join_to_even(
        shingle_sets.select("text_id", "copies"), ["text_id"]
    )
    totals = clique_members.groupBy("clique").agg(
        F.min("text_id").alias("root"), F.sum("copies").alias("total")
    )
    n_links = (F.col("total") - F.col("copies")).alias("n_links")
    return lookup_join(clique_members, totals, ["clique"]).select(
        "text_id", "root", n_links
    )


def find_similar_pairs(tiles: DataFrame, threshold: Fraction) -> DataFrame:
    """Return every similar pair in the tiles, with the two texts' ``first_id`` values in ``one`` and ``other``."""

    def find_tile_pairs(tile: pa.Table) -> pa.Table:
        results = list(_search_tile(tile, threshold))
        rows = np.repeat(
            np.array([row for row, _ in results], np.int64),
            [len(matches) for _, matches in results],
        )
        matches = np.concatenate([rows[:0], *(matches for _, matches in results)])
        return pa.table(
            {
                "one": tile["first_id"].take(rows),
                "other": tile["first_id"].take(matches),
            }
        )

    id_type = tiles.schema["first_id"].dataType.simpleString()
    return _apply_per_tile(tiles, find_tile_pairs, f"one {id_type}, other {id_type}")

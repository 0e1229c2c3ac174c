"""Exact self-join of documents on the Jaccard similarity of their word shingles.

Identical texts are deduplicated, ``jaccard_blocks`` assigns candidate texts to blocks, and ``jaccard_tiles`` searches
each block with DivideSkip. Tasks emit a spanning forest and link counts, so the pairs in a large cluster of near
duplicates are never materialized.

Shingles are compared as 64-bit hashes. Nothing else is approximate, and no list, block or candidate set is capped.
"""

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.llm.batches import apply_in_slices
from millrace.llm.corpus import (
    WORD_PATTERN,
    select_rows_by_key,
    row_key,
    text_digest,
    text_or_empty,
)
from millrace.llm.jaccard_blocks import ID_BITS, assign_blocks, count_unshared_shingles
from millrace.llm.jaccard_tiles import (
    SLICE_SHINGLES,
    build_clique_forests,
    assign_tiles,
    find_cliques,
    find_similar_pairs,
    build_spanning_forests,
)
from millrace.llm.shingles import build_shingle_sets
from millrace.operators.components import find_component_roots
from millrace.plans.checkpoints import checkpoint_as_table, attach_observation
from millrace.plans.ids import build_id_encoder
from millrace.plans.joins import lookup_join
from millrace.plans.skew import FAIR_SLICE, HotKeys

SHINGLE_WORDS = 5
THRESHOLD = 0.8
# Maximum number of candidate keys (8 bytes each) to broadcast when filtering the scan. Larger sets use a shuffle join.
BROADCAST_CANDIDATES = 4_000_000


@dataclass(frozen=True)
class JaccardJoin:
    """A prepared similarity join, created by ``jaccard_join``.

    ``rows`` maps each input row to its ``text_id``, ``texts`` lists the distinct texts, ``sets`` holds the shingle sets
    of the candidate texts, and ``members`` holds their block assignments.
    """

    docs: DataFrame
    threshold: Fraction
    slice_shingles: int
    rows: DataFrame
    texts: DataFrame
    sets: DataFrame
    members: DataFrame

    def groups(self) -> DataFrame:
        """Return ``doc_id``, ``n_shingles``, ``component_id``, ``n_links`` and ``first_id`` for each input row.

        ``component_id`` is the smallest ID in the row's connected component, and ``n_links`` is the number of other
        rows similar to it. ``first_id`` is the smallest ID with identical text, which represents the row in ``links``.
        """
        rows = HotKeys.among(self.texts, ["text_id"], "copies", FAIR_SLICE).join(
            self.rows, self._components()
        )
        has_words = F.col("n_shingles") > 0
        return rows.select(
            "row_key.doc_id",
            "n_shingles",
            F.when(has_words, F.col("winner.row_key.doc_id"))
            .otherwise(F.col("row_key.doc_id"))
            .alias("component_id"),
            F.when(has_words, F.col("n_links") + F.col("copies") - 1)
            .otherwise(0)
            .alias("n_links"),
            F.col("first.row_key.doc_id").alias("first_id"),
        )

    def links(self) -> DataFrame:
        """Return each similar pair of distinct texts once, by ``first_id``, as ``doc_id1`` and the larger ``doc_id2``.

        Unlike the other results, this one grows quadratically with the size of a near-duplicate cluster.
        """
        pairs = find_similar_pairs(
            assign_tiles(self.members, self.sets, self.slice_shingles), self.threshold
        )
        return pairs.select(
            F.least("one", "other").alias("doc_id1"),
            F.greatest("one", "other").alias("doc_id2"),
        )

    def representatives(self) -> DataFrame:
        """Drop near duplicates from the input, keeping the row with the smallest ID in each connected component."""
        canonical_texts = self._components().filter(
            (F.col("first") == F.col("winner")) & (F.col("n_shingles") > 0)
        )
        docs_without_words = self.docs.filter(~text_or_empty().rlike(WORD_PATTERN))
        return select_rows_by_key(
            self.docs, canonical_texts.select("winner.row_key")
        ).union(docs_without_words)

    def _components(self) -> DataFrame:
        """Return each text with ``n_links`` to other texts' documents and its component's canonical row, ``winner``."""
        cliques = find_cliques(
            self.members, self.sets, self.threshold, self.slice_shingles
        )
        forests = build_spanning_forests(
            assign_tiles(self.members, self.sets, self.slice_shingles, cliques),
            self.threshold,
        )
        forests = checkpoint_as_table(
            (
                forests.union(build_clique_forests(cliques, self.sets))
                if cliques
                else forests
            ),
            "forests",
        )
        roots = find_component_roots(forests.select("text_id", "root")).toDF(
            "text_id", "leader"
        )
        linked = forests.groupBy("text_id").agg(F.sum("n_links").alias("n_links"))
        linked = linked.join(roots.hint("merge"), "text_id").join(
            self.texts.hint("merge"), "text_id"
        )
        linked = checkpoint_as_table(linked, "linked")
        linked = lookup_join(
            linked,
            linked.groupBy("leader").agg(F.min("first").alias("winner")),
            ["leader"],
        )
        texts = self.texts.join(
            linked.select("text_id", "n_links", "winner").hint("merge"),
            "text_id",
            "left",
        )
        return texts.withColumns(
            {
                "n_links": F.coalesce("n_links", F.lit(0)),
                "winner": F.coalesce("winner", "first"),
            }
        )


def _build_candidate_sets(
    keyed_docs: DataFrame,
    texts: DataFrame,
    width: int,
    threshold: Fraction,
    n_shingles: int,
) -> DataFrame:
    """Return a checkpointed table of the texts that may have a match, with their ``shingles``."""

    def build_shingle_arrays(batch: pa.Array) -> pa.Array:
        shingles, offsets = build_shingle_sets(batch, width)
        return pa.ListArray.from_arrays(offsets, shingles.view(np.int64))

    unshared_counts = count_unshared_shingles(
        keyed_docs.select("text_id", "text"), width, threshold, n_shingles
    )
    set_size = F.col("n_shingles")
    max_overlap = set_size - F.coalesce("n_private", F.lit(0))
    candidates, observation = attach_observation(
        texts.join(unshared_counts.hint("merge"), "text_id", "left")
        .filter(
            (set_size > 0)
            & (max_overlap * threshold.denominator >= set_size * threshold.numerator)
        )
        .select(
            "text_id",
            F.col("first.row_key.doc_id").alias("first_id"),
            "copies",
            "n_shingles",
        ),
        count=F.count("*"),
    )
    candidates = checkpoint_as_table(candidates, "candidates")
    # Select one document per text to keep its duplicates out of the join.
    join_keys = candidates.select(F.xxhash64("text_id", "first_id").alias("wanted"))
    join_keys = join_keys.hint(
        "broadcast" if observation.get["count"] <= BROADCAST_CANDIDATES else "merge"
    )
    matched = keyed_docs.join(
        join_keys, F.xxhash64("text_id", "doc_id") == F.col("wanted"), "left_semi"
    )
    matched = (
        matched.select("text_id", "text")
        .dropDuplicates(["text_id"])
        .join(candidates.hint("merge"), "text_id")
    )
    shingles = apply_in_slices(build_shingle_arrays, F.col("text"), "array<bigint>")
    return checkpoint_as_table(
        matched.withColumn("shingles", shingles).drop("text"), "sets"
    )


def jaccard_join(
    docs: DataFrame,
    width: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
    slice_shingles: int = SLICE_SHINGLES,
) -> JaccardJoin:
    """Link all document pairs whose ``width``-word shingle sets have a Jaccard similarity of at least ``threshold``.

    The threshold is inclusive and interpreted as an exact decimal fraction. Null text is treated as empty, and a text
    without words has no shingles or links. Duplicate rows are linked to each other, and a null ID sorts highest. All
    shingles are used regardless of text length. Other columns are unchanged, and empty input returns empty results.
    """
    if width < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "a shingle needs a word, and the threshold must be above 0 and at most 1"
        )
    exact_threshold = Fraction(threshold).limit_denominator(10**6)

    def count_shingles(batch: pa.Array) -> pa.Array:
        return pa.array(np.diff(build_shingle_sets(batch, width)[1]))

    set_sizes = docs.select(
        row_key(), apply_in_slices(count_shingles, text_or_empty(), "long")
    ).toDF("row_key", "n_shingles")
    set_sizes = checkpoint_as_table(set_sizes, "sizes")
    sort_key = F.struct(F.col("row_key.doc_id").isNull().alias("lacks_id"), "row_key")
    first_row = F.min(sort_key).alias("first")
    row_count = F.count("*").alias("copies")
    texts, observation = attach_observation(
        set_sizes.groupBy("row_key.digest", "n_shingles").agg(first_row, row_count),
        total=F.sum("n_shingles"),
    )
    texts = checkpoint_as_table(texts, "texts")

    encode_id = build_id_encoder(texts, "digest", ID_BITS)
    texts = texts.withColumn("text_id", encode_id(F.col("digest"))).drop("digest")
    rows = set_sizes.select(
        "row_key", encode_id(F.col("row_key.digest")).alias("text_id")
    )
    keyed_docs = docs.select(
        "doc_id",
        encode_id(text_digest()).alias("text_id"),
        text_or_empty().alias("text"),
    )
    shingle_sets = _build_candidate_sets(
        keyed_docs, texts, width, exact_threshold, observation.get["total"] or 0
    )
    members = checkpoint_as_table(
        assign_blocks(shingle_sets, exact_threshold), "blocks"
    )
    return JaccardJoin(
        docs, exact_threshold, slice_shingles, rows, texts, shingle_sets, members
    )

"""Exact deduplication by deterministic block naming (Karp, Miller and Rosenberg, STOC 1972).

Texts are split into fixed-size blocks, and sorting assigns equal blocks the same integer ID. Adjacent IDs are then
paired and assigned new IDs until each text has a single root ID. IDs come from comparing content, so two texts have
the same root ID at the same level if and only if they are equal. The text is shuffled once; each later level shuffles
only integers, about half as many as the previous level.
"""

import string
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millrace.llm.corpus import select_rows_by_key, row_key, text_or_empty
from millrace.plans.checkpoints import checkpoint_as_table, attach_observation
from millrace.plans.joins import lookup_join, with_group_aggregates
from millrace.plans.skew import FAIR_SLICE, HotKeys

BLOCK_BYTES = 2048
# Number of independently sorted buckets. The hash only selects the bucket; it is never used to test equality.
SORT_BUCKETS = 2**24


def _lowercase_ascii(text: Column) -> Column:
    # On pure ASCII, lower() is equivalent to translate() and many times faster.
    translated = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        translated
    )


def _split_into_blocks(docs: DataFrame, block_bytes: int) -> DataFrame:
    """Split lowercased texts into ``content`` blocks at ``place`` 0 through ``last``. An empty text has one block."""
    lowercased = docs.select(
        row_key().alias("row_key"),
        _lowercase_ascii(text_or_empty()).cast("binary").alias("bytes"),
    )
    last_index = F.floor(
        F.greatest(F.length("bytes") - 1, F.lit(0)) / block_bytes
    ).cast("int")
    blocks = F.transform(
        F.sequence(F.lit(0), last_index),
        lambda i: F.substring("bytes", i * block_bytes + 1, block_bytes),
    )
    return (
        lowercased.select(
            "row_key",
            F.sha2("bytes", 256).alias("text_sha256"),
            last_index.alias("last"),
            blocks.alias("blocks"),
        )
        .select(
            "row_key",
            "text_sha256",
            "last",
            F.posexplode_outer("blocks").alias("place", "content"),
        )
        .withColumn("text_sha256", F.when(F.col("place") == 0, F.col("text_sha256")))
    )


def _pair_adjacent_ids(level_df: DataFrame) -> DataFrame:
    """Pair adjacent IDs into the next level's ``content``, skipping texts already reduced to a single ID."""
    left, right = (
        F.max(F.when(F.col("place") % 2 == parity, F.col("name"))) for parity in (0, 1)
    )
    return (
        level_df.filter(F.col("last") > 0)
        .groupBy(
            "row_key",
            F.shiftright("last", 1).alias("last"),
            F.shiftright("place", 1).alias("place"),
        )
        .agg(F.struct(left.alias("left"), right.alias("right")).alias("content"))
    )


def _assign_content_ids(
    content_df: DataFrame, buckets: int, hot_keys: HotKeys
) -> DataFrame:
    """Replace ``content`` with an ID column, ``name``, that encodes its bucket and its dense rank in that bucket.

    For hot buckets, only the distinct values are sorted, and their IDs are joined back.
    """
    rank = F.dense_rank().over(Window.partitionBy("bucket").orderBy("content"))
    content_id = rank.cast("long") * buckets + F.col("bucket")
    level_df = hot_keys.without_hot(content_df).withColumn("name", content_id)
    if hot_keys:
        hot_rows = hot_keys.only_hot(content_df).select(*content_df.columns)
        hot_ids = (
            hot_rows.select("bucket", "content")
            .distinct()
            .withColumn("name", content_id)
        )
        level_df = level_df.unionByName(
            lookup_join(hot_rows, hot_ids, ["bucket", "content"])
        )
    return level_df.drop("bucket", "content")


def _build_id_levels(
    docs: DataFrame, block_bytes: int, buckets: int
) -> list[DataFrame]:
    """Return one checkpointed ID table per level: blocks, pairs of blocks, pairs of pairs, and so on."""
    if block_bytes < 1:
        raise ValueError("a block holds at least one byte")
    levels = []
    content_df = _split_into_blocks(docs, block_bytes)
    may_be_skewed = True
    while True:
        content_df = content_df.withColumn(
            "bucket", F.pmod(F.xxhash64("content"), F.lit(buckets))
        )
        # A pair is never more frequent than either half, so skew detection can stop once a level has no hot keys.
        hot_keys = (
            HotKeys.find(content_df, ["bucket"], FAIR_SLICE)
            if may_be_skewed
            else HotKeys(["bucket"])
        )
        level_df, observation = attach_observation(
            _assign_content_ids(content_df, buckets, hot_keys), last=F.max("last")
        )
        levels.append(checkpoint_as_table(level_df, "names"))
        if not observation.get["last"]:
            return levels
        content_df = _pair_adjacent_ids(levels[-1])
        may_be_skewed = bool(hot_keys)


def _get_root_ids(levels: list[DataFrame]) -> DataFrame:
    """Return each ``row_key`` with its text's root ID (``name``) and that ID's ``level``. Keys may repeat."""
    root_dfs = [
        level_df.filter(F.col("last") == 0).select(
            "row_key", F.lit(level).alias("level"), "name"
        )
        for level, level_df in enumerate(levels)
    ]
    return reduce(DataFrame.unionByName, root_dfs)


def find_exact_duplicates(
    docs: DataFrame, block_bytes: int = BLOCK_BYTES, buckets: int = SORT_BUCKETS
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for each input row.

    Texts are duplicates if they are identical after ASCII lowercasing; the digest is computed on the lowercased text.
    Null text is treated as empty. Exactly one row per group is kept: the one with the largest ``doc_id``, even if that
    row is repeated. A null ID sorts lowest. Texts of any length are compared in full, with one extra level each time
    the maximum length doubles. Other columns are ignored, and empty input returns no rows.
    """
    levels = _build_id_levels(docs, block_bytes, buckets)
    rows = levels[0].filter(F.col("place") == 0).select("row_key", "text_sha256")
    root_ids = _get_root_ids(levels).dropDuplicates(["row_key"])
    rows = checkpoint_as_table(
        rows.join(root_ids.hint("merge"), "row_key"), "identities"
    )
    grouped = with_group_aggregates(
        rows, ["level", "name"], "group_size", winner=F.max("row_key")
    )
    is_first = (
        F.row_number().over(Window.partitionBy("row_key").orderBy("row_key")) == 1
    )
    return grouped.select(
        "row_key.doc_id",
        F.col("winner.doc_id").alias("keep_id"),
        "group_size",
        ((F.col("row_key") == F.col("winner")) & is_first).alias("kept"),
        "text_sha256",
    )


def drop_copies(
    docs: DataFrame, block_bytes: int = BLOCK_BYTES, buckets: int = SORT_BUCKETS
) -> DataFrame:
    """Drop exact duplicates, returning the rows ``find_exact_duplicates`` keeps with all columns unchanged."""
    groups = _get_root_ids(_build_id_levels(docs, block_bytes, buckets)).groupBy(
        "level", "name"
    )
    return select_rows_by_key(docs, groups.agg(F.max("row_key").alias("row_key")))

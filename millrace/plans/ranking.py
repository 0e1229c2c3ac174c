"""Global row numbering and top-k per group without a single-partition sort."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millrace.plans.checkpoints import checkpoint
from millrace.plans.joins import lookup_join

Order = Sequence[Column | str]

# monotonically_increasing_id() stores the row index in this many low bits, and the partition id in the bits above.
ROW_BITS = 33


def number_rows(
    df: DataFrame, order_by: Order, group_keys: Sequence[str] = (), name: str = "pos"
) -> DataFrame:
    """Add consecutive row numbers sorted by ``order_by``, starting at 1 in each group.

    Rows are range-partitioned and sorted, and each partition is offset by the row count of those before it, so a
    group can span any number of tasks. The sort is checkpointed because Spark would sample different range boundaries
    if it were recomputed. ``order_by`` should end in a unique key, since tied rows go to the same partition.
    """
    sorted_df = checkpoint(
        df.orderBy(*group_keys, *order_by).withColumn(
            "_place", F.monotonically_increasing_id()
        )
    )
    partition_id = F.shiftright("_place", ROW_BITS).cast("int")
    partition_sizes = dict(sorted_df.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (partition_sizes.get(i, 0) for i in range(max(partition_sizes, default=0))),
        initial=1,
    )
    offset = F.split(F.lit(",".join(map(str, offsets))), ",").cast("array<bigint>")[
        partition_id
    ]
    row_number = offset + F.col("_place").bitwiseAND((1 << ROW_BITS) - 1)
    numbered_df = sorted_df.select(row_number.alias(name), *df.columns)
    if not group_keys:
        return numbered_df
    keyed_df = numbered_df.withColumn("_group", F.struct(*group_keys))
    group_offsets = keyed_df.groupBy("_group").agg(F.min(name).alias("_first"))
    group_row_number = F.col(name) - F.col("_first") + 1
    return lookup_join(keyed_df, group_offsets, ["_group"]).select(
        group_row_number.alias(name), *df.columns
    )


def first_rows(df: DataFrame, order_by: Order, k: int | None = None) -> DataFrame:
    """Return the first ``k`` rows according to ``order_by``, or all rows if ``k`` is None."""
    if k is None:
        return df.orderBy(*order_by)
    if k <= _window_group_limit_threshold(df):
        return df.orderBy(*order_by).limit(max(k, 0))
    return (
        number_rows(df, order_by, name="_pos").filter(F.col("_pos") <= k).drop("_pos")
    )


def top_per_group(
    df: DataFrame, group_keys: Sequence[str], order_by: Order, k: int, name: str = "pos"
) -> DataFrame:
    """Return the first ``k`` rows of each group according to ``order_by``, with row numbers starting at 1.

    For small ``k``, Spark applies the limit in each task before the shuffle, so a skewed group
    shuffles only ``k`` rows per task. For large ``k``, a range-partitioned sort is used instead.
    """
    if k <= _window_group_limit_threshold(df):
        ranked_df = df.withColumn(
            name,
            F.row_number().over(Window.partitionBy(*group_keys).orderBy(*order_by)),
        )
    else:
        ranked_df = number_rows(df, order_by, group_keys, name)
    return ranked_df.filter(F.col(name) <= k).select(
        *df.columns, F.col(name).cast("int")
    )


def _window_group_limit_threshold(df: DataFrame) -> int:
    return int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    )

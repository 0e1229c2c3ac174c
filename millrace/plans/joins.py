"""Joins that stay parallel when join keys are heavily skewed."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from millrace.plans.checkpoints import (
    checkpoint_with_metrics,
    checkpoint_as_table,
    checkpoint_if_shuffled,
)
from millrace.plans.skew import FAIR_SLICE, FAN_OUT_SLICE, LOOKUP_SLICE, HotKeys
from millrace.session import broadcast_limit, get_shuffle_partitions

_BYTES_PER_VALUE = 8


def _byte_size(value: Column, value_type: DataType) -> Column:
    base_size = F.lit(_BYTES_PER_VALUE).cast("long")
    if isinstance(value_type, StructType):
        return sum(
            (_byte_size(value[field.name], field.dataType) for field in value_type),
            base_size,
        )
    if isinstance(value_type, ArrayType):
        total = F.aggregate(
            value, base_size, lambda acc, x: acc + _byte_size(x, value_type.elementType)
        )
        return F.coalesce(total, base_size)
    if isinstance(value_type, (StringType, BinaryType)):
        return base_size + F.coalesce(F.octet_length(value), F.lit(0))
    return base_size


def salted_join(
    left: DataFrame,
    right: DataFrame,
    join_keys: Sequence[str],
    how: str = "inner",
    slice_rows: int = LOOKUP_SLICE,
    partitions: int | None = None,
) -> DataFrame:
    """Run a shuffle join that salts the hot keys of ``left``. Supports inner and all left join types."""
    left = checkpoint_if_shuffled(left)
    return HotKeys.find(left, join_keys, slice_rows).join(left, right, how, partitions)


def with_group_aggregates(
    df: DataFrame,
    group_keys: Sequence[str],
    size_column: str,
    min_size: int = 1,
    **aggregates: Column
) -> DataFrame:
    """Add the group size (``size_column``) and the named aggregates to each row, like a window over ``group_keys``.

    Groups are partially aggregated before the shuffle and joined back with salting, so no group has to fit in one
    task. Rows with a null key or in groups smaller than ``min_size`` are dropped. ``df`` is read twice and should
    already be materialized.
    """
    agg_exprs = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    groups = (
        df.groupBy(*group_keys)
        .agg(F.count("*").alias(size_column), *agg_exprs)
        .filter(F.col(size_column) >= min_size)
    )
    groups = checkpoint_as_table(groups, "groups")
    return HotKeys.among(groups, group_keys, size_column, FAIR_SLICE).join(df, groups)


@dataclass(frozen=True)
class Lookup:
    """A checkpointed lookup table with few rows per key, whose measured size determines the join strategy."""

    rows: DataFrame
    is_small: bool

    @classmethod
    def of(cls, df: DataFrame) -> "Lookup":
        """Checkpoint ``df`` and compare its measured size with the session's broadcast threshold."""
        row_bytes = sum(
            _byte_size(F.col(field.name), field.dataType) for field in df.schema
        )
        checkpointed, metrics = checkpoint_with_metrics(df, size=F.sum(row_bytes))
        if (metrics["size"] or 0) > broadcast_limit(df.sparkSession):
            return cls(checkpointed, is_small=False)
        # Coalesce so that a small table is read in one wave of tasks, regardless of its original partition count.
        return cls(
            checkpointed.coalesce(df.sparkSession.sparkContext.defaultParallelism),
            is_small=True,
        )

    def renamed(self, *columns: str) -> "Lookup":
        """Return this lookup table with its columns renamed."""
        return Lookup(self.rows.toDF(*columns), self.is_small)

    def join_to(
        self,
        df: DataFrame,
        join_keys: Sequence[str],
        how: str = "inner",
        partitions: int | None = None,
    ) -> DataFrame:
        """Join a possibly skewed ``df`` to this table. Supports inner and all left join types.

        A small table is broadcast to avoid shuffling ``df``. A large table uses a salted join.
        """
        if self.is_small:
            return df.join(F.broadcast(self.rows), list(join_keys), how)
        return salted_join(df, self.rows, join_keys, how, partitions=partitions)

    def join_to_even(
        self, df: DataFrame, join_keys: Sequence[str], how: str = "inner"
    ) -> DataFrame:
        """Join like ``join_to``, but skip hot key detection. Use only when ``df`` cannot be skewed."""
        return df.join(
            self.rows.hint("broadcast" if self.is_small else "merge"),
            list(join_keys),
            how,
        )


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    join_keys: Sequence[str],
    how: str = "inner",
    partitions: int | None = None,
) -> DataFrame:
    """Join ``df`` to a single-use ``Lookup``."""
    return Lookup.of(lookup).join_to(df, join_keys, how, partitions)


def many_to_many_join(
    left: DataFrame,
    right: DataFrame,
    join_keys: Sequence[str],
    slice_rows: int = FAN_OUT_SLICE,
) -> DataFrame:
    """Run an inner join that handles hot keys on either or both sides.

    Each side is salted separately, and every pair of left and right salt buckets is joined independently.
    """
    hot_left = HotKeys.find(left, join_keys, slice_rows)
    hot_right = replace(
        HotKeys.find(right, join_keys, slice_rows), slice_column="_right_slice"
    )
    salted_keys = list(dict.fromkeys(hot_left.columns + hot_right.columns))
    joined = expanding_join(
        hot_right.replicate(hot_left.scatter(left)),
        hot_left.replicate(hot_right.scatter(right)),
        salted_keys,
    )
    return joined.drop(hot_left.slice_column, hot_right.slice_column)


def expanding_join(
    left: DataFrame, right: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Run an inner shuffle join whose output is much larger than its input.

    The partition count is fixed because adaptive query execution would coalesce partitions based on input size.
    """
    num_partitions = get_shuffle_partitions(left.sparkSession)
    left, right = (
        side.repartition(num_partitions, *join_keys) for side in (left, right)
    )
    return left.join(right.hint("merge"), list(join_keys))

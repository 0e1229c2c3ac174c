"""Keep tables cached and co-partitioned across the iterations of a job."""

import math
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from millrace.plans.skew import HotKeys
from millrace.session import rebind_to_session, get_shuffle_partitions, clone_session

# Below the small partition size, task startup costs more than the work itself. Up to the large size,
# one task per core is enough.
_SMALL_PARTITION_ROWS = 10_000
_LARGE_PARTITION_ROWS = 4_000_000
# Rows per task when a sort or aggregation holds them all in memory (about 200 MB).
HELD_ROWS = 2_000_000


@dataclass(frozen=True)
class PartitionedTable:
    """A table that is salted, partitioned and sorted by a join key, so that joins on that key do not shuffle it."""

    rows: DataFrame
    hot: HotKeys

    @classmethod
    def of(cls, rows: DataFrame, hot_keys: HotKeys) -> "PartitionedTable":
        """Salt ``rows``, then repartition and sort them by the key and salt columns of ``hot_keys``."""
        partitioned = hot_keys.scatter(rows).repartition(
            get_shuffle_partitions(rows.sparkSession), *hot_keys.columns
        )
        return cls(partitioned.sortWithinPartitions(*hot_keys.columns), hot_keys)

    def join(self, other: DataFrame, how: str = "inner") -> DataFrame:
        """Join this table to ``other``. Supports inner and all left join types."""
        replicated = self.hot.replicate(other).hint("merge")
        return self.rows.join(replicated, self.hot.columns, how).drop(
            self.hot.slice_column
        )


PartitionedTableFactory = Callable[[DataFrame, HotKeys], PartitionedTable]


def estimate_partition_count(
    spark: SparkSession, rows: int, most_rows: int = _LARGE_PARTITION_ROWS
) -> int:
    """Estimate the partition count for the given row count, with at most ``most_rows`` per partition."""
    parallelism = min(
        spark.sparkContext.defaultParallelism, math.ceil(rows / _SMALL_PARTITION_ROWS)
    )
    return max(1, parallelism, math.ceil(rows / most_rows))


@contextmanager
def fixed_layout(
    spark: SparkSession, rows: int, most_rows: int = _LARGE_PARTITION_ROWS
) -> Iterator[PartitionedTableFactory]:
    """Yield a function that co-partitions tables, sized for the given row count, and caches them until the block exits.

    The tables and anything derived from them belong to a cloned session; ``spark`` is not modified. The clone has
    adaptive query execution (AQE) disabled, so checkpoints preserve their partitioning and the next iteration can join
    them without a shuffle. If an executor is lost, Spark recomputes its cached partitions from their lineage.
    """
    num_partitions = estimate_partition_count(spark, rows, most_rows)
    loop_session = clone_session(
        spark,
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.shuffle.partitions": str(num_partitions),
        },
    )
    with ExitStack() as cleanup:

        def partition_and_cache(df: DataFrame, hot_keys: HotKeys) -> PartitionedTable:
            table = PartitionedTable.of(rebind_to_session(loop_session, df), hot_keys)
            cleanup.callback(table.rows.persist().unpersist)
            return table

        yield partition_and_cache

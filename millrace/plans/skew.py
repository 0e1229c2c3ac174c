"""Data skew handling: detect hot keys and split them into slices (salt buckets)."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.plans.checkpoints import (
    checkpoint,
    checkpoint_with_metrics,
    attach_observation,
)
from millrace.session import get_shuffle_partitions

# Maximum number of hot keys whose slice counts are broadcast, at 12 bytes each. The remaining keys use a
# shuffle join, which they cannot skew because each holds under 1/10,000 of the rows.
BROADCAST_KEYS = 10_000
# Rows per slice for lookup joins (one match per row) and fan-out joins (many matches per row).
LOOKUP_SLICE = 100_000
FAN_OUT_SLICE = 1_000
# Sentinel: use the average rows per shuffle partition as the slice size, with a minimum of _SMALLEST_SLICE.
FAIR_SLICE = None
_SMALLEST_SLICE = 100


def _key_hash(df: DataFrame, keys: Sequence[str]) -> Column:
    # Equal numbers of different types hash differently, so cast every table's keys to this DataFrame's types.
    return F.xxhash64(
        *[F.col(name).try_cast(key_type) for name, key_type in df.select(*keys).dtypes]
    )


def _salt(df: DataFrame) -> Column:
    # The partition ID spreads out duplicate rows. Unlike a random salt, the hash
    # assigns a row to the same slice when a task is retried.
    hashable_columns = [
        name
        for name, dtype in df.dtypes
        if "map<" not in dtype and "variant" not in dtype
    ]
    return F.xxhash64(*hashable_columns, F.spark_partition_id())


@dataclass(frozen=True)
class HotKeys:
    """Keys with too many rows for one task, and the number of slices for each.

    One side of a join is salted across the slices and the other is replicated to all of them. Keys
    are identified by hash; a collision with a hot key only causes the other key to be salted too.
    """

    keys: Sequence[str]
    key_hash: Column | None = None
    slice_counts: DataFrame | None = None
    more_slice_counts: DataFrame | None = None
    slice_column: str = "_slice"

    @classmethod
    def find(
        cls, df: DataFrame, keys: Sequence[str], rows_per_slice: int | None
    ) -> "HotKeys":
        """Count rows per key and return the keys with more than ``rows_per_slice`` rows."""
        key_hash = _key_hash(df, keys)
        return cls._oversized(
            df.groupBy(key_hash).count(), keys, key_hash, rows_per_slice
        )

    @classmethod
    def among(
        cls,
        counts_df: DataFrame,
        keys: Sequence[str],
        count_column: str,
        rows_per_slice: int | None,
    ) -> "HotKeys":
        """Find hot keys from the precomputed per-key row counts in ``count_column``."""
        key_hash = _key_hash(counts_df, keys)
        return cls._oversized(
            counts_df.select(key_hash, count_column), keys, key_hash, rows_per_slice
        )

    @classmethod
    def _oversized(
        cls,
        counts_df: DataFrame,
        keys: Sequence[str],
        key_hash: Column,
        rows_per_slice: int | None,
    ) -> "HotKeys":
        counts_df = counts_df.toDF("_key_hash", "count")
        if rows_per_slice is FAIR_SLICE:
            counts_df, observation = attach_observation(
                counts_df, total=F.sum("count"), most=F.max("count")
            )
            counts_df = checkpoint(counts_df.filter(F.col("count") > _SMALLEST_SLICE))
            rows_per_slice = max(
                _SMALLEST_SLICE,
                (observation.get["total"] or 0)
                // get_shuffle_partitions(counts_df.sparkSession),
            )
            if (observation.get["most"] or 0) <= rows_per_slice:
                return cls(keys)
            # The result is small: there are fewer keys above the average partition size than partitions.
            counts_df = counts_df.filter(F.col("count") > rows_per_slice).repartition(1)
        slice_counts, metrics = checkpoint_with_metrics(
            counts_df.filter(F.col("count") > rows_per_slice)
            .groupBy("_key_hash")
            .agg(F.ceil(F.sum("count") / rows_per_slice).cast("int").alias("_slices")),
            keys=F.count("*"),
        )
        if metrics["keys"] <= BROADCAST_KEYS:
            return cls(keys, key_hash, slice_counts if metrics["keys"] else None)
        top_slice_counts = checkpoint(
            slice_counts.orderBy(F.desc("_slices"), "_key_hash").limit(BROADCAST_KEYS)
        )
        return cls(keys, key_hash, top_slice_counts, slice_counts)

    def __bool__(self) -> bool:
        """Return whether any key is hot."""
        return self.slice_counts is not None

    @property
    def columns(self) -> list[str]:
        """The salted join key: the key columns, plus the slice column if any key is hot."""
        return [*self.keys, self.slice_column] if self else list(self.keys)

    def with_slice_count(self, df: DataFrame) -> DataFrame:
        """Add ``_slices``, the number of slices for each row's key."""
        if not self:
            return df.withColumn("_slices", F.lit(1))
        joined_df = df.withColumn("_key_hash", self.key_hash).join(
            F.broadcast(self.slice_counts), "_key_hash", "left"
        )
        if self.more_slice_counts is not None:
            # The hottest keys already matched in the broadcast join. Salt them so they don't skew this one.
            join_key = F.when(F.col("_slices").isNull(), F.col("_key_hash")).otherwise(
                _salt(df)
            )
            joined_df = (
                joined_df.withColumn("_key_hash", join_key)
                .join(
                    self.more_slice_counts.toDF("_key_hash", "_more_slices").hint(
                        "merge"
                    ),
                    "_key_hash",
                    "left",
                )
                .withColumn("_slices", F.coalesce("_slices", "_more_slices"))
            )
        return joined_df.select(
            *df.columns, F.coalesce("_slices", F.lit(1)).alias("_slices")
        )

    def only_hot(self, df: DataFrame) -> DataFrame:
        """Return the rows with hot keys, adding each key's slice count as ``_slices``."""
        return self.with_slice_count(df).filter(F.col("_slices") > 1)

    def without_hot(self, df: DataFrame) -> DataFrame:
        """Return the rows whose keys are not hot."""
        return self.with_slice_count(df).filter(F.col("_slices") == 1).drop("_slices")

    def scatter(self, df: DataFrame) -> DataFrame:
        """Salt each row by assigning it to one slice of its key."""
        return self._sliced(df, F.pmod(_salt(df), F.col("_slices")).cast("int"))

    def replicate(self, df: DataFrame) -> DataFrame:
        """Replicate each row to every slice of its key."""
        return self._sliced(df, F.explode(F.sequence(F.lit(0), F.col("_slices") - 1)))

    def join(
        self,
        left_df: DataFrame,
        right_df: DataFrame,
        how: str = "inner",
        num_partitions: int | None = None,
    ) -> DataFrame:
        """Run a salted shuffle join (inner or any left type), salting ``left_df`` and replicating ``right_df``.

        Uses ``num_partitions`` partitions if given, otherwise the session default.
        """
        sides = self.scatter(left_df), self.replicate(right_df)
        salted_df, replicated_df = (
            side.repartition(num_partitions, *self.columns) if num_partitions else side
            for side in sides
        )
        return salted_df.join(replicated_df.hint("merge"), self.columns, how).drop(
            self.slice_column
        )

    def _sliced(self, df: DataFrame, slice_id: Column) -> DataFrame:
        if not self:
            return df
        return self.with_slice_count(df).select(
            *df.columns, slice_id.alias(self.slice_column)
        )

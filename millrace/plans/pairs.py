"""Generate all pairs of members within each group, for jobs that output those pairs."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.plans.checkpoints import checkpoint
from millrace.plans.joins import expanding_join
from millrace.plans.skew import FAN_OUT_SLICE, HotKeys


def partner_lists(
    members: DataFrame,
    group_key: str,
    member_column: str,
    slice_rows: int = FAN_OUT_SLICE,
) -> DataFrame:
    """Return each member with ``partners``, the group members that sort after it, in arrays of bounded length.

    ``members`` must have one row per group and member. Groups larger than ``slice_rows`` are split into salt
    buckets, and each pair of buckets is joined independently, so no task has to hold or pair an entire large group.
    """
    members = checkpoint(members.select(group_key, member_column))
    hot_keys = HotKeys.find(members, [group_key], slice_rows)
    sorted_members = F.sort_array(F.collect_list(member_column)).alias("partners")
    buckets = hot_keys.scatter(members).groupBy(*hot_keys.columns).agg(sorted_members)
    if not hot_keys:
        return _partners_within_slices(buckets, group_key, member_column)
    buckets = checkpoint(buckets)
    return _partners_within_slices(buckets, group_key, member_column).unionByName(
        _partners_between_slices(buckets, hot_keys, member_column)
    )


def _partners_within_slices(
    buckets: DataFrame, group_key: str, member_column: str
) -> DataFrame:
    exploded = buckets.select(
        group_key, "partners", F.posexplode("partners").alias("_place", member_column)
    )
    return exploded.select(
        group_key,
        member_column,
        F.slice("partners", F.col("_place") + 2, F.size("partners")).alias("partners"),
    )


def _partners_between_slices(
    buckets: DataFrame, hot_keys: HotKeys, member_column: str
) -> DataFrame:
    other_hot_keys = replace(hot_keys, slice_column="_other_slice")
    hot_buckets = hot_keys.only_hot(buckets).drop("_slices")
    bucket_pairs = expanding_join(
        other_hot_keys.replicate(hot_buckets.withColumnRenamed("partners", "_members")),
        hot_keys.replicate(
            hot_buckets.withColumnRenamed(
                hot_keys.slice_column, other_hot_keys.slice_column
            )
        ),
        [*hot_keys.columns, other_hot_keys.slice_column],
    )
    return (
        bucket_pairs.filter(
            F.col(hot_keys.slice_column) != F.col(other_hot_keys.slice_column)
        )
        .select(*hot_keys.keys, F.explode("_members").alias(member_column), "partners")
        .withColumn(
            "partners",
            F.filter("partners", lambda partner: partner > F.col(member_column)),
        )
    )


def member_pairs(
    members: DataFrame, group_key: str, slice_rows: int = FAN_OUT_SLICE
) -> DataFrame:
    """Return one row per pair of rows in a group, with the smaller row first. Input rows must be distinct.

    Every column except ``group_key`` is returned twice, with the suffixes 1 and 2.
    """
    columns = members.drop(group_key).columns
    partners_df = partner_lists(
        members.withColumn("_member1", F.struct(*columns)),
        group_key,
        "_member1",
        slice_rows,
    )
    pairs = partners_df.select(
        group_key, "_member1", F.explode("partners").alias("_member2")
    )
    return pairs.select(
        group_key,
        *[
            F.col(f"_member{suffix}.{name}").alias(name + suffix)
            for suffix in "12"
            for name in columns
        ],
    )

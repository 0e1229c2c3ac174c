"""Tests comparing the primitives for large, ordered and skewed data with Python references."""

import random
from itertools import combinations, groupby
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from millrace.plans import scans
from millrace.plans.checkpoints import scratch_path, get_checkpoint_dir
from millrace.plans.ids import build_id_encoder
from millrace.plans.iteration import fixed_layout, estimate_partition_count
from millrace.plans.joins import (
    Lookup,
    many_to_many_join,
    salted_join,
    with_group_aggregates,
)
from millrace.plans.pairs import member_pairs, partner_lists
from millrace.plans.ranking import first_rows, number_rows, top_per_group
from millrace.plans.skew import HotKeys
from tests.support import (
    assert_same_rows,
    make_df,
    max_partition_fraction,
    get_physical_plan,
    collect_tuples,
)

SKEWED_ROWS = [("hot", value) for value in range(600)] + [
    (key, 0) for key in ("a", "a", "b", None)
]


def test_scratch_path_is_under_configured_checkpoint_dir(spark):
    assert spark.conf.get("spark.checkpoint.dir") in scratch_path(spark, "work")


def test_checkpoint_dir_has_no_local_fallback_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(spark, as_if_large, how):
    left = make_df(spark, SKEWED_ROWS, "key string, value int")
    right = make_df(
        spark, [("hot", 1), ("hot", 2), ("a", 3), (None, 4)], "key string, other int"
    )
    assert_same_rows(
        salted_join(left, right, ["key"], how, slice_rows=10),
        left.join(right, "key", how),
    )


def test_salted_join_matches_keys_of_different_types(spark):
    left = make_df(spark, [(1, value) for value in range(50)], "key int, value int")
    right = make_df(spark, [(1,), (2**40,)], "key bigint")
    assert salted_join(left, right, ["key"], slice_rows=5).count() == 50


def test_salted_join_spreads_hot_key_across_partitions(spark, as_if_large):
    left = make_df(spark, SKEWED_ROWS, "key string, value int")
    right = make_df(spark, [("hot",)], "key string")
    assert (
        max_partition_fraction(salted_join(left, right, ["key"], slice_rows=10)) < 0.45
    )


def test_hot_keys_over_broadcast_limit_are_still_salted_and_fully_joined(
    spark, monkeypatch
):
    monkeypatch.setattr("millrace.plans.skew.BROADCAST_KEYS", 1)
    df = make_df(
        spark,
        [(key, value) for key in "abc" for value in range(200)],
        "key string, value int",
    )
    assert (
        salted_join(df, df.select("key").distinct(), ["key"], slice_rows=2).count()
        == 600
    )
    sizes = partner_lists(df, "key", "value", slice_rows=20).select(
        F.size("partners").alias("size")
    )
    max_size, pair_count = sizes.agg(F.max("size"), F.sum("size")).first()
    assert max_size <= 40 and pair_count == 3 * 200 * 199 // 2


def test_salted_join_evaluates_expensive_input_once(spark):
    calls = spark.sparkContext.accumulator(0)

    @F.udf("long")
    def count_calls(value):
        calls.add(1)
        return value

    expensive_df = (
        spark.range(30).groupBy("id").count().select(count_calls("count").alias("key"))
    )
    assert (
        len(
            collect_tuples(
                salted_join(
                    expensive_df,
                    make_df(spark, [(1,)], "key bigint"),
                    ["key"],
                    "left",
                    slice_rows=5,
                )
            )
        )
        == 30
    )
    assert calls.value == 30


def test_group_aggregates_are_added_to_every_hot_key_row_across_partitions(
    spark, as_if_large
):
    df = make_df(spark, SKEWED_ROWS, "key string, value int")
    result = with_group_aggregates(df, ["key"], "size", min_size=2, top=F.max("value"))
    assert_same_rows(
        result,
        [("hot", value, 600, 599) for value in range(600)] + [("a", 0, 2, 0)] * 2,
    )
    assert max_partition_fraction(result) < 0.8


def test_lookup_is_broadcast_only_within_threshold(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "1k"})
    df = make_df(spark, SKEWED_ROWS, "key string, value int")
    small, large = (
        Lookup.of(make_df(spark, [("hot", "x" * size)], "key string, text string"))
        for size in (10, 2000)
    )
    assert "BroadcastHashJoin" in get_physical_plan(small.join_to(df, ["key"]))
    assert "Broadcast" not in get_physical_plan(large.join_to(df, ["key"]))


def test_many_to_many_join_splits_hot_keys_on_either_side(spark):
    left = [
        (key, n % 25)
        for key, size in {"both": 30, "left": 30, "right": 2}.items()
        for n in range(size)
    ]
    right = [
        (key, n)
        for key, size in {"both": 20, "left": 1, "right": 20, "none": 1}.items()
        for n in range(size)
    ]
    joined = many_to_many_join(
        make_df(spark, left, "key string, one int"),
        make_df(spark, right, "key string, two int"),
        ["key"],
        slice_rows=4,
    )
    assert_same_rows(
        joined,
        [
            (left_key, x, y)
            for left_key, x in left
            for right_key, y in right
            if left_key == right_key
        ],
    )
    assert max_partition_fraction(joined) < 0.5


@pytest.mark.parametrize("slice_rows", [4, 1000])
def test_member_pairs_lists_each_pair_once(spark, slice_rows):
    groups = {"crowd": range(30), "trio": range(3), "single": range(1)}
    members = make_df(
        spark,
        [(name, n) for name, group in groups.items() for n in group],
        "name string, n int",
    )
    expected = [
        (name, *pair)
        for name, group in groups.items()
        for pair in combinations(group, 2)
    ]
    assert_same_rows(member_pairs(members, "name", slice_rows), expected)


def test_partner_lists_of_large_group_are_bounded_and_spread_across_partitions(spark):
    result = partner_lists(
        spark.range(400).withColumn("name", F.lit("crowd")), "name", "id", slice_rows=20
    )
    assert result.agg(F.max(F.size("partners"))).first()[0] <= 40
    assert max_partition_fraction(result) < 0.4


def test_row_numbers_are_consecutive_across_partitions(spark, as_if_large):
    rows = [(n % 3 == 0, n) for n in range(200)]
    df = make_df(spark, rows, "flag boolean, n int")
    numbered = number_rows(df, ["flag", F.desc("n")])
    assert_same_rows(
        numbered,
        [
            (pos, *row)
            for pos, row in enumerate(sorted(rows, key=lambda r: (r[0], -r[1])), 1)
        ],
    )
    assert max_partition_fraction(numbered) < 0.4
    expected_by_flag = [
        (pos, *row)
        for _, group in groupby(sorted(rows), lambda r: r[0])
        for pos, row in enumerate(group, 1)
    ]
    assert_same_rows(number_rows(df, ["n"], ["flag"]), expected_by_flag)


@pytest.mark.parametrize("early_limit", ["1", "1000"])
def test_top_k_does_not_depend_on_window_group_limit_threshold(
    spark, configure, early_limit
):
    configure({"spark.sql.optimizer.windowGroupLimitThreshold": early_limit})
    df = make_df(spark, [("a", 3), ("a", 1), ("a", 2), (None, 5)], "key string, n int")
    assert_same_rows(
        top_per_group(df, ["key"], ["n"], 2), [("a", 1, 1), ("a", 2, 2), (None, 5, 1)]
    )
    assert collect_tuples(first_rows(df, [F.desc("n")], 2)) == [(None, 5), ("a", 3)]
    assert collect_tuples(first_rows(df, ["n"], 0)) == []


@pytest.mark.parametrize("scan", [scans.scan, scans.scan_short_groups])
def test_scan_aggregates_across_cells_and_levels(spark, tiny_cells, scan):
    rng = random.Random(1)
    groups = {
        name: [
            (position, rng.choice([None, None, position]))
            for position in sorted(positions)
        ]
        for name, positions in {
            "dense": range(-20, 60),
            "sparse": rng.sample(range(150), 9),
            None: [3, 90],
        }.items()
    }
    expected = []
    for name, rows in groups.items():
        for index, (position, value) in enumerate(rows):
            before = [other for _, other in rows[:index] if other is not None]
            after = [other for _, other in rows[index + 1 :] if other is not None]
            last_next_max = (
                before[-1] if before else None,
                after[0] if after else None,
                -before[0] if before else None,
            )
            following = tuple(pos for pos, _ in rows[index + 1 : index + 4])
            expected.append(
                (
                    name,
                    position,
                    value,
                    sum(before),
                    sum(after),
                    *last_next_max,
                    following,
                )
            )

    value = F.col("value")
    aggregates = {
        "sum_before": scans.sum_before(value),
        "sum_after": scans.sum_after(value),
        "last": scans.last_before(value),
        "next": scans.first_after(value),
        "largest": scans.max_before(-value),
        "following": scans.items_after(F.array("position"), 3),
    }
    df = make_df(
        spark, [row[:3] for row in expected], "name string, position int, value int"
    )
    assert_same_rows(scan(df, "position", ["name"], aggregates), expected)


def test_id_encoder_resolves_hash_collisions(spark):
    names = spark.range(100).select(F.col("id").cast("string").alias("name"))
    assert (
        names.select(F.shiftright(F.xxhash64(F.lit(0), "name"), 55)).distinct().count()
        < 100
    )
    assert (
        names.select(build_id_encoder(names, "name", bits=9)(F.col("name")))
        .distinct()
        .count()
        == 100
    )


def test_fixed_layout_preserves_session_config_and_unpersists_on_error(
    spark, configure
):
    configure({"spark.sql.session.timeZone": "Asia/Tokyo"})
    config_keys = (
        "spark.sql.adaptive.enabled",
        "spark.sql.shuffle.partitions",
        "spark.sql.session.timeZone",
    )
    with pytest.raises(ZeroDivisionError), fixed_layout(spark, 10) as persist:
        table = persist(spark.range(10), HotKeys(["id"]))
        assert table.rows.storageLevel.useMemory
        assert [*map(spark.conf.get, config_keys)] == ["true", "4", "Asia/Tokyo"]
        assert [*map(table.rows.sparkSession.conf.get, config_keys)] == [
            "false",
            "1",
            "Asia/Tokyo",
        ]
        raise ZeroDivisionError
    assert not table.rows.storageLevel.useMemory


def test_partition_count_for_large_graph_exceeds_session_default(spark):
    assert estimate_partition_count(spark, 10**11) == 25_000

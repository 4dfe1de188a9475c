"""Test that skew-aware operators match their standard equivalents and spread hot keys across partitions."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from lakesteward.frames import create_local_df
from lakesteward.operators.graphs import (
    connected_components,
    find_nearest_labelled_ancestor,
)
from lakesteward.operators.intervals import lookup_version_as_of
from lakesteward.operators.ordered import (
    OrderedGroups,
    lead_struct,
    group_sum,
    last_non_null,
    lag_struct,
    running_sum,
)
from lakesteward.operators.skew import HotKeys, deduplicate_sorted, lookup
from lakesteward.session import session_settings
from tests.comparison import assert_same_rows

pytestmark = pytest.mark.usefixtures("split_hot_keys")

NO_BROADCAST_NO_AQE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.enabled": "false",
}


@pytest.fixture
def rows(spark):
    rng = random.Random(3)
    keys = [*[1] * 200, *[None] * 60, *range(2, 20), *range(2, 10)]
    values = [
        (key, position, rng.choice([None, None, None, 1, 7]))
        for position, key in enumerate(keys)
    ]
    return create_local_df(
        spark, rng.sample(values, len(values)), "key int, place int, value int"
    )


def largest_partition_fraction(df) -> float:
    sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
@pytest.mark.parametrize(
    "settings", [{}, NO_BROADCAST_NO_AQE_CONF], ids=["broadcast", "salted"]
)
def test_lookup_matches_standard_join(spark, rows, how, settings):
    lookup_df = create_local_df(
        spark, [(1, "a"), (2, "b"), (99, "c"), (None, "d")], "key bigint, label string"
    )
    with session_settings(spark, settings):
        assert_same_rows(
            lookup(rows, lookup_df, ["key"], how), rows.join(lookup_df, "key", how)
        )


def test_broadcast_lookup_skips_hot_key_detection(spark, rows, monkeypatch):
    monkeypatch.delattr(HotKeys, "of")
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1m"}):
        assert (
            lookup(
                rows,
                create_local_df(spark, [(1, "a")], "key int, label string"),
                ["key"],
                "inner",
            ).count()
            == 200
        )


def test_lookup_spreads_identical_rows_across_partitions(spark):
    duplicates_df = spark.range(0, 6_400, numPartitions=64).select(
        (F.col("id") < 0).alias("key")
    )
    with session_settings(spark, NO_BROADCAST_NO_AQE_CONF):
        assert (
            largest_partition_fraction(
                lookup(
                    duplicates_df,
                    duplicates_df.groupBy("key").count(),
                    ["key"],
                    "inner",
                ).drop("count")
            )
            < 0.4
        )


def test_ordered_groups_match_window_functions(rows):
    value, position = F.col("value"), F.col("place")
    groups = OrderedGroups.of(rows, ["key"], ["place"]).annotate(
        before=lag_struct("value"),
        after=lead_struct("value"),
        known=last_non_null(value),
        so_far=running_sum(position),
        total=group_sum(position),
    )
    window = Window.partitionBy("key").orderBy("place")
    expected_df = rows.select(
        "*",
        F.lag(F.struct(value)).over(window),
        F.lead(F.struct(value)).over(window),
        F.last(value, ignorenulls=True).over(window),
        F.sum(position).over(window),
        F.sum(position).over(Window.partitionBy("key")),
    )
    assert_same_rows(groups.rows(), expected_df)


def test_lag_skips_slices_emptied_by_a_filter(rows):
    sparse_filter = F.col("place") % 70 == 0
    groups = (
        OrderedGroups.of(rows, ["key"], ["place"])
        .where(sparse_filter)
        .annotate(before=lag_struct("place"))
    )
    expected_df = rows.where(sparse_filter).select(
        "*", F.lag(F.struct("place")).over(Window.partitionBy("key").orderBy("place"))
    )
    assert_same_rows(groups.rows(), expected_df)


def test_ordered_group_is_spread_across_partitions_when_all_sort_keys_tie(spark):
    tied_df = spark.range(6_400).select(
        (F.col("id") < 0).alias("key"), F.lit(0).alias("place"), "id"
    )
    with session_settings(spark, NO_BROADCAST_NO_AQE_CONF):
        numbered_df = (
            OrderedGroups.of(tied_df, ["key"], ["place"])
            .annotate(number=running_sum(F.lit(1)))
            .rows()
        )
        assert largest_partition_fraction(numbered_df.where("number > 0")) < 0.4
        assert sorted(row["number"] for row in numbered_df.collect()) == list(
            range(1, 6_401)
        )


def test_low_frequency_keys_are_not_split(rows):
    assert sorted(HotKeys.of(rows, ["key"]).pieces.values()) == [7, 23]


def test_number_of_split_hot_keys_is_not_capped(spark):
    df = spark.range(15_000).select((F.col("id") % 1_500).alias("key"))
    with session_settings(spark, {"spark.sql.shuffle.partitions": "1000"}):
        assert list(HotKeys.of(df, ["key"]).pieces.values()) == [2] * 1_500


def test_uniform_keys_in_a_large_table_are_not_hot(spark):
    assert not HotKeys.of(
        spark.range(200_000).select((F.col("id") % 500).alias("key")), ["key"]
    ).pieces


def test_as_of_lookup_matches_brute_force(spark):
    rng = random.Random(6)
    starts = [
        (rng.choice([1, 1, 1, None, 2]), rng.randrange(400), rng.randrange(2))
        for _ in range(300)
    ]
    intervals = [
        (key, start, start + rng.choice([-1, 0, 1, 1, 2, 3, 9, 30]), size)
        for key, start, size in starts
    ]
    intervals += [
        (2, 300, None, 0),
        *((3, 200 - depth, 200 + depth, 0) for depth in range(70)),
    ]
    points = [(key, time) for key in (1, 2, 3, 4, None) for time in range(440)]

    def find_expected_version(key: int | None, time: int) -> tuple:
        candidates = [
            interval
            for interval in intervals
            if interval[0] == key and interval[1] <= time
        ]
        active_versions = [
            (start, size)
            for _, start, end, size in candidates
            if end is None or time < end
        ]
        return max(active_versions, default=(None, None))

    intervals_df = create_local_df(
        spark, intervals, "key int, valid_from int, valid_to int, size int"
    )
    result_df = lookup_version_as_of(
        create_local_df(spark, points, "key int, time int"),
        "time",
        intervals_df,
        ["key"],
        ["size"],
    )
    assert_same_rows(
        result_df.select("key", "time", "version.*"),
        [(*point, *find_expected_version(*point)) for point in points],
    )


def test_connected_components_match_python_reference(spark):
    rng = random.Random(4)
    memberships = [
        (f"chain {link}", f"c{link + step}") for link in range(150) for step in (0, 1)
    ]
    memberships += [("star", f"s{leaf}") for leaf in range(100)] + [
        (f"spoke {n}", "s0") for n in range(20)
    ]
    memberships += [
        (f"link {rng.randrange(150)}", f"r{rng.randrange(150)}") for _ in range(200)
    ]

    groups = defaultdict(set)
    for link, node in memberships:
        merged = groups[link] | groups[node] | {link, node}
        groups.update(dict.fromkeys(merged, merged))
    nodes = {node for _, node in memberships}
    expected = {
        frozenset(group & nodes) for group in groups.values() if len(group & nodes) > 1
    }

    actual = defaultdict(set)
    for node, component in connected_components(
        create_local_df(spark, memberships, "link string, node string")
    ).collect():
        actual[component].add(node)
    assert set(map(frozenset, actual.values())) == expected


def test_labels_propagate_through_long_chains_and_unlabelled_cycles_are_excluded(spark):
    chain = [
        (node, node - 1, "top" if node == 0 else "middle" if node == 200 else None)
        for node in range(300)
    ]
    cycle = [(1_000 + node, 1_000 + (node + 1) % 7, None) for node in range(7)]
    unresolvable = [
        (2_000, 1_000, None),
        (2_001, 2_001, None),
        (2_002, 9_999, None),
        (2_003, None, None),
    ]
    siblings = [(3_000 + node, 199, None) for node in range(30)]
    nodes_df = create_local_df(
        spark,
        chain + cycle + unresolvable + siblings,
        "node int, parent int, label string",
    )
    expected = [
        (node, 0, "top", node) if node < 200 else (node, 200, "middle", node - 200)
        for node in range(300)
    ]
    assert_same_rows(
        find_nearest_labelled_ancestor(nodes_df),
        expected + [(node, 0, "top", 200) for node, _, _ in siblings],
    )


@pytest.mark.parametrize("keys", [["Key", "figure"], ["key", "absent"], ["absent"]])
def test_deduplicate_sorted_matches_distinct(spark, keys):
    numbers = [0.0, -0.0, float("nan"), None, 1.5]
    values = [
        (key, number, [number], note)
        for key in ("a", None)
        for number in numbers
        for note in ("x", "X")
    ]
    df = create_local_df(
        spark, values * 3, "key string, figure double, parts array<double>, note string"
    )
    df = df.withColumn("note", F.collate("note", "UTF8_LCASE")).withColumnRenamed(
        "parts", "no. of parts"
    )
    duplicates_df = df.crossJoin(spark.range(500)).drop("id")
    comparison_columns = ["key", "figure", F.col("`no. of parts`")[0], F.lower("note")]
    assert_same_rows(
        deduplicate_sorted(duplicates_df, keys).select(comparison_columns),
        df.distinct().select(comparison_columns),
    )


def test_deduplicate_sorted_spreads_a_hot_key_across_partitions(spark):
    skewed_df = spark.range(80_000).selectExpr("id < 0 AS key", "id")
    assert largest_partition_fraction(deduplicate_sorted(skewed_df, ["key"])) < 0.4

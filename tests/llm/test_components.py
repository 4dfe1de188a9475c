"""Test connected components against a reference that merges sets one edge at a time."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest
from pyspark.sql import DataFrame

from lakesteward.frames import create_local_df
from lakesteward.llm.components import connected_groups, merge_components
from lakesteward.session import session_settings


def make_edges_df(spark, edges: list[tuple[int, int]]) -> DataFrame:
    return create_local_df(spark, edges, "hub bigint, node bigint")


def assert_connected(components: DataFrame, edges: list[tuple[int, int]]) -> None:
    expected: list[set[int]] = []
    for edge in ({hub, node} for hub, node in edges if hub != node):
        overlapping = [component for component in expected if component & edge]
        expected = [component for component in expected if not component & edge] + [
            edge.union(*overlapping)
        ]
    actual = defaultdict(list)
    for node, component_id in components.select("node", "group").collect():
        actual[component_id].append(node)
    assert sorted(map(sorted, actual.values())) == sorted(map(sorted, expected))
    assert all(component_id in nodes for component_id, nodes in actual.items())


@pytest.fixture
def links() -> list[tuple[int, int]]:
    rng = random.Random(1)
    chain = [(i, i + 1) for i in range(100)]
    star = [(1_000, 1_001 + i) for i in range(100)]
    random_edges = [
        (rng.randrange(2_000, 2_100), rng.randrange(2_000, 2_100)) for _ in range(60)
    ]
    corner_cases = [(-5, -5), (3, 4), (4, 3), (-(2**63), 2**63 - 1)]
    edges = chain + star + random_edges + corner_cases
    return rng.sample(edges, len(edges))


def test_finds_components_across_multiple_blocks_and_iterations(
    spark, links, split_hot_keys
):
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "8"}):
        assert_connected(
            connected_groups(make_edges_df(spark, links), links_per_block=24), links
        )


def test_new_edges_merge_components_and_add_nodes(spark, links):
    initial_components = connected_groups(make_edges_df(spark, links[:150]))
    assert_connected(initial_components, links[:150])
    assert_connected(
        merge_components(initial_components, make_edges_df(spark, links[150:])), links
    )


def test_empty_graph_has_no_components_until_edges_are_added(spark, links):
    empty_components = connected_groups(make_edges_df(spark, []))
    assert_connected(empty_components, [])
    assert_connected(
        merge_components(empty_components, make_edges_df(spark, links)), links
    )

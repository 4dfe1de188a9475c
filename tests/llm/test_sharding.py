"""Test transfer plans against lower bounds on data movement, and round-trip resharding of real files."""

from __future__ import annotations

import random
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import assume, given
from hypothesis import strategies as st

from lakesteward.llm.queries import balanced_shards
from lakesteward.llm.transfers import Transfer, plan_transfers, proportional_capacities
from lakesteward.queries.inputs import read
from tests.comparison import assert_same_rows

SIZES = st.lists(st.integers(0, 50), min_size=1, max_size=8)


def shard_sizes(rows) -> list[int]:
    sizes = Counter()
    for row in rows:
        sizes[row["shard"]] += len((row["text"] or "").encode()) + 16
    return [sizes[shard] for shard in range(max(sizes) + 1)]


def assert_contiguous_slots(rows) -> None:
    counts = Counter(row["shard"] for row in rows)
    expected_slots = {
        (shard, slot) for shard in counts for slot in range(counts[shard])
    }
    assert {(row["shard"], row["slot"]) for row in rows} == expected_slots


@given(SIZES, SIZES, st.lists(st.sampled_from("xyz"), min_size=8, max_size=8))
def test_plan_minimizes_cross_shard_and_cross_host_data_movement(
    sizes, capacities, hosts
):
    assume(sum(capacities) >= sum(sizes))
    plan = plan_transfers(dict(enumerate(sizes)), capacities, dict(enumerate(hosts)))
    assert [
        sum(step.size for step in plan if step.source == shard)
        for shard in range(len(sizes))
    ] == sizes
    assert all(
        sum(step.size for step in plan if step.target == shard) <= capacity
        for shard, capacity in enumerate(capacities)
    )

    surplus = Counter(dict(enumerate(sizes)))
    host_surplus = Counter()
    surplus.subtract(dict(enumerate(capacities)))
    for shard, excess in surplus.items():
        host_surplus[hosts[shard]] += excess
    assert (
        sum(step.size for step in plan if step.source != step.target)
        == (+surplus).total()
    )
    assert (
        sum(step.size for step in plan if hosts[step.source] != hosts[step.target])
        == (+host_surplus).total()
    )


def test_transfer_count_is_bounded_for_many_shards():
    sizes = dict(enumerate(random.Random(1).choices(range(10**9), k=20_000)))
    assert (
        len(
            plan_transfers(
                sizes, proportional_capacities(sum(sizes.values()), [1] * 25_000)
            )
        )
        <= 65_000
    )


def test_insufficient_capacity_is_rejected():
    with pytest.raises(ValueError, match="fit"):
        plan_transfers({0: 5}, [2, 2])


def test_balanced_shards_query_produces_forty_evenly_sized_shards(spark, medium_dir):
    assignments = balanced_shards(spark, medium_dir).collect()
    expected_df = read(spark, medium_dir, "documents").selectExpr(
        "doc_id", "octet_length(text) + 16", "crc32(text)"
    )
    assert_same_rows([row[:3] for row in assignments], expected_df)
    assert_contiguous_slots(assignments)
    sizes = [
        sum(row["size"] for row in assignments if row["shard"] == shard)
        for shard in range(40)
    ]
    assert sizes == pytest.approx(
        [sum(sizes) / 40] * 40, abs=max(row["size"] for row in assignments)
    )

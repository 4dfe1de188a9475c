"""Connected components of an edge list, computed by randomised contraction over bounded-size blocks.

Each iteration ranks the nodes with a newly seeded hash. A task finds the components within each block of edges, and
every node is assigned to the lowest-ranked node it can reach in any block. Edges between the resulting components are
the input to the next iteration. Regardless of how edges are partitioned, at most three quarters of the nodes remain
after an iteration on average (Bögeholz, Brand and Todor, 2020). Duplicate clusters are mostly star graphs and
collapse in the first iteration.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakesteward.llm.words import mix64
from lakesteward.operators.skew import HotKeys, lookup
from lakesteward.sources.scratch import materialize

# Edges buffered per task, exceeded by less than one Arrow batch. Uses a few tens of megabytes.
EDGES_PER_BLOCK = 250_000


def connected_groups(
    links: DataFrame, links_per_block: int = EDGES_PER_BLOCK, seed: int = 0
) -> DataFrame:
    """Compute and materialize the component id (`group`) of each `node`. The id is one of the component's nodes.

    `links` is a materialized edge list (`hub`, `node`) of non-null 64-bit integers. Duplicate and reversed edges are
    allowed; self-loops are ignored.
    """
    return merge_components(
        _find_local_components(links, links_per_block, seed),
        links,
        links_per_block,
        seed + 1,
    )


def merge_components(
    components: DataFrame,
    links: DataFrame,
    links_per_block: int = EDGES_PER_BLOCK,
    seed: int = 0,
) -> DataFrame:
    """Incrementally update `components` with `links`, which may add nodes, without reprocessing earlier edges."""
    cross_edges = materialize(
        _relabel(links, components, "hub", "node").where("hub != node").distinct()
    )
    block_count = ceil(cross_edges.count() / links_per_block)
    if block_count == 0:
        return components
    contract = _find_local_components if block_count == 1 else connected_groups
    merged = contract(cross_edges.repartition(block_count), links_per_block, seed)
    return materialize(
        _relabel(components, merged, "group").unionByName(
            merged.join(components, "node", "left_anti")
        )
    )


def _relabel(df: DataFrame, components: DataFrame, *columns: str) -> DataFrame:
    """Replace the node ids in `columns` with their component ids. Unmatched nodes are left unchanged."""
    result = df
    for column in columns:
        labels = components.select(
            F.col("node").alias(column), F.col("group").alias("label")
        )
        joined = lookup(
            result, labels, [column], hot=HotKeys.against(labels, df, [column])
        )
        result = joined.withColumn(column, F.coalesce("label", column)).drop("label")
    return result


def _find_local_components(
    links: DataFrame, links_per_block: int, seed: int
) -> DataFrame:
    """Materialize the `group` of each `node`: the lowest-ranked node connected to it within any single block."""

    def contract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _batches_to_blocks(batches, links_per_block):
            endpoints = np.concatenate(
                [block["hub"].to_numpy(), block["node"].to_numpy()]
            )
            hashes = mix64(mix64(endpoints.view(np.uint64)) + np.uint64(seed)).view(
                np.int64
            )
            ranks, first_indices, inverse = np.unique(
                hashes, return_index=True, return_inverse=True
            )
            nodes = endpoints[first_indices]
            roots = _label_components(*inverse.reshape(2, -1), len(ranks))
            yield pa.record_batch(
                {"node": nodes, "leader": nodes[roots], "rank": ranks[roots]}
            )

    non_loop_edges = links.select("hub", "node").where("hub != node")
    candidates = non_loop_edges.mapInArrow(
        contract, "node bigint, leader bigint, rank bigint"
    )
    return materialize(
        candidates.groupBy("node").agg(F.min_by("leader", "rank").alias("group"))
    )


def _batches_to_blocks(
    batches: Iterator[pa.RecordBatch], target_rows: int
) -> Iterator[pa.Table]:
    """Combine consecutive batches into tables, flushing whenever the buffer reaches `target_rows` rows."""
    buffer, buffered_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_rows += len(batch)
        if buffered_rows >= target_rows:
            yield pa.Table.from_batches(buffer)
            buffer, buffered_rows = [], 0
    if buffered_rows:
        yield pa.Table.from_batches(buffer)


def _label_components(src: np.ndarray, dst: np.ndarray, num_nodes: int) -> np.ndarray:
    """Label each node in `range(num_nodes)` with the smallest node in its component, given edges (`src`, `dst`)."""
    parents = np.arange(num_nodes)
    while (unmerged := src != dst).any():
        src, dst = src[unmerged], dst[unmerged]
        np.minimum.at(parents, np.maximum(src, dst), np.minimum(src, dst))
        while ((grandparents := parents[parents]) != parents).any():
            parents = grandparents
        src, dst = parents[src], parents[dst]
    return parents

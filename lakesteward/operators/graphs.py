"""Graph algorithms whose iteration count is logarithmic in the path length."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakesteward.frames import union_by_name
from lakesteward.operators.skew import HotKeys, lookup
from lakesteward.sources.scratch import materialize


def connected_components(memberships: DataFrame) -> DataFrame:
    """Assign the same `component` label to nodes that share a `link`, directly or transitively.

    The label is one of the component's nodes. Isolated nodes are excluded. Uses randomised contraction
    (Bögeholz, Brand and Todor, 2020): each iteration ranks the nodes by a reseeded hash and merges every node
    into the lowest-ranked node it shares a link with, so the graph shrinks by a constant factor on average.
    """
    contractions: list[tuple[DataFrame, int]] = []
    row_count = None
    while True:
        shared_links = materialize(
            _find_shared_links(memberships, len(contractions), row_count)
        )
        representatives = shared_links.groupBy("node").agg(
            F.min("first")["node"].alias("component")
        )
        row_count = shared_links.count()
        if row_count == 0:
            break
        contractions.append((representatives, row_count))
        contracted = lookup(
            shared_links.select("link", "node"),
            representatives,
            ["node"],
            "inner",
            HotKeys.of(shared_links, ["node"], row_count),
        )
        memberships = contracted.select("link", F.col("component").alias("node"))

    labels = contractions.pop()[0] if contractions else representatives
    for representatives, row_count in reversed(contractions):
        final_labels = labels.select(
            F.col("node").alias("component"), F.col("component").alias("final")
        )
        joined = lookup(
            representatives,
            final_labels,
            ["component"],
            hot=HotKeys.of(representatives, ["component"], row_count),
        )
        labels = joined.select(
            "node", F.coalesce("final", "component").alias("component")
        )
    return labels


def _find_shared_links(
    memberships: DataFrame, seed: int, max_rows: int | None
) -> DataFrame:
    """Return distinct memberships of links with multiple nodes, with each link's lowest-ranked node as `first`."""
    ranked_node = F.struct(F.xxhash64(F.lit(seed), "node").alias("rank"), "node")
    distinct_memberships = memberships.distinct()
    links = distinct_memberships.groupBy("link").agg(
        F.min(ranked_node).alias("first"), F.count("*").alias("nodes")
    )
    shared_links = links.where(F.col("nodes") > 1).drop("nodes")
    return lookup(
        distinct_memberships,
        shared_links,
        ["link"],
        "inner",
        HotKeys.of(memberships, ["link"], max_rows),
    )


def find_nearest_labelled_ancestor(nodes: DataFrame) -> DataFrame:
    """Follow `parent` pointers from each `node` to the first labelled node; return `source`, `label` and `hops`.

    Nodes whose path ends or cycles before reaching a label are excluded. Uses pointer jumping: each iteration
    doubles the distance spanned by unresolved pointers. Any path that still leads to a label has a node that
    resolves in the next iteration, so the search terminates when an iteration resolves no nodes.
    """
    is_resolved = F.col("label").isNotNull()
    paths = nodes.where(is_resolved | F.col("parent").isNotNull()).select(
        "node",
        F.when(is_resolved, F.col("node")).otherwise(F.col("parent")).alias("source"),
        "label",
        (~is_resolved).cast("bigint").alias("hops"),
    )
    resolved = []
    while True:
        resolved.append(paths.where(is_resolved))
        resolved_count, unresolved_count = paths.agg(
            F.count_if(is_resolved), F.count_if(~is_resolved)
        ).first()
        if resolved_count == 0 or unresolved_count == 0:
            return union_by_name(resolved)
        unresolved = paths.where(~is_resolved).drop("label")
        next_hops = union_by_name([*resolved, unresolved]).select(
            F.col("node").alias("source"),
            F.struct("source", "label", "hops").alias("next"),
        )
        joined = lookup(
            unresolved,
            next_hops,
            ["source"],
            "inner",
            HotKeys.of(unresolved, ["source"], unresolved_count),
        )
        hops = F.col("hops") + F.col("next.hops")
        paths = materialize(
            joined.select("node", "next.source", "next.label", hops.alias("hops"))
        )

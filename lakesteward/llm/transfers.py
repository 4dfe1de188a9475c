"""Plan how many bytes move from each old shard to each new one by solving a minimum-cost flow problem.

The graph has a few edges per shard and none per document, so it is solved in a single process.
"""

from __future__ import annotations

from collections import Counter, defaultdict, deque
from collections.abc import Hashable, Iterator, Mapping, Sequence
from itertools import accumulate, pairwise
from typing import NamedTuple


class Transfer(NamedTuple):
    """A transfer of `size` bytes from old shard `source` to new shard `target`. No data moves if the two are equal."""

    source: int
    target: int
    size: int


def proportional_capacities(total: int, weights: Sequence[int]) -> list[int]:
    """Return capacities proportional to `weights` that sum to exactly `total` bytes, so every shard must be filled."""
    weight_sum = sum(weights)
    return [
        end - start
        for start, end in pairwise(
            [0, *(total * acc // weight_sum for acc in accumulate(weights))]
        )
    ]


def plan_transfers(
    sizes: Mapping[int, int],
    capacities: Sequence[int],
    hosts: Mapping[int, str] | None = None,
) -> list[Transfer]:
    """Redistribute old shards of the given `sizes` over new shards of the given `capacities`, minimizing bytes moved.

    New shards are numbered from 0, and each replaces the old shard with the same index. If `hosts` maps shards to
    hosts, ties are broken by minimizing cross-host traffic.
    """
    if sum(capacities) < sum(sizes.values()):
        raise ValueError(
            f"{sum(sizes.values())} bytes don't fit into a capacity of {sum(capacities)}"
        )
    graph = _ResidualGraph()
    total_capacity = sum(capacities)
    host_nodes = {
        shard: ("host", (hosts or {}).get(shard))
        for shard in sorted({*sizes, *range(len(capacities))})
    }
    for shard, size in sorted(sizes.items()):
        graph.add("source", ("old", shard), size, 0)
        graph.add(("old", shard), ("new", shard), size, 0)
        graph.add(("old", shard), host_nodes[shard], size, 1)
    for shard, capacity in enumerate(capacities):
        graph.add(host_nodes[shard], ("new", shard), capacity, 0)
        graph.add(("new", shard), "sink", capacity, 0)
    for host in dict.fromkeys(host_nodes.values()):
        graph.add(host, "backbone", total_capacity, 1)
        graph.add("backbone", host, total_capacity, 0)
    graph.saturate("source", "sink")

    transfer_sizes: Counter[tuple[int, int]] = Counter()
    for nodes, size in graph.decompose("source", "sink"):
        transfer_sizes[nodes[0][1], nodes[-2][1]] += size
    return [
        Transfer(source, target, size)
        for (source, target), size in sorted(transfer_sizes.items())
    ]


class _ResidualGraph:
    """A residual graph in which edges 2i and 2i + 1 form a forward/reverse pair."""

    def __init__(self) -> None:
        self.leaving: dict[Hashable, list[int]] = defaultdict(list)
        self.heads: list[Hashable] = []
        self.room: list[int] = []
        self.costs: list[int] = []

    def add(self, tail: Hashable, head: Hashable, capacity: int, cost: int) -> None:
        self.leaving[tail].append(len(self.heads))
        self.leaving[head].append(len(self.heads) + 1)
        self.heads += [head, tail]
        self.room += [capacity, 0]
        self.costs += [cost, -cost]

    def saturate(self, source: Hashable, sink: Hashable) -> None:
        """Compute the minimum-cost maximum flow using successive shortest paths.

        Each search covers all augmenting paths of the same cost and length, so few searches are needed.
        """
        while sink in (distances := self._distances(source)):
            admissible_edges = {
                node: deque(
                    edge
                    for edge in self.leaving[node]
                    if distances.get(self.heads[edge])
                    == (cost + self.costs[edge], hops + 1)
                )
                for node, (cost, hops) in distances.items()
            }
            for path, flow in self._drain(admissible_edges, self.room, source, sink):
                for edge in path:
                    self.room[edge ^ 1] += flow

    def decompose(
        self, source: Hashable, sink: Hashable
    ) -> Iterator[tuple[list[Hashable], int]]:
        """Decompose the flow into paths, yielding each path's nodes (excluding `source`) and its flow."""
        edge_flows = [
            0 if edge % 2 else self.room[edge + 1] for edge in range(len(self.room))
        ]
        adjacency = {node: deque(out_edges) for node, out_edges in self.leaving.items()}
        for path, flow in self._drain(adjacency, edge_flows, source, sink):
            yield [self.heads[edge] for edge in path], flow

    def _distances(self, source: Hashable) -> dict[Hashable, tuple[int, int]]:
        """Return the minimum (cost, hops) to each node reachable in the residual graph, using Bellman-Ford."""
        distances = {source: (0, 0)}
        queue = deque([source])
        while queue:
            node = queue.popleft()
            cost, hops = distances[node]
            for edge in self.leaving[node]:
                head = self.heads[edge]
                new_distance = (cost + self.costs[edge], hops + 1)
                if self.room[edge] and (
                    head not in distances or new_distance < distances[head]
                ):
                    distances[head] = new_distance
                    queue.append(head)
        return distances

    def _drain(
        self,
        adjacency: Mapping[Hashable, deque[int]],
        capacities: list[int],
        source: Hashable,
        sink: Hashable,
    ) -> Iterator[tuple[list[int], int]]:
        """Yield the (path, flow) pairs of a blocking flow in a DAG, updating `adjacency` and `capacities` in place."""
        path: list[int] = []
        while path or adjacency.get(source):
            node = self.heads[path[-1]] if path else source
            if node == sink:
                flow = min(capacities[edge] for edge in path)
                for edge in path:
                    capacities[edge] -= flow
                yield path, flow
                path = []
            elif not adjacency[node]:
                adjacency[self.heads[path.pop() ^ 1]].popleft()
            elif capacities[adjacency[node][0]]:
                path.append(adjacency[node][0])
            else:
                adjacency[node].popleft()

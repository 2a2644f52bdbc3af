"""Minimum-cost binary labelling of graph nodes, solved as a minimum s-t cut."""

from __future__ import annotations

from collections.abc import Iterable, Sequence


def minimum_cut(
    gains: Sequence[int], edges: Iterable[tuple[int, int, int]]
) -> list[bool]:
    """Select the nodes that maximize total gain minus the weight of edges to unselected nodes.

    A positive gain is the capacity from the source to the node; a negative gain gives the capacity to the sink.
    Flow is pushed along shortest augmenting paths until none remain, and the nodes still reachable from the source
    are selected. If several selections are optimal, this gives the smallest.
    """
    excess = list(gains)
    residual: list[dict[int, int]] = [{} for _ in excess]
    for u, v, weight in edges:
        residual[u][v] = residual[v][u] = residual[u].get(v, 0) + weight
    selected = [False] * len(excess)

    def find_augmenting_path(start: int) -> list[tuple[int, int]]:
        """Find a path to the sink by BFS. If none exists, select all visited nodes, as no later path can use them."""
        parents, queue = {start: start}, [start]
        for node in queue:
            if excess[node] < 0:
                path = []
                while node != start:
                    path.append((parents[node], node))
                    node = parents[node]
                return path
            for neighbour, capacity in residual[node].items():
                if capacity and neighbour not in parents and not selected[neighbour]:
                    parents[neighbour] = node
                    queue.append(neighbour)
        for node in queue:
            selected[node] = True
        return []

    for start in range(len(excess)):
        while (
            excess[start] > 0
            and not selected[start]
            and (path := find_augmenting_path(start))
        ):
            end = path[0][1]
            flow = min(excess[start], -excess[end], *[residual[u][v] for u, v in path])
            excess[start] -= flow
            excess[end] += flow
            for u, v in path:
                residual[u][v] -= flow
                residual[v][u] += flow
    return selected

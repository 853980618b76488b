"""Minimum-cost binary labelling of the nodes of a small graph using maximum flow (Greig et al. 1989)."""

from collections.abc import Iterable, Sequence


def source_side(
    margins: Sequence[int], edges: Iterable[tuple[int, int, int]]
) -> list[bool]:
    """Return whether each node is on the source side of the minimum cut. Ties resolve to the smallest source side.

    A positive margin is a source-to-node capacity, and a negative margin is a node-to-sink capacity. Edges are
    undirected `(u, v, capacity)` tuples, where the capacity is the cost of labelling the two nodes differently.
    """
    excess = list(margins)
    residual: list[dict[int, int]] = [{} for _ in excess]
    for u, v, capacity in edges:
        residual[u][v] = residual[v][u] = residual[u].get(v, 0) + capacity

    on_source_side = [False] * len(excess)
    for start in range(len(excess)):
        while excess[start] > 0 and not on_source_side[start]:
            predecessors, end = _find_augmenting_path(
                start, residual, excess, on_source_side
            )
            if end is None:
                # No later augmenting path can enter these nodes and leave again, so their labels are final.
                for node in predecessors:
                    on_source_side[node] = True
            else:
                _augment(start, end, predecessors, residual, excess)
    return on_source_side


def _find_augmenting_path(
    start: int,
    residual: list[dict[int, int]],
    excess: list[int],
    on_source_side: list[bool],
) -> tuple[dict[int, int], int | None]:
    """Run a breadth-first search for the nearest node with residual capacity to the sink."""
    predecessors, queue = {start: start}, [start]
    for node in queue:
        if excess[node] < 0:
            return predecessors, node
        for neighbour, capacity in residual[node].items():
            if (
                capacity
                and neighbour not in predecessors
                and not on_source_side[neighbour]
            ):
                predecessors[neighbour] = node
                queue.append(neighbour)
    return predecessors, None


def _augment(
    start: int,
    end: int,
    predecessors: dict[int, int],
    residual: list[dict[int, int]],
    excess: list[int],
) -> None:
    path, node = [], end
    while node != start:
        path.append((predecessors[node], node))
        node = predecessors[node]
    flow = min(excess[start], -excess[end], *(residual[u][v] for u, v in path))
    excess[start] -= flow
    excess[end] += flow
    for u, v in path:
        residual[u][v] -= flow
        residual[v][u] += flow

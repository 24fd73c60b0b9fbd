"""Optimal binary labelling of graph nodes using max-flow/min-cut."""

from collections.abc import Iterable


def find_source_side(
    terminal_capacities: list[int], edges: Iterable[tuple[int, int, int]]
) -> list[bool]:
    """Return whether each node is on the source side of the minimum cut. Ties favour the smallest source side.

    A positive terminal capacity connects a node to the source, a negative one to the sink. An edge ``(u, v,
    capacity)`` gives the cost of separating two nodes. Flow is pushed along shortest augmenting paths from each node
    with excess to the nearest node with a deficit. If a search finds no deficit, all nodes it visited are permanently
    assigned to the source side and skipped by later searches, which keeps the running time roughly linear.
    """
    excess = list(terminal_capacities)
    on_source_side = [False] * len(terminal_capacities)
    residual: list[dict[int, int]] = [{} for _ in terminal_capacities]
    for u, v, capacity in edges:
        residual[u][v] = residual[v][u] = residual[u].get(v, 0) + capacity

    def find_augmenting_path(start: int) -> list[int] | None:
        predecessors, queue = {start: start}, [start]
        for node in queue:
            if excess[node] < 0:
                path = [node]
                while path[-1] != start:
                    path.append(predecessors[path[-1]])
                return path[::-1]
            for neighbour, capacity in residual[node].items():
                if (
                    capacity
                    and neighbour not in predecessors
                    and not on_source_side[neighbour]
                ):
                    predecessors[neighbour] = node
                    queue.append(neighbour)
        for node in queue:
            on_source_side[node] = True
        return None

    for start in range(len(terminal_capacities)):
        while (
            excess[start] > 0
            and not on_source_side[start]
            and (path := find_augmenting_path(start))
        ):
            path_edges = list(zip(path, path[1:]))
            flow = min(
                excess[start],
                -excess[path[-1]],
                *(residual[u][v] for u, v in path_edges),
            )
            excess[start] -= flow
            excess[path[-1]] += flow
            for u, v in path_edges:
                residual[u][v] -= flow
                residual[v][u] += flow
    return on_source_side

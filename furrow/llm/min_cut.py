"""Minimum-cost binary labelling of graph nodes via a minimum cut (Greig, Porteous and Seheult, 1989)."""

from collections.abc import Iterable, Sequence


def find_source_side(
    terminal_capacities: Sequence[int], edges: Iterable[tuple[int, int, int]]
) -> list[bool]:
    """Compute a maximum flow and return whether each node is reachable from the source in the residual graph.

    A positive terminal capacity connects the source to the node; a negative one connects the node to the sink.
    Edges are undirected (node, node, capacity) tuples. Ties are assigned to the sink side.

    Each node in turn pushes its excess to the sink along shortest augmenting paths. When a search finds no path,
    all visited nodes are permanently on the source side and later searches skip them, so a chain of nodes takes
    roughly linear time.
    """
    excess = list(terminal_capacities)
    residual: list[dict[int, int]] = [{} for _ in excess]
    for node, neighbor, capacity in edges:
        residual[node][neighbor] = residual[neighbor][node] = (
            residual[node].get(neighbor, 0) + capacity
        )
    source_side = [False] * len(excess)

    for start in range(len(excess)):
        while excess[start] > 0 and not source_side[start]:
            predecessors, end = _find_augmenting_path(
                start, excess, residual, source_side
            )
            if end is None:
                for node in predecessors:
                    source_side[node] = True
                break
            path, node = [], end
            while node != start:
                path.append((predecessors[node], node))
                node = predecessors[node]
            flow = min(excess[start], -excess[end], *[residual[u][v] for u, v in path])
            excess[start] -= flow
            excess[end] += flow
            for u, v in path:
                residual[u][v] -= flow
                residual[v][u] += flow
    return source_side


def _find_augmenting_path(
    start: int,
    excess: Sequence[int],
    residual: Sequence[dict[int, int]],
    source_side: Sequence[bool],
) -> tuple[dict[int, int], int | None]:
    """Run a breadth-first search for the nearest node with residual capacity to the sink.

    Return the predecessor map and that node. The node is None if no augmenting path exists.
    """
    predecessors, queue = {start: start}, [start]
    for node in queue:
        if excess[node] < 0:
            return predecessors, node
        for neighbor, capacity in residual[node].items():
            if capacity and neighbor not in predecessors and not source_side[neighbor]:
                predecessors[neighbor] = node
                queue.append(neighbor)
    return predecessors, None

"""Connected components by flood fill."""

from collections import defaultdict
from collections.abc import Iterable


def lowest_connected(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    """Map each node to the minimum node in its connected component."""
    neighbours = defaultdict(set)
    for src, dst in edges:
        neighbours[src].add(dst)
        neighbours[dst].add(src)
    component_by_node = {}
    for start in sorted(nodes):
        stack = [start]
        while stack:
            node = stack.pop()
            if node not in component_by_node:
                component_by_node[node] = start
                stack.extend(neighbours[node])
    return component_by_node

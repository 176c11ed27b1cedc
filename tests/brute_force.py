"""Pure Python reference implementations for small inputs, and a synthetic edge-case graph."""

import heapq
import math
import random

LINKS_SCHEMA = "src BIGINT, dst BIGINT"
ROADS_SCHEMA = "src BIGINT, dst BIGINT, weight DOUBLE"

HUB = 0
HUGE = 2**63 - 1
LOWEST = -(2**63)
ABSENT = 999


def make_edge_case_roads(seed=1):
    """Generate roads with a hub, ties, a zero-weight cycle, a disconnected component, extreme ids and invalid rows."""
    rng = random.Random(seed)
    ids = [*range(1, 17), -3, HUGE, LOWEST]
    roads = [(*rng.sample(ids, 2), rng.choice([0.0, 1.0, 1.0, 2.5])) for _ in range(42)]
    roads += [(HUB, vertex, 2.0) for vertex in ids[::2]]
    roads += [(vertex, HUB, 1.0) for vertex in ids[::3]]
    roads += [
        (1, 2, 0.0),
        (2, 1, 0.0),
        (3, 3, 1.0),
        (40, 41, 1.0),
        (42, 42, 1.0),
        (43, 1, 4.0),
    ]
    roads += [
        (1, 50, -1.0),
        (2, 51, math.nan),
        (3, 52, math.inf),
        (4, 53, None),
        (5, 44, 0.5),
    ]
    roads += [(None, 60, 1.0), (1, None, 1.0), (None, None, None), (HUB, 1, 9.0)]
    return roads + roads[:5]


def get_edge_pairs(rows):
    return {row[:2] for row in rows if None not in row[:2]}


def get_traversable_weights(rows):
    valid_rows = (row for row in rows if None not in row and 0 <= row[2] < math.inf)
    return {(src, dst): weight for src, dst, weight in sorted(valid_rows, reverse=True)}


def reverse_pairs(edges):
    return {(dst, src) for src, dst in edges}


def symmetrize_pairs(edges):
    return set(edges) | reverse_pairs(edges)


def get_endpoints(edges):
    return {vertex for edge in edges for vertex in edge}


def hops(edges, sources):
    """Map each reachable vertex to its minimum hop count from any source."""
    dist, frontier, depth = {}, set(sources), 0
    while frontier:
        dist |= dict.fromkeys(frontier, depth)
        frontier, depth = {
            dst for src, dst in edges if src in frontier
        } - dist.keys(), depth + 1
    return dist


def reference_forest(edges, sources):
    """Return the BFS forest as ``(vertex, dist, parent)``, breaking ties by lowest parent id."""
    dist = hops(edges, sources)

    def get_parent(vertex):
        predecessors = (
            src
            for src, dst in edges
            if dst == vertex and dist.get(src) == dist[dst] - 1
        )
        return min(predecessors, default=None)

    return [(vertex, depth, get_parent(vertex)) for vertex, depth in dist.items()]


def reference_fewest_hop_paths(edges, source):
    """Return every unweighted shortest path that starts at ``source``."""
    dist, paths = hops(edges, [source]), [(source,)]
    for path in paths:
        paths += [
            (*path, dst)
            for src, dst in edges
            if src == path[-1] and dist[dst] == len(path)
        ]
    return paths


def reference_routes(weights, source):
    """Map each reachable vertex to its shortest ``(distance, route)``, breaking ties by hops, then ids."""
    routes, queue = {}, [(0.0, 0, (source,))]
    while queue:
        distance, hop_count, reversed_path = heapq.heappop(queue)
        if reversed_path[0] not in routes:
            routes[reversed_path[0]] = (distance, list(reversed_path[::-1]))
            for (src, dst), weight in weights.items():
                if src == reversed_path[0]:
                    heapq.heappush(
                        queue, (distance + weight, hop_count + 1, (dst, *reversed_path))
                    )
    return routes


def reference_distances(weights, source):
    return {
        vertex: distance
        for vertex, (distance, _route) in reference_routes(weights, source).items()
    }


def reference_path_tree(weights, source):
    """Return the shortest-path tree as ``(vertex, distance, hops, parent)``."""
    return [
        (vertex, distance, len(route) - 1, route[-2] if len(route) > 1 else None)
        for vertex, (distance, route) in reference_routes(weights, source).items()
    ]

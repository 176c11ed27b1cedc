"""Synthetic road network with enough locality to measure the shuffle volume of graph queries."""

import random
from functools import cache
from itertools import product

from tests import brute_force

TOWNS, SIDE, JUNCTIONS = 61, 6, (-1, -2)
VERTICES = [*JUNCTIONS, *range(TOWNS * SIDE**2)]
SOURCES = VERTICES[::90]


def _build_roads():
    """Build a square grid for each town, with one corner connected to a junction."""
    rng, edges = random.Random(3), [JUNCTIONS]
    for town, row, column in product(range(TOWNS), range(SIDE), range(SIDE)):
        vertex = (town * SIDE + row) * SIDE + column
        edges += [
            (vertex, vertex - stride)
            for stride, coord in ((1, column), (SIDE, row))
            if coord
        ]
        if row == column == 0:
            edges.append((vertex, JUNCTIONS[town % 2]))
    return [
        (*edge, rng.randrange(9) / 2)
        for edge in sorted(brute_force.symmetrize_pairs(edges))
    ]


STREETS = _build_roads()
WEIGHTS = brute_force.get_traversable_weights(STREETS)


@cache
def routes(origin, *, outbound=True):
    """Map each vertex to its shortest distance and route from ``origin``.

    Edges are traversed in reverse when ``outbound`` is false.
    """
    adjacency = {vertex: [] for vertex in VERTICES}
    for src, dst, weight in STREETS:
        adjacency[src if outbound else dst].append((dst if outbound else src, weight))
    best = {origin: (0.0, 0, [origin])}
    queue = [origin]
    for vertex in queue:
        distance, hops, reverse_path = best[vertex]
        for neighbour, weight in adjacency[vertex]:
            candidate = distance + weight, hops + 1, [neighbour, *reverse_path]
            if neighbour not in best or candidate < best[neighbour]:
                best[neighbour] = candidate
                queue.append(neighbour)
    return {
        vertex: (distance, path[::-1])
        for vertex, (distance, _hops, path) in best.items()
    }

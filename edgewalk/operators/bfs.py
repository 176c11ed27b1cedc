"""Breadth-first searches.

``dist`` is a vertex's fewest edges from the source. ``parent`` is the smallest vertex one level
up that has an edge to it, so results do not depend on row order or partitioning. A source has a
null parent and always has a row, even without edges. Vertices that are not reached have none.

In place of ``edges``, a :func:`hop_graph` may be given, so that searches share its preparation.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgewalk.operators.edges import dedupe_edges, symmetrize
from edgewalk.operators.results import nearest_by_hops
from edgewalk.plans.adjacency import Adjacency, Edges
from edgewalk.plans.checkpoints import CountedFrame, materialize
from edgewalk.plans.rules import Rule
from edgewalk.plans.search import Search
from edgewalk.plans.skew import skew_join
from edgewalk.sources.arguments import Sources, build_per_source_seeds, to_sources_df

# All offers of a step have the same level. Reducing it by itself keeps the aggregation hash-based.
_LEVEL_MERGE = {"dist": "min(dist)"}

LEVELS = Rule({"dist": "dist + 1"})
PARENTS = Rule({"dist": "dist + 1", "parent": "src"}, merge=_LEVEL_MERGE)
ROOTED_PARENTS = Rule(
    {"dist": "dist + 1", "parent": "src", "root": "root"},
    merge={**_LEVEL_MERGE, "root": "min_by(root, coalesce(parent, root))"},
)
NEAREST_SOURCE = Rule({"dist": "dist + 1", "nearest": "nearest"}, merge=_LEVEL_MERGE)
PATH_COUNTS = Rule(
    {"dist": "dist + 1", "n_parents": "1L", "n_paths": "n_paths"},
    merge={"n_parents": "sum(n_parents)", "n_paths": "sum(n_paths)"},
)


def build_hop_graph(edges: Edges, *, directed: bool) -> Adjacency:
    """Prepare the distinct edges for searches that count hops."""
    if isinstance(edges, Adjacency):
        return edges.reused(directed=directed)
    pairs = edges.select("src", "dst")
    return Adjacency(
        dedupe_edges(pairs) if directed else symmetrize(pairs), symmetric=not directed
    )


def as_roots(sources: DataFrame) -> DataFrame:
    """Give source rows the level and the parent of a root."""
    return sources.selectExpr("*", "0L AS dist", "CAST(NULL AS BIGINT) AS parent")


def init_path_counts(sources: DataFrame) -> DataFrame:
    """Give source rows the labels that a search under ``PATH_COUNTS`` starts from."""
    return sources.selectExpr("*", "0L AS dist", "0L AS n_parents", "1D AS n_paths")


def split_levels(labels: DataFrame) -> list[CountedFrame]:
    """Store a search's labels so that each level, indexed by ``dist``, can be read by itself."""
    table = materialize(labels.sortWithinPartitions("dist"), as_table=True).df
    sizes = dict(table.groupBy("dist").count().collect())
    return [
        CountedFrame(table.filter(F.col("dist") == dist), sizes[dist])
        for dist in sorted(sizes)
    ]


def bfs_tree(
    edges: Edges, source: int | DataFrame, *, directed: bool = False
) -> DataFrame:
    """Build the parent tree of one source as ``(vertex, dist, parent)``."""
    return bfs_forest(edges, source, directed=directed)


def bfs_forest(
    edges: Edges, sources: Sources, *, directed: bool = False, with_root: bool = False
) -> DataFrame:
    """Grow one forest from all sources, so that ``dist`` counts from the nearest of them.

    ``with_root`` adds ``root``, the source at which a vertex's chain of parents ends.
    """
    roots = as_roots(to_sources_df(edges.sparkSession, sources)).withColumn(
        "root", F.col("vertex")
    )
    with build_hop_graph(edges, directed=directed) as graph:
        return Search(graph, ROOTED_PARENTS if with_root else PARENTS, roots).run()


def bfs_forests(
    edges: Edges, sources: DataFrame, by: Sequence[str], *, directed: bool = False
) -> DataFrame:
    """Grow an independent forest for each group of ``(*by, vertex)`` rows, all in one loop."""
    roots = as_roots(sources.select(*by, F.col("vertex").cast("bigint")).dropna())
    with build_hop_graph(edges, directed=directed) as graph:
        return Search(graph, PARENTS, roots, by).run()


def bfs_per_source(
    edges: Edges, sources: Sources, *, directed: bool = True
) -> DataFrame:
    """Build an independent tree for each source, as ``(source, vertex, dist, parent)``."""
    roots = build_per_source_seeds(edges.sparkSession, sources)
    return bfs_forests(edges, roots, ["source"], directed=directed)


def bfs_nearest(
    edges: Edges, sources: Sources, n: int = 20, *, directed: bool = False
) -> DataFrame:
    """Return the first ``n`` forest rows by hop count and id, searching no deeper than needed."""
    with build_hop_graph(edges, directed=directed) as graph:
        search = Search(
            graph, PARENTS, as_roots(to_sources_df(edges.sparkSession, sources))
        )
        while search.active and search.size < n:
            search.advance()
        return nearest_by_hops(search.labels(), n)


def nearest_labelled(
    edges: Edges, labelled: DataFrame, *, directed: bool = False
) -> DataFrame:
    """Give every vertex its ``nearest`` vertex in ``labelled``, and that vertex's other columns.

    ``labelled`` has one row per ``vertex`` and may be of any size. Ties go to the smallest id.
    """
    seeds = to_sources_df(edges.sparkSession, labelled)
    with build_hop_graph(edges, directed=directed) as graph:
        seeds = seeds.selectExpr("vertex", "0L AS dist", "vertex AS nearest")
        reached = Search(graph, NEAREST_SOURCE, seeds).run()
    payload = labelled.withColumn("nearest", F.col("vertex").cast("bigint")).drop(
        "vertex"
    )
    return skew_join(reached, payload, ["nearest"])


def count_shortest_paths(
    edges: Edges, sources: Sources, *, directed: bool = True
) -> DataFrame:
    """Count each vertex's tied parents and fewest-hop paths.

    ``n_paths`` is a double, because it grows exponentially with depth.
    """
    seeds = init_path_counts(to_sources_df(edges.sparkSession, sources).distinct())
    with build_hop_graph(edges, directed=directed) as graph:
        return Search(graph, PATH_COUNTS, seeds).run()


def bipartite_bfs(pairs: DataFrame, sources: Sources) -> DataFrame:
    """Search the undirected graph that two id columns of a fact table imply.

    The two column names are the kinds of vertex, whose ids may overlap, and the sources are of
    the first kind. Returns ``(kind, vertex, dist, parent)``; a parent is of the other kind.
    """
    first_kind, second_kind = pairs.columns
    both_ways = dedupe_edges(pairs.toDF("src", "dst")).selectExpr(
        "stack(2, src, dst, true, dst, src, false) AS (src, dst, leaves_first)"
    )
    rule = replace(
        PARENTS, where="is_first = leaves_first", rekey={"is_first": "NOT is_first"}
    )
    roots = as_roots(to_sources_df(pairs.sparkSession, sources)).withColumn(
        "is_first", F.lit(True)
    )
    with Adjacency(both_ways) as graph:
        tree = Search(graph, rule, roots, ["is_first"]).run()
    kind = F.when(F.col("is_first"), first_kind).otherwise(second_kind)
    return tree.select(kind.alias("kind"), "vertex", "dist", "parent")

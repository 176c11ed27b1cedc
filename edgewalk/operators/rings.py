"""Sketches of the vertices within 0, 1, 2, ... hops of every vertex.

Most bits of a sketch arrive through a hub: a vertex *d* hops from a hub inherits the hub's sketch
from *d* steps earlier. The hub sketches are therefore computed first, and each vertex stores and
propagates only the bits that arrive earlier by another path (after Akiba, Iwata and Yoshida, 2013),
once per bit. The resulting sketches do not depend on which hubs are chosen, if any.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from functools import partial

import numpy as np
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from edgewalk.functions import hub_sketches
from edgewalk.functions.hub_sketches import HubSketches
from edgewalk.functions.sketches import BitmapSketch
from edgewalk.operators.bfs import build_hop_graph
from edgewalk.operators.edges import reverse_edges
from edgewalk.plans import skew
from edgewalk.plans.adjacency import Adjacency
from edgewalk.plans.checkpoints import CountedFrame, materialize
from edgewalk.plans.frames import union_all
from edgewalk.plans.rules import Rule
from edgewalk.plans.search import Search
from edgewalk.plans.workers import add_package_to_worker_path
from edgewalk.sources.arguments import index_sources

MAX_HUBS = 32
# Target rows per bucket in each step. Vertices are hashed into buckets and merged per bucket.
BUCKET_ROWS = 1 << 16
# Approximate size of one sketch message, measured in edge rows.
_EDGES_PER_MESSAGE = 6


def ring_sizes(edges: DataFrame, *, directed: bool, max_hops: int | None) -> DataFrame:
    """Estimate how many vertices reach each ``vertex`` in ``hops`` edges, omitting zero counts.

    ``size`` counts the vertices at exactly that hop distance; ``within`` is the cumulative count.
    """
    add_package_to_worker_path(edges.sparkSession)
    hop_limit = math.inf if max_hops is None else max(max_hops, 0)
    with build_hop_graph(edges, directed=directed) as graph:
        vertices = _compute_degrees(graph)
        high_degree = vertices.df.filter(F.col("degree") > math.sqrt(vertices.rows))
        hubs = [
            row.vertex
            for row in high_degree.orderBy(F.desc("degree"), "vertex").take(MAX_HUBS)
        ]
        from_hubs = to_hubs = _compute_hub_levels(graph, hubs, hop_limit)
    if not graph.symmetric:
        with Adjacency(
            CountedFrame(reverse_edges(graph.edges), graph.size)
        ) as reversed_graph:
            to_hubs = _compute_hub_levels(reversed_graph, hubs, hop_limit)
    sketch = BitmapSketch(vertices.rows)
    sketches_by_hub = _build_hub_sketches(sketch, to_hubs, max(len(hubs), 1))

    is_hub_edge = F.col("src").isin(hubs) | F.col("dst").isin(hubs)
    non_hub_edges = CountedFrame(
        graph.edges.select("src", "dst").filter(~is_hub_edge), graph.size
    )
    first_hub_hops = from_hubs.filter("getbit(hubs, 0) = 1").selectExpr(
        "vertex dst", "hops dst_hops"
    )
    with Adjacency(
        skew.skew_join(non_hub_edges, first_hub_hops, ["dst"], "left")
    ) as subgraph:
        subgraph.make_room(
            CountedFrame(non_hub_edges.df, _EDGES_PER_MESSAGE * subgraph.size)
        )
        buckets = _VertexBuckets(subgraph, vertices, from_hubs, sketches_by_hub)
        hot_vertices = vertices.df.filter(F.col("degree") > skew.SHARD_ROWS).select(
            "vertex"
        )
        hot_vertices = materialize(hot_vertices.filter(~F.col("vertex").isin(hubs)))
        own_bit = hub_sketches.single_bit_sql(sketch.bit_of("vertex"))
        state = vertices.df.filter(~F.col("vertex").isin(hubs)).selectExpr(
            "vertex",
            "CAST(array() AS ARRAY<INT>) AS older",
            f"{own_bit} AS fresh",
            f"{own_bit} AS rare",
        )
        changes, num_active = [
            state.selectExpr("vertex", "1 AS change", "0 AS hops")
        ], vertices.rows
        while num_active and (hops := len(changes)) <= hop_limit:
            rows = _union_state_and_messages(
                subgraph, state, num_active, hot_vertices, hops
            )
            merged = buckets.apply(
                partial(sketches_by_hub.merge, hops), rows, hub_sketches.STATE_SCHEMA
            )
            state = subgraph.checkpoint(merged).df
            num_active = state.filter("size(fresh) > 0").count()
            changes.append(state.selectExpr("vertex", "change", f"{hops} AS hops"))

    deltas = union_all(changes).filter("change <> 0")
    growth = buckets.apply(
        partial(sketches_by_hub.count_bits, hop_limit),
        deltas,
        hub_sketches.GROWTH_SCHEMA,
    )
    within = sketch.estimate("bits")
    previous = sketch.estimate("bits_before")
    return growth.select(
        "vertex", "hops", within.alias("within"), (within - previous).alias("size")
    )


class _VertexBuckets:
    """Vertices and their hop counts from each hub, as one row per bucket with fixed partitioning."""

    def __init__(
        self,
        graph: Adjacency,
        vertices: CountedFrame,
        levels: DataFrame,
        hubs: HubSketches,
    ):
        buckets_per_partition = math.ceil(
            (graph.size + vertices.rows) / graph.partitions / BUCKET_ROWS
        )
        self._count = graph.partitions * max(buckets_per_partition, 4)
        levels = levels.unionByName(
            vertices.df.selectExpr("vertex", "0L AS hubs", "0 AS hops")
        )
        profiles = self._grouped(levels).applyInArrow(
            lambda rows: hubs.profiles(rows), hub_sketches.PROFILES_SCHEMA
        )
        self._profiles = graph.checkpoint(
            profiles.repartition(graph.partitions, "bucket")
        ).df

    def apply(self, function: Callable, df: DataFrame, schema: str) -> DataFrame:
        """Cogroup the bucket profiles with ``df`` and apply ``function`` to each bucket."""
        cogrouped = self._profiles.groupBy("bucket").cogroup(self._grouped(df))
        return cogrouped.applyInArrow(
            lambda bucket, rows: function(bucket, rows), schema
        )

    def _grouped(self, df: DataFrame) -> GroupedData:
        bucket = F.pmod(F.xxhash64("vertex"), F.lit(self._count))
        return df.withColumn("bucket", bucket).groupBy("bucket")


class _HubBitmaskRule(Rule):
    """Propagates a bitmask of the hubs that first reached a vertex in the latest step."""

    max_parts = 4

    def improvements(
        self, candidates: DataFrame, current: DataFrame, key: Sequence[str]
    ) -> DataFrame:
        combined = current.selectExpr("*", "hubs AS before").union(
            candidates.selectExpr("*", "0L")
        )
        new_hubs = combined.groupBy(*key).agg(
            F.expr("bit_or(hubs) & ~bit_or(before) AS hubs")
        )
        return new_hubs.filter("hubs <> 0")

    def latest(self, history: DataFrame, key: Sequence[str]) -> DataFrame:
        return self.best(history, key)


def _compute_degrees(graph: Adjacency) -> CountedFrame:
    endpoints_sql = "src" if graph.symmetric else "explode(array(src, dst))"
    degrees = (
        graph.edges.selectExpr(f"{endpoints_sql} AS vertex").groupBy("vertex").count()
    )
    return materialize(degrees.toDF("vertex", "degree"))


def _compute_hub_levels(
    graph: Adjacency, hubs: list[int], hop_limit: float
) -> DataFrame:
    """Return ``(vertex, hubs, hops)``, with a bitmask of the hubs exactly ``hops`` edges away."""
    seeds = index_sources(graph.sparkSession, hubs)
    seeds = seeds.selectExpr("source AS vertex", "shiftleft(1L, source_index) AS hubs")
    search = Search(
        graph, _HubBitmaskRule({"hubs": "hubs"}, merge={"hubs": "bit_or(hubs)"}), seeds
    )
    levels = [search.frontier.df]
    while search.active and search.steps < hop_limit:
        search.advance()
        levels.append(search.frontier.df)
    return union_all(
        level.withColumn("hops", F.lit(hops)) for hops, level in enumerate(levels)
    )


def _build_hub_sketches(
    sketch: BitmapSketch, to_hubs: DataFrame, num_hubs: int
) -> HubSketches:
    """Compute each sketch bit's minimum hops to each hub. Collects one row per bit to the driver."""
    min_hops = (
        F.expr(f"min(hops) FILTER (WHERE getbit(hubs, {hub}) = 1)")
        for hub in range(num_hubs)
    )
    per_bit = to_hubs.groupBy(F.expr(sketch.bit_of("vertex")).alias("bit")).agg(
        *min_hops
    )
    arrivals = np.full((num_hubs, sketch.size), np.nan)
    for bit, *hops in per_bit.collect():
        arrivals[:, bit] = np.array(hops, dtype=float)
    return HubSketches(arrivals)


def _union_state_and_messages(
    graph: Adjacency,
    state: DataFrame,
    num_active: int,
    hot_vertices: CountedFrame,
    hops: int,
) -> DataFrame:
    """Return ``(vertex, words, is_held)``: each vertex's stored bits and incoming messages.

    A vertex fewer than ``hops`` edges from the first hub gets all but the rare bits from that hub.
    Messages to ``hot_vertices`` are combined map-side so that no single task receives them all.
    """
    frontier = CountedFrame(
        state.filter("size(fresh) > 0").select("vertex", "fresh", "rare"), num_active
    )
    words_sql = f"IF(dst_hops < {hops}, rare, fresh) AS words"
    messages = (
        graph.expand(frontier, 1)
        .selectExpr("dst AS vertex", words_sql)
        .filter("size(words) > 0")
    )
    if hot_vertices.rows:
        hot_messages = skew.skew_join(messages, hot_vertices, ["vertex"], "left_semi")
        words = hot_messages.selectExpr("vertex", "explode(words) AS word")
        by_word_index = words.groupBy(
            "vertex", F.shiftright("word", hub_sketches.WORD_BITS)
        )
        combined = by_word_index.agg(F.array(F.bit_or("word")).alias("words")).select(
            "vertex", "words"
        )
        messages = skew.skew_join(
            messages, hot_vertices, ["vertex"], "left_anti"
        ).union(combined)
    stored_bits = state.selectExpr(
        "vertex", "concat(older, fresh) AS words", "true AS is_held"
    )
    return stored_bits.filter("size(words) > 0").union(
        messages.selectExpr("*", "false")
    )

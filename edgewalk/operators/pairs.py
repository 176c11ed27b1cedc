"""Exact shortest-path distances for a table of trips with arbitrary origins.

A full search per origin would cost origins times vertices. Instead, the few vertices with far more
edges or trips than others serve as hubs. A shortest path through hubs splits into three segments:
origin to first hub, first hub to last hub, and last hub to destination. Searches from the hubs
alone cover all three. Other paths are first searched within the blocks of their endpoints, which
resolves most short trips without a shuffle per edge. A path that leaves those blocks stays within
one component of the graph with the hubs removed. Only unresolved pairs within such a component go
on to a bidirectional search (Pohl, 1971).

The choice of hubs and the state size limit affect performance only, not the results.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgewalk.functions.weights import fill_null_with_infinity
from edgewalk.operators.components import colour_components
from edgewalk.operators.crossings import block_distances
from edgewalk.operators.distances import (
    DISTANCES_RULE,
    BIDIRECTIONAL_DISTANCES_RULE,
    init_source_labels,
    distances_per_source,
    build_bidirectional_graph,
    build_weighted_graph,
)
from edgewalk.operators.edges import dedupe_edges, filter_traversable_edges
from edgewalk.operators.near_pairs import (
    find_portal_connected_edges,
    search_within_blocks,
)
from edgewalk.operators.regions import compact_blocks
from edgewalk.plans.adjacency import Adjacency
from edgewalk.plans.blocks import BlockGraph
from edgewalk.plans.checkpoints import CountedFrame, ScratchTable, materialize
from edgewalk.plans.frames import union_all
from edgewalk.plans.numbering import number_rows_by_block
from edgewalk.plans.search import Search
from edgewalk.plans.skew import skew_join
from edgewalk.sources.arguments import to_sources_df

PAIR_KEYS = ["origin", "destination"]

DEFAULT_HUBS = 64
# Default state limit for one batch of searches, in labels per edge and direction.
STATE_ROWS_PER_EDGE = 4
# Lower bound on the default state limit.
MIN_STATE_ROWS = 2_000_000
# Labels per pair assumed for the initial batch size. A batch that exceeds the limit is split again.
EXPECTED_ROWS_PER_PAIR = 256
# Check whether searches have met whenever the frontier doubles, or after this many iterations.
STEPS_BETWEEN_CHECKS = 4


def cast_endpoints_to_long(trips: DataFrame) -> DataFrame:
    """Cast ``origin`` and ``destination`` to bigint to match the edge endpoint ids."""
    return trips.withColumns({name: F.col(name).cast("bigint") for name in PAIR_KEYS})


def get_distinct_pairs(trips: DataFrame) -> DataFrame:
    """Return the distinct ``(origin, destination)`` pairs, dropping any with a null endpoint."""
    return trips.select(*PAIR_KEYS).dropna().distinct()


def pair_distances(
    edges: DataFrame,
    trips: DataFrame,
    hubs: int = DEFAULT_HUBS,
    max_state_rows: int | None = None,
) -> DataFrame:
    """Add the exact ``distance`` to each trip: +Infinity if unreachable, null for a null endpoint.

    At most ``hubs`` vertices become hubs. Pairs are searched in batches, and a batch is split when
    its state exceeds ``max_state_rows`` labels.
    """
    trips = cast_endpoints_to_long(trips)
    pairs = materialize(get_distinct_pairs(trips).filter("origin <> destination"))
    traversable_edges = materialize(dedupe_edges(filter_traversable_edges(edges)))
    hub_ids = _choose_hubs(traversable_edges.df, pairs.df, hubs)
    has_hub_endpoint = F.col("origin").isin(hub_ids) | F.col("destination").isin(
        hub_ids
    )
    with BlockGraph(
        compact_blocks(traversable_edges), to_sources_df(edges.sparkSession, hub_ids)
    ) as graph:
        distances_via_hubs = materialize(
            _compute_distances_via_hubs(graph, pairs, hub_ids)
        ).df
        non_hub_pairs = pairs.df.filter(~has_hub_endpoint).join(
            distances_via_hubs, PAIR_KEYS, "left"
        )
        non_hub_pairs = materialize(
            non_hub_pairs.withColumn("distance", fill_null_with_infinity("distance"))
        )
        # Materialize as tables so that inflated size estimates do not propagate to the next search.
        block_results = materialize(
            search_within_blocks(graph, non_hub_pairs, hub_ids), as_table=True
        ).df
        remaining_edges = materialize(
            find_portal_connected_edges(graph, hub_ids), as_table=True
        ).df
    candidate_dfs = [distances_via_hubs, block_results.drop("is_open")]
    state_limit = max_state_rows or max(
        STATE_ROWS_PER_EDGE * 2 * traversable_edges.rows, MIN_STATE_ROWS
    )

    with build_bidirectional_graph(remaining_edges) as subgraph:
        open_pairs = materialize(block_results.filter("is_open").drop("is_open"))
        connected_pairs = materialize(_filter_same_component(open_pairs, subgraph))
        batches = _split_into_batches(
            connected_pairs,
            math.ceil(connected_pairs.rows * EXPECTED_ROWS_PER_PAIR / state_limit),
        )
        while batches:
            resolved, deferred = _run_bidirectional_search(
                subgraph, materialize(batches.pop()), state_limit
            )
            candidate_dfs.append(materialize(resolved).df)
            batches += _split_into_batches(deferred, 4)

    joined = skew_join(
        trips,
        DISTANCES_RULE.best(union_all(candidate_dfs), PAIR_KEYS),
        PAIR_KEYS,
        "left",
    )
    is_same_vertex = F.col("origin") == F.col("destination")
    distance = F.when(is_same_vertex, 0.0).when(
        ~is_same_vertex, fill_null_with_infinity("distance")
    )
    return joined.select(*trips.columns, distance.alias("distance"))


def _choose_hubs(edges: DataFrame, pairs: DataFrame, limit: int) -> list[int]:
    """Return the top ``limit`` vertices by edge and pair count, among those above twice the mean."""
    endpoints = (
        edges.select("src", "dst")
        .union(pairs)
        .selectExpr("explode(array(src, dst)) AS src")
    )
    vertex_counts = materialize(endpoints.groupBy("src").count()).df
    candidates = vertex_counts.filter(
        F.col("count") > 2 * (vertex_counts.agg(F.avg("count")).first()[0] or 0)
    )
    return [row.src for row in candidates.orderBy(F.desc("count"), "src").take(limit)]


def _compute_distances_via_hubs(
    graph: Adjacency, pairs: CountedFrame, hubs: list[int]
) -> DataFrame:
    """Return the shortest ``distance`` through a hub for each pair that has such a path."""
    segments = materialize(
        block_distances(graph, hubs, two_way=True, stops=hubs), as_table=True
    ).df
    from_hubs, to_hubs = (
        segments.select("source", "vertex", name).dropna()
        for name in ("out_distance", "back_distance")
    )

    overlay_edges = from_hubs.filter(F.col("vertex").isin(hubs)).toDF(
        "src", "dst", "weight"
    )
    hub_to_hub = distances_per_source(build_weighted_graph(overlay_edges), hubs)
    hub_to_hub = hub_to_hub.toDF("first_hub", "last_hub", "middle")
    origins = pairs.df.select("origin").distinct()
    to_first_hub = skew_join(
        to_hubs.toDF("first_hub", "origin", "start"), origins, ["origin"]
    )
    to_last_hub = (
        skew_join(to_first_hub, hub_to_hub, ["first_hub"])
        .groupBy("origin", "last_hub")
        .agg(F.expr("min(start + middle) AS approach"))
    )
    from_last_hub = skew_join(
        pairs, from_hubs.toDF("last_hub", "destination", "rest"), ["destination"]
    )
    paths = skew_join(from_last_hub, to_last_hub, ["origin", "last_hub"])
    return paths.groupBy(*PAIR_KEYS).agg(F.expr("min(approach + rest) AS distance"))


def _filter_same_component(pairs: CountedFrame, graph: Adjacency) -> DataFrame:
    components = materialize(colour_components(graph))
    with_origin_component = CountedFrame(
        skew_join(pairs, components.renamed("origin", "colour"), ["origin"]), pairs.rows
    )
    connected_pairs = skew_join(
        with_origin_component,
        components.renamed("destination", "colour"),
        ["destination", "colour"],
    )
    return connected_pairs.drop("colour")


def _split_into_batches(pairs: CountedFrame, num_batches: int) -> list[DataFrame]:
    """Assign each pair an id in column ``pair`` and split them round-robin into equal batches."""
    if not pairs.rows:
        return []
    num_batches, with_partition_id = min(num_batches, pairs.rows), pairs.df.withColumn(
        "block", F.spark_partition_id()
    )
    numbered = number_rows_by_block(with_partition_id, "block", "pair")
    return [
        numbered.filter(F.col("pair") % num_batches == i) for i in range(num_batches)
    ]


def _run_bidirectional_search(
    graph: Adjacency, pairs: CountedFrame, max_rows: int
) -> tuple[DataFrame, CountedFrame]:
    """Run a bidirectional search for numbered pairs and return the resolved and deferred pairs.

    A pair's ``distance`` is an upper bound that tightens as its searches meet. Each direction
    covers half of any shorter path, so neither needs to search beyond half of that bound.
    """
    endpoints_expr = "stack(2, true, origin, false, destination) AS (outbound, vertex)"
    seeds = init_source_labels(pairs.df.selectExpr("pair", endpoints_expr))
    search = Search(graph, BIDIRECTIONAL_DISTANCES_RULE, seeds, ["pair", "outbound"])
    resolved_dfs = [pairs.df.limit(0)]
    while pairs.rows and (search.size <= max_rows or pairs.rows == 1):
        frontier_limit = 2 * search.frontier.rows
        next_check_step = search.steps + STEPS_BETWEEN_CHECKS
        while (
            0 < search.frontier.rows < frontier_limit and search.steps < next_check_step
        ):
            search.advance()
        status, (num_open,) = ScratchTable().write(
            _update_pair_bounds(search, pairs.df), "is_open"
        )
        resolved_dfs.append(status.filter("NOT is_open").drop("is_open"))
        pairs = CountedFrame(status.filter("is_open").drop("is_open"), num_open)
        frontier_with_bounds = skew_join(
            search.frontier, pairs.select("pair", "distance / 2 AS half"), ["pair"]
        )
        search.narrow(frontier_with_bounds.filter("distance < half").drop("half"))
    return union_all(resolved_dfs).drop("pair"), pairs


def _update_pair_bounds(search: Search, pairs: DataFrame) -> DataFrame:
    """Tighten each pair's ``distance`` where its searches have met, and add an ``is_open`` flag.

    A pair is resolved once neither search has a frontier row within half of its distance, or if
    either frontier is exhausted before the searches meet.
    """
    min_distance_exprs = (
        f"min(distance) FILTER (WHERE {direction})"
        for direction in ("outbound", "NOT outbound")
    )
    combined_distance = F.expr(" + ".join(min_distance_exprs)).alias("both")
    meeting_distances = search.labels().groupBy("pair", "vertex").agg(combined_distance)
    meeting_distances = meeting_distances.groupBy("pair").agg(
        F.min("both").alias("met")
    )
    frontier_stats = search.frontier.df.groupBy("pair").agg(
        combined_distance, F.min("distance").alias("nearest")
    )
    joined = pairs.join(meeting_distances, "pair").join(frontier_stats, "pair", "left")
    is_open = (
        "(both IS NOT NULL OR distance < DOUBLE('inf')) AND nearest < distance / 2"
    )
    updated = joined.withColumn("distance", F.least("distance", "met"))
    return updated.selectExpr(*pairs.columns, f"coalesce({is_open}, false) AS is_open")

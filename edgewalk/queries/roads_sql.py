"""DuckDB reference queries for :mod:`edgewalk.queries.roads`."""

from edgewalk.queries.preparation_sql import NONNEGATIVE_EDGES
from edgewalk.queries.shared_sql import (
    UNDIRECTED_EDGES,
    ENDPOINTS,
    INFINITY,
    REVERSED,
    ROAD_EDGES,
    distance_search_cte,
    hop_search_cte,
    min_propagation_cte,
    listed_sources_cte,
    min_source_cte,
)

FROM_ORIGIN = (
    f"{ROAD_EDGES}, {min_source_cte('origin')}, {distance_search_cte('reached')}"
)
FROM_DEPOTS = (
    f"{ROAD_EDGES}, {listed_sources_cte('depots')}, {distance_search_cte('reached')}"
)

_SITE_SEEDS = (
    "SELECT site_id, vertex, 0::DOUBLE FROM road_sites WHERE vertex IS NOT NULL"
)
_WITHIN_RADIUS = "CASE WHEN f.distance + e.weight <= 60 THEN f.distance + e.weight END"

_ROUTES = """
    tight AS MATERIALIZED (
        SELECT u.source, src, dst
        FROM edges
        JOIN reached u ON u.vertex = src
        JOIN reached v ON v.vertex = dst AND v.source = u.source
        WHERE v.distance = u.distance + weight
    ),
    routes(source, vertex, route) USING KEY (source, vertex) AS (
        SELECT source, vertex, [vertex] FROM sources
        UNION ALL (
            SELECT f.source, dst, list_append(arg_min(f.route, src), dst)
            FROM routes f
            JOIN tight t ON t.source = f.source AND src = f.vertex
            ANTI JOIN recurring.routes k ON k.source = f.source AND k.vertex = dst
            GROUP BY 1, 2
        )
    )"""

SEARCH_SUMMARIES = f"""
    WITH RECURSIVE {FROM_DEPOTS}
    SELECT
        source,
        count(*) AS reached,
        max(distance) AS max_dist,
        first(vertex ORDER BY distance DESC, vertex) AS farthest
    FROM reached GROUP BY source
"""

FIRST_DISTANCES = f"""
    WITH RECURSIVE {FROM_ORIGIN},
    ids AS (SELECT DISTINCT unnest([src, dst]) AS vertex FROM ({NONNEGATIVE_EDGES}))
    SELECT vertex, coalesce(distance, {INFINITY}) AS distance
    FROM ids FULL JOIN reached USING (vertex)
    WHERE EXISTS (FROM sources)
    ORDER BY vertex LIMIT 20
"""

SHORTEST_PATH_TREE = f"""
    WITH RECURSIVE {FROM_ORIGIN}, {_ROUTES}
    SELECT vertex, distance, len(route) - 1 AS hops, route[-2] AS parent
    FROM reached JOIN routes USING (source, vertex)
"""

DEPOT_DISTANCES = f"WITH RECURSIVE {FROM_DEPOTS} SELECT * FROM reached"

NEAREST_DEPOTS = f"""
    WITH RECURSIVE {FROM_DEPOTS}
    SELECT DISTINCT ON (vertex) vertex, source, distance FROM reached ORDER BY distance, source
"""

UNDIRECTED_DISTANCES = f"""
    WITH RECURSIVE {ROAD_EDGES}, {UNDIRECTED_EDGES}, {ENDPOINTS}, {min_source_cte("origin")},
    {distance_search_cte("reached", "both_ways")}
    SELECT vertex, coalesce(distance, {INFINITY}) AS distance
    FROM ends FULL JOIN reached USING (vertex)
    WHERE EXISTS (FROM sources)
"""

ROUND_TRIP_DISTANCES = f"""
    WITH RECURSIVE {FROM_ORIGIN}, {REVERSED}, {ENDPOINTS}, {distance_search_cte("back", "reversed")}
    SELECT
        vertex,
        coalesce(reached.distance, {INFINITY}) AS out_distance,
        coalesce(back.distance, {INFINITY}) AS back_distance,
        out_distance + back_distance AS round_trip
    FROM ends FULL JOIN reached USING (vertex) LEFT JOIN back USING (vertex)
    WHERE EXISTS (FROM sources)
"""

HOP_LIMITED_DISTANCES = f"""
    WITH RECURSIVE {ROAD_EDGES}, {min_source_cte("origin")},
    walks(vertex, distance, hops) AS (
        SELECT vertex, 0::DOUBLE, 0::BIGINT FROM sources
        UNION ALL (
            SELECT dst, min(distance + weight), hops + 1
            FROM walks JOIN edges ON src = vertex WHERE hops < 8
            GROUP BY 1, 3
        )
    )
    SELECT DISTINCT ON (vertex) * FROM walks ORDER BY distance, hops
"""

NEAREST_SITES = f"""
    WITH RECURSIVE {ROAD_EDGES},
    {min_propagation_cte("reached", "edges", _SITE_SEEDS, "distance", "f.distance + e.weight")}
    SELECT
        vertex,
        (row_number() OVER (PARTITION BY vertex ORDER BY distance, source))::INT AS site_rank,
        source AS site_id,
        distance
    FROM reached QUALIFY site_rank <= 3
"""

SITE_CATCHMENTS = f"""
    WITH RECURSIVE {ROAD_EDGES},
    {min_propagation_cte("reached", "edges", _SITE_SEEDS, "distance", _WITHIN_RADIUS)}
    SELECT source AS site_id, vertex, distance FROM reached
"""

TRIP_DISTANCES = f"""
    WITH RECURSIVE {ROAD_EDGES},
    sources AS (
        SELECT DISTINCT origin AS source, origin AS vertex FROM trips WHERE origin IS NOT NULL
    ),
    {distance_search_cte("reached")}
    SELECT
        trip_id,
        if(origin IS NULL OR destination IS NULL, NULL, coalesce(distance, {INFINITY})) AS distance
    FROM trips LEFT JOIN reached ON source = origin AND vertex = destination
"""

DEPOT_ROUTES = f"""
    WITH RECURSIVE {FROM_DEPOTS}, {_ROUTES}
    SELECT trip_id, distance, route
    FROM trips
    LEFT JOIN (FROM reached JOIN routes USING (source, vertex))
        ON source = origin AND vertex = destination
    WHERE origin IN (SELECT source FROM sources)
"""

EDGE_LOADS = f"""
    WITH RECURSIVE {FROM_DEPOTS}, {_ROUTES},
    legs AS (
        SELECT unnest(route[:-2]) AS src, unnest(route[2:]) AS dst
        FROM trips JOIN routes ON source = origin AND vertex = destination
        WHERE origin <> destination
    )
    SELECT src, dst, count(*) AS n_trips, count(*) * min(weight) AS total_weight
    FROM legs JOIN edges USING (src, dst) GROUP BY src, dst
"""

LANDMARK_BOUNDS = f"""
    WITH RECURSIVE {ROAD_EDGES}, {REVERSED}, {listed_sources_cte("beacons")},
    {distance_search_cte("away")}, {distance_search_cte("back", "reversed")}
    SELECT
        trip_id,
        greatest(0, max(bt.distance - bo.distance), max(ob.distance - tb.distance)) AS lower_bound,
        least(if(origin = destination, 0, {INFINITY}), min(ob.distance + bt.distance)) upper_bound
    FROM trips
    LEFT JOIN sources b ON true
    LEFT JOIN away bo ON bo.source = b.source AND bo.vertex = origin
    LEFT JOIN away bt ON bt.source = b.source AND bt.vertex = destination
    LEFT JOIN back ob ON ob.source = b.source AND ob.vertex = origin
    LEFT JOIN back tb ON tb.source = b.source AND tb.vertex = destination
    WHERE origin IS NOT NULL AND destination IS NOT NULL
    GROUP BY trip_id, origin, destination
"""

_ZERO_SEEDS = "SELECT source, vertex, 0::DOUBLE FROM sources"

BOTTLENECKS = f"""
    WITH RECURSIVE {ROAD_EDGES}, {min_source_cte("origin")},
    {min_propagation_cte("reached", "edges", _ZERO_SEEDS, "bottleneck", "greatest(f.bottleneck, e.weight)")}
    SELECT vertex, bottleneck FROM reached
"""

HOP_WEIGHT_TRADEOFFS = f"""
    WITH RECURSIVE {FROM_ORIGIN}, {_ROUTES}, {hop_search_cte("tree")},
    downward AS MATERIALIZED (
        SELECT edges.* FROM edges
        JOIN tree u ON u.vertex = src
        SEMI JOIN tree v ON v.vertex = dst AND v.dist = u.dist + 1
    ),
    {distance_search_cte("direct", "downward")}
    SELECT
        vertex,
        reached.distance,
        len(route) - 1 AS hops,
        direct.distance AS direct_distance,
        dist AS direct_hops
    FROM reached JOIN routes USING (vertex) JOIN tree USING (vertex) JOIN direct USING (vertex)
"""

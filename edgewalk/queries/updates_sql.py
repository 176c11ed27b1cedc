"""DuckDB SQL reference queries for the final results of :mod:`edgewalk.queries.updates`."""

from edgewalk.queries.roads_sql import FROM_DEPOTS, FROM_ORIGIN
from edgewalk.queries.shared_sql import (
    INFINITY,
    LINK_EDGES,
    ROAD_EDGES,
    classified_lines_cte,
    distance_search_cte,
    hop_search_cte,
    min_propagation_cte,
    listed_sources_cte,
    min_source_cte,
)

_CHANGED_EDGES = """
    winners AS (
        SELECT DISTINCT ON (src, dst) * FROM road_changes
        WHERE src IS NOT NULL AND dst IS NOT NULL AND changed_at IS NOT NULL
            AND (change_kind = 'remove' OR change_kind = 'set' AND isfinite(weight) AND weight >= 0)
        ORDER BY changed_at DESC, change_id DESC
    ),
    changed AS MATERIALIZED (
        SELECT src, dst, weight, change_id FROM winners WHERE change_kind = 'set'
        UNION ALL SELECT *, NULL FROM edges ANTI JOIN winners USING (src, dst)
    )"""

CHANGED_EDGES = f"WITH {ROAD_EDGES}, {_CHANGED_EDGES} SELECT * FROM changed"

DISTANCE_CHANGES = f"""
    WITH RECURSIVE {FROM_ORIGIN}, {_CHANGED_EDGES}, {distance_search_cte("later", "changed")}
    SELECT
        vertex,
        coalesce(reached.distance, {INFINITY}) AS old_distance,
        coalesce(later.distance, {INFINITY}) AS new_distance
    FROM reached FULL JOIN later USING (vertex)
    WHERE old_distance <> new_distance
"""

TREE_CHANGES = f"""
    WITH RECURSIVE {LINK_EDGES}, {min_source_cte("start")},
    old_edges AS MATERIALIZED (
        FROM links WHERE dst IS NOT NULL AND batch_no < (SELECT max(batch_no) FROM links)
    ),
    {hop_search_cte("earlier", "old_edges")}, {hop_search_cte("later")}
    SELECT vertex, e.dist AS old_dist, e.parent AS old_parent, l.dist, l.parent
    FROM later l LEFT JOIN earlier e USING (vertex)
    WHERE e.dist IS DISTINCT FROM l.dist OR e.parent IS DISTINCT FROM l.parent
"""

LINES_PER_EDGE = f"""
    WITH {classified_lines_cte("edge_lines", False)}
    SELECT src, dst, count(*) AS n_lines FROM classified WHERE status = 'edge' GROUP BY src, dst
"""

_BATCH_SEEDS = "SELECT 0, vertex, -(2 ** 32)::BIGINT FROM sources"
_LATEST_BATCH_EXPR = "greatest(f.batch, batch_no)"

REACHABILITY = f"""
    WITH RECURSIVE {LINK_EDGES}, {listed_sources_cte("watch")},
    delivered AS MATERIALIZED (FROM links WHERE dst IS NOT NULL),
    {hop_search_cte("forest", seeds="(SELECT 0 AS source, vertex FROM sources)")},
    {min_propagation_cte("since", "delivered", _BATCH_SEEDS, "batch", _LATEST_BATCH_EXPR)}
    SELECT vertex, dist, if(dist = 0, NULL, batch)::INT AS first_batch
    FROM forest JOIN since USING (vertex)
"""

CHANGED_DISTANCES = f"""
    WITH RECURSIVE {ROAD_EDGES}, {_CHANGED_EDGES}, {min_source_cte("origin")},
    {distance_search_cte("reached", "changed")}
    SELECT vertex, distance FROM reached
"""

DAILY_GROWTH = """
    WITH seen AS (
        SELECT src, dst, seen_at::DATE AS seen_on FROM links
        WHERE src IS NOT NULL AND dst IS NOT NULL AND seen_at IS NOT NULL
    ),
    edge_days AS (SELECT min(seen_on) AS first_day FROM seen GROUP BY src, dst),
    vertex_days AS (
        SELECT min(seen_on) AS first_day
        FROM (SELECT unnest([src, dst]) AS vertex, seen_on FROM seen) GROUP BY vertex
    )
    SELECT
        seen_on,
        count(*) AS n_sightings,
        (SELECT count(*) FROM edge_days WHERE first_day = seen_on) AS new_edges,
        (SELECT count(*) FROM vertex_days WHERE first_day = seen_on) AS new_vertices
    FROM seen GROUP BY seen_on
"""

TRIP_ANSWERS = f"""
    WITH RECURSIVE {FROM_DEPOTS}
    SELECT
        trip_id,
        CASE
            WHEN origin IS NULL OR destination IS NULL THEN 'invalid'
            WHEN origin NOT IN (SELECT source FROM sources) THEN 'not_depot'
            WHEN distance IS NULL THEN 'unreachable'
            ELSE 'ok'
        END AS status,
        distance
    FROM trips LEFT JOIN reached ON source = origin AND vertex = destination
"""

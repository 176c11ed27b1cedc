"""DuckDB reference queries for :mod:`edgewalk.queries.saved_states`."""

from edgewalk.queries.preparation_sql import NONNEGATIVE_EDGES
from edgewalk.queries.shared_sql import (
    ENDPOINTS,
    INFINITY,
    LINK_EDGES,
    ROAD_EDGES,
    min_source_cte,
)

SAVED_TREES = """
    saved AS MATERIALIZED (
        SELECT DISTINCT ON (search_id, vertex) search_id, vertex, dist, parent
        FROM hop_states WHERE vertex IS NOT NULL
        ORDER BY dist, parent NULLS LAST
    )"""

SAVED_DISTANCES = """
    saved AS MATERIALIZED (
        SELECT search_id, vertex, min(distance) AS distance, bool_or(settled) AS settled
        FROM distance_states WHERE vertex IS NOT NULL AND distance >= 0 AND NOT isnan(distance)
        GROUP BY 1, 2
    )"""

NEXT_LEVELS = f"""
    WITH {LINK_EDGES}, {SAVED_TREES},
    frontier AS (FROM saved QUALIFY dist = max(dist) OVER (PARTITION BY search_id))
    SELECT f.search_id, dst AS vertex, min(f.dist) + 1 AS dist, min(src) AS parent
    FROM frontier f
    JOIN edges ON src = f.vertex
    ANTI JOIN saved s ON s.search_id = f.search_id AND s.vertex = dst
    GROUP BY 1, 2
"""

MERGED_VISITED = f"WITH {SAVED_TREES} SELECT * FROM saved"

INITIAL_DISTANCES = f"""
    WITH edges AS ({NONNEGATIVE_EDGES}), {ENDPOINTS}, {min_source_cte("origin")}
    SELECT vertex, if(source IS NULL, {INFINITY}, 0) AS distance
    FROM ends FULL JOIN sources USING (vertex)
    WHERE EXISTS (FROM sources)
"""

NEAREST_UNSETTLED = f"""
    WITH {SAVED_DISTANCES}
    SELECT DISTINCT ON (search_id) search_id, vertex, distance
    FROM saved WHERE NOT settled AND isfinite(distance)
    ORDER BY distance, vertex
"""

RELAXED_DISTANCES = f"""
    WITH {ROAD_EDGES}, {SAVED_DISTANCES},
    offers AS (
        SELECT search_id, dst AS vertex, min(distance + weight) AS offer
        FROM saved s JOIN edges ON src = s.vertex
        WHERE NOT settled AND isfinite(distance)
        GROUP BY 1, 2
    )
    SELECT
        search_id, vertex,
        least(s.distance, offer) AS distance,
        coalesce(offer < s.distance, s.distance IS NULL) AS improved
    FROM saved s FULL JOIN offers USING (search_id, vertex)
"""

TREE_VERDICTS = f"""
    WITH {LINK_EDGES}, {SAVED_TREES}
    SELECT
        s.search_id, s.vertex,
        CASE
            WHEN (s.dist = 0) <> (s.parent IS NULL) THEN 'bad_root'
            WHEN s.dist = 0 THEN 'root'
            WHEN p.vertex IS NULL THEN 'parent_missing'
            WHEN NOT EXISTS (FROM edges WHERE src = s.parent AND dst = s.vertex) THEN 'edge_missing'
            WHEN s.dist <> p.dist + 1 THEN 'wrong_level'
            WHEN s.dist - 2 >= (
                SELECT min(n.dist) FROM edges JOIN saved n ON n.vertex = src
                WHERE dst = s.vertex AND n.search_id = s.search_id
            ) THEN 'shortcut'
            ELSE 'ok'
        END AS verdict
    FROM saved s LEFT JOIN saved p ON p.search_id = s.search_id AND p.vertex = s.parent
"""

DISTANCE_VERDICTS = f"""
    WITH {ROAD_EDGES}, {SAVED_DISTANCES},
    offers AS (
        SELECT search_id, dst AS vertex, min(distance + weight) AS offer
        FROM saved s JOIN edges ON src = s.vertex AND src <> dst
        GROUP BY 1, 2
    )
    SELECT
        search_id, vertex, distance,
        coalesce(offer, {INFINITY}) AS best_offer,
        CASE
            WHEN distance = 0 THEN 'source'
            WHEN best_offer < distance THEN 'too_high'
            WHEN best_offer > distance THEN 'unsupported'
            ELSE 'ok'
        END AS verdict
    FROM saved LEFT JOIN offers USING (search_id, vertex)
"""

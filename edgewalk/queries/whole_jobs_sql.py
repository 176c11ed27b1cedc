"""DuckDB SQL reference queries for :mod:`edgewalk.queries.whole_jobs`."""

from __future__ import annotations

from edgewalk.queries.saved_states_sql import SAVED_DISTANCES, SAVED_TREES
from edgewalk.queries.shared_sql import (
    UNDIRECTED_EDGES,
    ENDPOINTS,
    INFINITY,
    LINK_EDGES,
    ROAD_EDGES,
    classified_lines_cte,
    distance_search_cte,
    hop_search_cte,
    parse_integer_sql,
    min_propagation_cte,
)

_ITEMS = rf"""
    items AS (
        SELECT run_name, (position - 1)::INT AS source_index, {parse_integer_sql("item")} AS vertex
        FROM (
            SELECT
                run_name,
                regexp_replace(unnest(parts), '^[ \t\n\v\f\r]+|[ \t\n\v\f\r]+$', '', 'g') AS item,
                generate_subscripts(parts, 1) AS position
            FROM (SELECT run_name, string_split(sources_text, ',') AS parts FROM run_args)
        )
    ),
    valid_items AS (
        SELECT *, count(*) OVER run AS n_items FROM items
        WINDOW run AS (PARTITION BY run_name)
        QUALIFY count(vertex) OVER run = count(*) OVER run
    )"""

_TEXT_GRAPH = f"""
    {classified_lines_cte("edge_lines", False)},
    edges AS MATERIALIZED (SELECT DISTINCT src, dst FROM classified WHERE status = 'edge'),
    {UNDIRECTED_EDGES}, {_ITEMS}"""


def _single_source_cte(run_name: str) -> str:
    return f"""
    sources AS (
        SELECT vertex AS source, vertex FROM valid_items
        WHERE run_name = '{run_name}' AND n_items = 1
    )"""


def _weighted_text_search_cte(condition: str) -> str:
    return f"""
    {classified_lines_cte("weighted_lines", True)},
    parsed AS (SELECT src, dst, weight FROM classified WHERE status = 'edge' AND {condition}),
    edges AS MATERIALIZED (FROM parsed WHERE weight >= 0 AND NOT isnan(weight)),
    {ENDPOINTS}, {_ITEMS}, {_single_source_cte("shortest_path")}, {distance_search_cte("reached")}"""


UNDIRECTED_TREE = f"""
    WITH RECURSIVE {_TEXT_GRAPH}, {_single_source_cte("single_bfs")}, {hop_search_cte("tree", "both_ways")}
    SELECT vertex, dist, parent FROM tree
"""

UNDIRECTED_FOREST = f"""
    WITH RECURSIVE {_TEXT_GRAPH},
    sources AS (SELECT 0 AS source, vertex FROM valid_items WHERE run_name = 'multi_bfs'),
    {hop_search_cte("forest", "both_ways")}
    SELECT vertex, dist, parent FROM forest
"""

DIRECTED_TREE = f"""
    WITH RECURSIVE {_TEXT_GRAPH}, {_single_source_cte("single_bfs")}, {hop_search_cte("tree")}
    SELECT vertex, dist, coalesce(parent, vertex) AS parent FROM tree
"""

DIRECTED_TREES_BY_POSITION = f"""
    WITH RECURSIVE {_TEXT_GRAPH},
    sources AS (
        SELECT source_index, vertex AS source, vertex FROM valid_items WHERE run_name = 'multi_bfs'
    ),
    {hop_search_cte("trees")}
    SELECT source_index, source, t.vertex, dist, coalesce(parent, t.vertex) AS parent
    FROM trees t JOIN sources USING (source)
"""

SHORTEST_DISTANCES = f"""
    WITH RECURSIVE {_weighted_text_search_cte("true")}
    SELECT vertex, coalesce(distance, {INFINITY}) AS distance
    FROM ends FULL JOIN reached USING (vertex)
    WHERE EXISTS (FROM sources)
"""

SETTLE_LIMITED_DISTANCES = f"""
    WITH RECURSIVE {_weighted_text_search_cte("true")},
    settled AS (FROM reached WHERE isfinite(distance) ORDER BY distance, vertex LIMIT 40)
    SELECT vertex, min(distance) AS distance
    FROM (
        SELECT vertex, distance FROM settled
        UNION ALL SELECT vertex, 0 FROM sources
        UNION ALL SELECT dst, distance + weight FROM settled JOIN edges ON src = vertex
        UNION ALL SELECT vertex, {INFINITY} FROM ends WHERE EXISTS (FROM sources)
    )
    GROUP BY vertex
"""

DENSE_DISTANCES = f"""
    WITH RECURSIVE {_weighted_text_search_cte("least(src, dst) >= 0")},
    ids AS (SELECT unnest(range(coalesce(max(greatest(src, dst)), 0) + 1)) AS vertex FROM parsed)
    SELECT vertex, coalesce(distance, {INFINITY}) AS distance
    FROM ids FULL JOIN reached USING (vertex)
    WHERE EXISTS (FROM sources)
"""

RUN_SUMMARIES = f"""
    WITH RECURSIVE {_TEXT_GRAPH},
    sources AS (SELECT run_name AS source, vertex FROM valid_items),
    {hop_search_cte("forests", "both_ways")}
    SELECT run_name, source IS NOT NULL AS valid, n_sources, reached, max_dist, sum_dist
    FROM run_args
    LEFT JOIN (
        SELECT
            source,
            count(*) FILTER (dist = 0) AS n_sources,
            count(*) AS reached,
            max(dist) AS max_dist,
            sum(dist)::BIGINT AS sum_dist
        FROM forests GROUP BY source
    ) ON source = run_name
"""

RESUMED_FORESTS = f"""
    WITH RECURSIVE {LINK_EDGES}, {SAVED_TREES},
    grown(search_id, vertex, dist, parent, expands) USING KEY (search_id, vertex) AS (
        SELECT *, dist = max(dist) OVER (PARTITION BY search_id) FROM saved
        UNION ALL (
            SELECT f.search_id, e.dst, min(f.dist) + 1, min(e.src), true
            FROM grown f
            JOIN edges e ON e.src = f.vertex AND f.expands
            ANTI JOIN recurring.grown k ON k.search_id = f.search_id AND k.vertex = e.dst
            GROUP BY 1, 2
        )
    )
    SELECT search_id, vertex, dist, parent FROM grown
"""

_SAVED_SEEDS = "SELECT search_id, vertex, distance FROM saved"
_FINITE_CANDIDATE_EXPR = "CASE WHEN isfinite(f.distance) THEN f.distance + e.weight END"

RESUMED_DISTANCES = f"""
    WITH RECURSIVE {ROAD_EDGES}, {SAVED_DISTANCES},
    {min_propagation_cte("lowered", "edges", _SAVED_SEEDS, "distance", _FINITE_CANDIDATE_EXPR)}
    SELECT source AS search_id, vertex, distance FROM lowered
"""

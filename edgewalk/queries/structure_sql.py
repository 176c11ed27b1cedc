"""DuckDB reference queries for the exact analyses in :mod:`edgewalk.queries.structure`."""

from edgewalk.queries.shared_sql import (
    UNDIRECTED_EDGES,
    ENDPOINTS,
    LINK_EDGES,
    REVERSED,
    hop_search_cte,
    min_propagation_cte,
)

_GRAPH = f"{LINK_EDGES}, {UNDIRECTED_EDGES}, {REVERSED}, {ENDPOINTS}"
_VERTEX_ID_SEEDS = "SELECT 0, vertex, vertex FROM ends"
_COMPONENT_LABELS = min_propagation_cte(
    "labels", "both_ways", _VERTEX_ID_SEEDS, "component", "f.component"
)

# Find one component by forward-backward search from a pivot with high out-degree,
# then find the rest from the transitive closure of the remaining vertices.
_STRONG_LABELS = f"""
    sources AS (
        SELECT src AS source, src AS vertex FROM edges WHERE src IN (SELECT dst FROM edges)
        GROUP BY src ORDER BY count(*) DESC, src LIMIT 1
    ),
    {hop_search_cte("ahead")}, {hop_search_cte("behind", "reversed")},
    busy AS MATERIALIZED (SELECT vertex FROM ahead INTERSECT SELECT vertex FROM behind),
    others AS (SELECT vertex AS source, vertex FROM ends ANTI JOIN busy USING (vertex)),
    other_edges AS MATERIALIZED (
        FROM edges WHERE src NOT IN (FROM busy) AND dst NOT IN (FROM busy)
    ),
    {hop_search_cte("closure", "other_edges", "others")},
    labels AS MATERIALIZED (
        SELECT vertex, min(vertex) OVER () AS component FROM busy
        UNION ALL
        SELECT a.source, min(a.vertex)
        FROM closure a JOIN closure b ON b.source = a.vertex AND b.vertex = a.source
        GROUP BY 1
    )"""

_WITH_SIZES = """
    SELECT vertex, component, count(*) OVER (PARTITION BY component) AS component_size FROM labels
"""

CONNECTED_COMPONENTS = f"WITH RECURSIVE {_GRAPH}, {_COMPONENT_LABELS} {_WITH_SIZES}"

SPANNING_FOREST = f"""
    WITH RECURSIVE {_GRAPH}, {_COMPONENT_LABELS},
    sources AS (SELECT DISTINCT component AS source, component AS vertex FROM labels),
    {hop_search_cte("forest", "both_ways")}
    SELECT vertex, source AS root, dist, parent FROM forest
"""

STRONG_COMPONENTS = f"WITH RECURSIVE {_GRAPH}, {_STRONG_LABELS} {_WITH_SIZES}"

BOW_TIE_ZONES = f"""
    WITH RECURSIVE {_GRAPH}, {_STRONG_LABELS},
    core AS (
        SELECT component AS source, component AS vertex FROM labels
        GROUP BY component ORDER BY count(*) DESC, component LIMIT 1
    ),
    {hop_search_cte("outward", "edges", "core")},
    {hop_search_cte("inward", "reversed", "core")},
    {hop_search_cte("joined", "both_ways", "core")}
    SELECT
        vertex,
        CASE
            WHEN component IN (SELECT vertex FROM core) THEN 'core'
            WHEN vertex IN (SELECT vertex FROM inward) THEN 'in'
            WHEN vertex IN (SELECT vertex FROM outward) THEN 'out'
            WHEN vertex IN (SELECT vertex FROM joined) THEN 'attached'
            ELSE 'apart'
        END AS zone
    FROM labels
"""

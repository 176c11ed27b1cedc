"""Common table expressions (CTEs) shared by the DuckDB reference queries."""

from __future__ import annotations

INFINITY = "'Infinity'::DOUBLE"

LINK_EDGES = """
    edges AS MATERIALIZED (
        SELECT DISTINCT src, dst FROM links WHERE src IS NOT NULL AND dst IS NOT NULL
    )"""

ROAD_EDGES = """
    edges AS MATERIALIZED (
        SELECT src, dst, min(weight) AS weight FROM roads
        WHERE src IS NOT NULL AND dst IS NOT NULL AND isfinite(weight) AND weight >= 0
        GROUP BY ALL
    )"""

REVERSED = (
    "reversed AS MATERIALIZED (SELECT * REPLACE (dst AS src, src AS dst) FROM edges)"
)

UNDIRECTED_EDGES = """
    both_ways AS MATERIALIZED (
        FROM edges UNION SELECT * REPLACE (dst AS src, src AS dst) FROM edges
    )"""

ENDPOINTS = "ends AS (SELECT src AS vertex FROM edges UNION SELECT dst FROM edges)"


def parse_integer_sql(token: str) -> str:
    """Return SQL that parses ``token`` as a 64-bit integer, yielding null if it is invalid."""
    return f"if(regexp_full_match({token}, '[+-]?[0-9]+'), try_cast({token} AS BIGINT), NULL)"


def classified_lines_cte(table: str, weighted: bool) -> str:
    """Build the ``classified`` CTE with the status and parsed values of each line in ``table``."""
    number_pattern = (
        r"[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)(e[+-]?[0-9]+)?|nan|inf|infinity)"
    )
    return rf"""
    classified AS MATERIALIZED (
        SELECT
            file_name,
            line_no,
            {parse_integer_sql("t[1]")} AS src,
            {parse_integer_sql("t[2]")} AS dst,
            CASE
                WHEN len(t) = 2 THEN 1
                WHEN {weighted} AND regexp_full_match(t[3], '{number_pattern}', 'i')
                    THEN try_cast(t[3] AS DOUBLE)
            END AS weight,
            CASE
                WHEN len(t) = 0 OR starts_with(t[1], '#') THEN 'skipped'
                WHEN src IS NULL OR dst IS NULL OR weight IS NULL THEN 'malformed'
                ELSE 'edge'
            END AS status
        FROM (SELECT *, regexp_extract_all(line_text, '[^ \t\n\v\f\r]+') AS t FROM {table})
    )"""


def listed_sources_cte(list_name: str) -> str:
    """Build the ``sources`` CTE with each vertex in the named list as a separate source."""
    return f"""
    sources AS (
        SELECT DISTINCT vertex AS source, vertex FROM source_lists
        WHERE list_name = '{list_name}' AND vertex IS NOT NULL
    )"""


def min_source_cte(list_name: str) -> str:
    """Build the ``sources`` CTE with the smallest vertex id in the named list, if any."""
    return f"""
    sources AS (
        SELECT min(vertex) AS source, min(vertex) AS vertex FROM source_lists
        WHERE list_name = '{list_name}' HAVING count(vertex) > 0
    )"""


def hop_search_cte(name: str, edges: str = "edges", seeds: str = "sources") -> str:
    """Build the BFS CTE ``name(source, vertex, dist, parent)`` from ``seeds(source, vertex)``."""
    return f"""
    {name}_levels(source, vertex, dist) USING KEY (source, vertex) AS (
        SELECT source, vertex, 0::BIGINT FROM {seeds}
        UNION ALL (
            SELECT DISTINCT f.source, e.dst, f.dist + 1
            FROM {name}_levels f
            JOIN {edges} e ON e.src = f.vertex
            ANTI JOIN recurring.{name}_levels k ON k.source = f.source AND k.vertex = e.dst
        )
    ),
    {name} AS MATERIALIZED (
        SELECT source, vertex, dist, parent
        FROM {name}_levels
        LEFT JOIN (
            SELECT source, dst AS vertex, dist + 1 AS dist, min(src) AS parent
            FROM {name}_levels l JOIN {edges} ON src = l.vertex
            GROUP BY 1, 2, 3
        ) USING (source, vertex, dist)
    )"""


def min_propagation_cte(
    name: str, edges: str, seeds: str, column: str, candidate_expr: str
) -> str:
    """Build the CTE ``name(source, vertex, column)``, propagating minimums until convergence.

    ``candidate_expr`` is the value propagated from frontier row ``f`` along edge ``e``.
    The edge is skipped if it evaluates to null.
    """
    return f"""
    {name}(source, vertex, {column}) USING KEY (source, vertex) AS (
        ({seeds})
        UNION ALL (
            SELECT f.source, e.dst, min({candidate_expr})
            FROM {name} f
            JOIN {edges} e ON e.src = f.vertex
            LEFT JOIN recurring.{name} k ON k.source = f.source AND k.vertex = e.dst
            WHERE coalesce(({candidate_expr}) < k.{column}, ({candidate_expr}) IS NOT NULL)
            GROUP BY 1, 2
        )
    )"""


def distance_search_cte(name: str, edges: str = "edges") -> str:
    """Build the CTE ``name(source, vertex, distance)`` for vertices reachable from ``sources``."""
    seeds = "SELECT source, vertex, 0::DOUBLE FROM sources"
    return min_propagation_cte(name, edges, seeds, "distance", "f.distance + e.weight")

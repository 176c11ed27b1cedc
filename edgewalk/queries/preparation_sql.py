"""DuckDB reference queries for :mod:`edgewalk.queries.preparation`."""

from edgewalk.queries.shared_sql import (
    UNDIRECTED_EDGES,
    ENDPOINTS,
    LINK_EDGES,
    classified_lines_cte,
)

IMPORTED_LINES = f"""
    WITH {classified_lines_cte("edge_lines", False)}
    SELECT
        file_name, line_no, status,
        if(status = 'edge', src, NULL) AS src,
        if(status = 'edge', dst, NULL) AS dst
    FROM classified WHERE status <> 'skipped'
"""

IMPORTED_WEIGHTED_LINES = f"""
    WITH {classified_lines_cte("weighted_lines", True)}
    SELECT
        file_name, line_no, status,
        if(status = 'edge', src, NULL) AS src,
        if(status = 'edge', dst, NULL) AS dst,
        if(status = 'edge', weight, NULL) AS weight
    FROM classified WHERE status <> 'skipped'
"""

_FILE_SUMMARY = """
    SELECT
        file_name,
        count(*) FILTER (status = 'edge') AS n_edges,
        count(*) FILTER (status = 'skipped') AS n_skipped,
        count(*) FILTER (status = 'malformed') AS n_malformed,
        min(line_no) FILTER (status = 'malformed') AS first_bad_line,
        n_malformed = 0 AS loadable
    FROM classified GROUP BY file_name
"""

FILE_CHECKS = f"WITH {classified_lines_cte('edge_lines', False)} {_FILE_SUMMARY}"

WEIGHTED_FILE_CHECKS = (
    f"WITH {classified_lines_cte('weighted_lines', True)} {_FILE_SUMMARY}"
)

COMPACT_EDGES = f"""
    WITH {LINK_EDGES}, {ENDPOINTS},
    ids AS (SELECT vertex, row_number() OVER (ORDER BY vertex) - 1 AS id FROM ends)
    SELECT src, dst, s.id AS new_src, d.id AS new_dst, s.id || ' ' || d.id AS line_text
    FROM edges JOIN ids s ON s.vertex = src JOIN ids d ON d.vertex = dst
"""

NONNEGATIVE_EDGES = """
    SELECT src, dst, weight FROM roads
    WHERE src IS NOT NULL AND dst IS NOT NULL AND weight >= 0 AND NOT isnan(weight)
"""

REVERSED_EDGES = """
    SELECT r.dst AS src, r.src AS dst, weight FROM roads r
    WHERE r.src IS NOT NULL AND r.dst IS NOT NULL
"""

LIGHTEST_EDGES = f"""
    SELECT src, dst, min(weight) AS weight, count(*) AS n_rows
    FROM ({NONNEGATIVE_EDGES}) GROUP BY src, dst
"""

SYMMETRIC_EDGES = (
    f"WITH {LINK_EDGES}, {UNDIRECTED_EDGES} SELECT src, dst FROM both_ways"
)

VERTEX_DEGREES = f"""
    WITH {LINK_EDGES}, {UNDIRECTED_EDGES}, {ENDPOINTS}
    SELECT
        vertex,
        (SELECT count(*) FROM edges WHERE src = vertex) AS out_degree,
        (SELECT count(*) FROM edges WHERE dst = vertex) AS in_degree,
        (SELECT count(*) FROM both_ways WHERE src = vertex) AS degree
    FROM ends
"""

ID_USAGE = f"""
    WITH {classified_lines_cte("weighted_lines", True)},
    edges AS (FROM classified WHERE status = 'edge' AND least(src, dst) >= 0), {ENDPOINTS}
    SELECT vertex, vertex IN (FROM ends) AS has_edge
    FROM (SELECT unnest(range(coalesce(max(vertex), 0) + 1)) AS vertex FROM ends)
"""

GRAPH_SIZE = f"""
    WITH {LINK_EDGES}, {UNDIRECTED_EDGES}, {ENDPOINTS}
    SELECT
        (SELECT count(*) FROM edges) AS num_edges,
        (SELECT count(*) FROM both_ways) AS num_symmetric_edges,
        count(*) AS num_vertices,
        max(vertex) AS max_vertex
    FROM ends
"""

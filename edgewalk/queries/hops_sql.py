"""DuckDB reference queries for :mod:`edgewalk.queries.hops`."""

from edgewalk.queries.shared_sql import (
    UNDIRECTED_EDGES,
    ENDPOINTS,
    LINK_EDGES,
    REVERSED,
    hop_search_cte,
    min_propagation_cte,
    listed_sources_cte,
    min_source_cte,
)

_FROM_START = f"{LINK_EDGES}, {UNDIRECTED_EDGES}, {min_source_cte('start')}"
_FROM_LANDMARKS = (
    f"{LINK_EDGES}, {listed_sources_cte('landmarks')}, {hop_search_cte('tree')}"
)

_PATH_COUNTS = """
    tight AS MATERIALIZED (
        SELECT u.source, src, dst
        FROM edges
        JOIN tree u ON u.vertex = src
        SEMI JOIN tree v ON v.vertex = dst AND v.source = u.source AND v.dist = u.dist + 1
    ),
    counted(source, vertex, dist, n_parents, n_paths) AS (
        SELECT source, vertex, 0::BIGINT, 0::BIGINT, 1::DOUBLE FROM sources
        UNION ALL (
            SELECT c.source, dst, dist + 1, count(*), sum(n_paths)
            FROM counted c JOIN tight t ON t.source = c.source AND src = c.vertex
            GROUP BY 1, 2, 3
        )
    )"""

NEAREST_BY_HOPS = f"""
    WITH RECURSIVE {_FROM_START}, {hop_search_cte("tree", "both_ways")}
    SELECT vertex, dist, parent FROM tree ORDER BY dist, vertex LIMIT 20
"""

DIRECTED_FOREST = f"""
    WITH RECURSIVE {LINK_EDGES}, {listed_sources_cte("watch")},
    {hop_search_cte("forest", seeds="(SELECT 0 AS source, vertex FROM sources)")},
    rooted(vertex, root) AS (
        SELECT vertex, vertex FROM sources
        UNION ALL SELECT f.vertex, root FROM rooted r JOIN forest f ON f.parent = r.vertex
    )
    SELECT vertex, dist, parent, root FROM forest JOIN rooted USING (vertex)
"""

UNDIRECTED_TREES = f"""
    WITH RECURSIVE {LINK_EDGES}, {UNDIRECTED_EDGES}, {listed_sources_cte("watch")}, {hop_search_cte("trees", "both_ways")}
    SELECT * FROM trees
"""

NEAREST_LABELLED = f"""
    WITH RECURSIVE {LINK_EDGES}, {UNDIRECTED_EDGES},
    sources AS (SELECT 0 AS source, vertex, topic FROM vertex_topics WHERE topic IS NOT NULL),
    {hop_search_cte("forest", "both_ways")},
    owned(vertex, dist, nearest) AS (
        SELECT vertex, 0::BIGINT, vertex FROM sources
        UNION ALL (
            SELECT f.vertex, f.dist, min(nearest)
            FROM owned o
            JOIN both_ways ON src = o.vertex
            JOIN forest f ON f.vertex = dst AND f.dist = o.dist + 1
            GROUP BY 1, 2
        )
    )
    SELECT o.*, topic FROM owned o JOIN sources s ON s.vertex = nearest
"""

LEVEL_PROFILES = f"""
    WITH RECURSIVE {_FROM_LANDMARKS}
    SELECT
        source, dist,
        count(DISTINCT vertex) AS n_vertices,
        (sum(count(DISTINCT vertex)) OVER (PARTITION BY source ORDER BY dist))::BIGINT AS reached,
        count(dst) AS out_edges
    FROM tree LEFT JOIN edges ON src = vertex
    GROUP BY source, dist
"""

FEWEST_HOP_PATHS = f"""
    WITH RECURSIVE {_FROM_START}, {hop_search_cte("tree")},
    paths(vertex, dist, path) AS (
        SELECT vertex, 0::BIGINT, [vertex] FROM sources
        UNION ALL
        SELECT t.vertex, t.dist, list_append(path, t.vertex)
        FROM paths p JOIN tree t ON t.parent = p.vertex
    )
    SELECT * FROM paths
"""

SUBTREE_SIZES = f"""
    WITH RECURSIVE {_FROM_START}, {hop_search_cte("tree", "both_ways")},
    climbed(vertex, steps) AS (
        SELECT vertex, 0::BIGINT FROM tree
        UNION ALL
        SELECT parent, steps + 1 FROM climbed JOIN tree USING (vertex) WHERE parent IS NOT NULL
    )
    SELECT
        vertex,
        count(*) FILTER (steps = 1) AS n_children,
        count(*) AS subtree_size,
        max(steps) AS height
    FROM climbed GROUP BY vertex
"""

BLOCKING_IMPACT = f"""
    WITH RECURSIVE {_FROM_START},
    blocked AS (SELECT vertex FROM source_lists WHERE list_name = 'blocked' AND vertex IS NOT NULL),
    open_edges AS MATERIALIZED (
        FROM edges WHERE src NOT IN (FROM blocked) AND dst NOT IN (FROM blocked)
    ),
    {hop_search_cte("earlier")}, {hop_search_cte("later", "open_edges")}
    SELECT vertex, earlier.dist AS dist_before, later.dist AS dist_after
    FROM earlier LEFT JOIN later USING (vertex)
    WHERE vertex NOT IN (FROM blocked) AND (later.dist IS NULL OR later.dist > earlier.dist)
"""

DIRECTION_COMPARISON = f"""
    WITH RECURSIVE {_FROM_START}, {REVERSED},
    {hop_search_cte("either", "both_ways")}, {hop_search_cte("ahead")}, {hop_search_cte("behind", "reversed")}
    SELECT vertex, either.dist AS undirected_dist, ahead.dist AS out_dist, behind.dist AS in_dist
    FROM either LEFT JOIN ahead USING (vertex) LEFT JOIN behind USING (vertex)
"""

CONNECTING_EDGES = f"""
    WITH RECURSIVE {_FROM_LANDMARKS}, {REVERSED}, {hop_search_cte("back", "reversed")},
    pairs AS MATERIALIZED (
        SELECT source, vertex AS target, dist FROM tree
        WHERE dist > 0 AND vertex IN (SELECT vertex FROM sources)
    ),
    on_path AS MATERIALIZED (
        SELECT p.*, t.vertex, t.dist AS step
        FROM pairs p
        JOIN tree t ON t.source = p.source
        JOIN back b ON b.source = p.target AND b.vertex = t.vertex AND t.dist + b.dist = p.dist
    )
    SELECT u.source, u.target, src, dst, v.step, v.dist
    FROM on_path u
    JOIN edges ON src = u.vertex
    JOIN on_path v
        ON v.source = u.source AND v.target = u.target AND v.vertex = dst AND v.step = u.step + 1
"""

SUPPLIER_PART_TREE = f"""
    WITH RECURSIVE edges AS MATERIALIZED (
        SELECT DISTINCT 2 * l_suppkey::HUGEINT AS src, 2 * l_partkey::HUGEINT + 1 AS dst
        FROM lineitem WHERE l_suppkey IS NOT NULL AND l_partkey IS NOT NULL
    ),
    sources AS (SELECT 0 AS source, min(src) AS vertex FROM edges HAVING count(*) > 0),
    {UNDIRECTED_EDGES}, {hop_search_cte("tree", "both_ways")}
    SELECT
        if(dist % 2 = 0, 'supplier', 'part') AS kind,
        ((t.vertex - dist % 2) // 2)::BIGINT AS vertex,
        dist,
        ((t.parent - (dist + 1) % 2) // 2)::BIGINT AS parent
    FROM tree t
"""

PATH_COUNTS = f"""
    WITH RECURSIVE {_FROM_START}, {hop_search_cte("tree")}, {_PATH_COUNTS}
    SELECT vertex, dist, n_parents, n_paths FROM counted
"""

CLOSENESS = f"""
    WITH RECURSIVE {_FROM_LANDMARKS}
    SELECT
        source,
        count(*) - 1 AS n_others,
        max(dist) AS eccentricity,
        if(n_others = 0, 0, n_others / sum(dist)) AS closeness,
        coalesce(fsum(1 / dist) FILTER (dist > 0), 0) AS harmonic
    FROM tree GROUP BY source
"""

BETWEENNESS = f"""
    WITH RECURSIVE {_FROM_LANDMARKS}, {_PATH_COUNTS}, {ENDPOINTS},
    passed_up(source, vertex, share, is_inner) AS (
        SELECT source, vertex, 1 / n_paths, false FROM counted
        UNION ALL (
            SELECT p.source, src, sum(share), true
            FROM passed_up p JOIN tight t ON t.source = p.source AND dst = p.vertex
            GROUP BY 1, 2
        )
    )
    SELECT vertex, coalesce(sum(share * n_paths), 0) AS betweenness
    FROM ends
    LEFT JOIN (
        FROM passed_up JOIN counted USING (source, vertex) WHERE is_inner AND vertex <> source
    ) USING (vertex)
    GROUP BY vertex
"""

SHORTEST_CYCLES = f"""
    WITH RECURSIVE {LINK_EDGES}, {listed_sources_cte("watch")}, {hop_search_cte("tree")}
    SELECT source, cycle_length, last_vertex
    FROM sources
    LEFT JOIN (
        SELECT DISTINCT ON (source) source, dist + 1 AS cycle_length, src AS last_vertex
        FROM tree JOIN edges ON src = vertex AND dst = source AND src <> dst
        ORDER BY dist, src
    ) USING (source)
"""

_ARRIVAL_SEEDS = "SELECT source, vertex, '-infinity'::TIMESTAMP FROM sources"
_ARRIVAL_TIME_EXPR = "CASE WHEN e.seen_at >= f.arrived_at THEN e.seen_at END"

EARLIEST_ARRIVALS = f"""
    WITH RECURSIVE {min_source_cte("start")},
    moves AS MATERIALIZED (FROM links WHERE dst IS NOT NULL),
    {min_propagation_cte("arrivals", "moves", _ARRIVAL_SEEDS, "arrived_at", _ARRIVAL_TIME_EXPR)}
    SELECT vertex, arrived_at FROM arrivals WHERE vertex <> source
"""

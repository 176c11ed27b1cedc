"""Brute-force DuckDB implementations of the reports that can be expressed in SQL."""

TOP_INNER_PRODUCTS = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS steps
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), scores AS (
    SELECT asked.vec_id AS query_id, held.vec_id,
        list_inner_product(asked.steps, held.steps)::BIGINT AS score
    FROM vectors AS asked JOIN vectors AS held ON asked.vec_id <> held.vec_id
    WHERE asked.vec_id % 50 = 0
)
SELECT query_id, (row_number() OVER best_first)::INT AS rank, vec_id, score
FROM scores
WINDOW best_first AS (PARTITION BY query_id ORDER BY score DESC, vec_id)
QUALIFY rank <= 5
"""


def _words(table: str, key: str, pattern: str) -> str:
    lowercased = (
        "translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
    )
    words = f"regexp_extract_all(coalesce({lowercased}, ''), '{pattern}')"
    return f"SELECT {key}, {words} AS words FROM {table}"


def _ngrams_sql(table: str, key: str, size: int) -> str:
    """Build SQL for the n-gram of up to ``size`` words starting at each position of each text."""
    return f"""
    SELECT {key}, place, n_words, list(word) OVER (
        PARTITION BY {key} ORDER BY place ROWS BETWEEN CURRENT ROW AND {size - 1} FOLLOWING
    ) AS run
    FROM (
        SELECT {key}, len(words) AS n_words, unnest(words) AS word,
            generate_subscripts(words, 1) AS place
        FROM {table}
    )"""


_NON_WHITESPACE = r"[^\x20\x09-\x0D]+"
_ALPHANUMERIC = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

NEAR_DUPLICATE_GROUPS = f"""
WITH RECURSIVE worded AS ({_words("documents", "doc_id", _NON_WHITESPACE)}),
shingles AS (
    SELECT DISTINCT doc_id, array_to_string(run, ' ') AS shingle
    FROM ({_ngrams_sql("worded", "doc_id", 5)})
    WHERE len(run) = least(n_words, 5)
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles
    FROM documents LEFT JOIN shingles USING (doc_id)
    GROUP BY doc_id
), sharing AS (
    SELECT one.doc_id AS src, other.doc_id AS dst, count(*) AS shared
    FROM shingles AS one JOIN shingles AS other USING (shingle)
    GROUP BY ALL
), links AS (
    SELECT src, dst
    FROM sharing JOIN sizes AS one ON one.doc_id = src JOIN sizes AS other ON other.doc_id = dst
    WHERE 100 * shared >= 75 * (one.n_shingles + other.n_shingles - shared)
), reach(doc_id, reached) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT doc_id, dst FROM reach JOIN links ON src = reached
)
SELECT doc_id, n_shingles, min(reached) AS component_id, doc_id = min(reached) AS kept
FROM sizes JOIN reach USING (doc_id)
GROUP BY doc_id, n_shingles
"""

CONTAMINATION_REPORT = f"""
WITH worded AS ({_words("documents", "doc_id", _ALPHANUMERIC)}),
items AS (
    SELECT *, row_number() OVER () AS item FROM ({_words("benchmark", "item_id", _ALPHANUMERIC)})
), item_windows AS (
    SELECT item_id, run
    FROM ({_ngrams_sql("items", "item", 13)}) JOIN items USING (item)
    WHERE len(run) = least(n_words, 13)
), doc_windows AS (
    SELECT doc_id, place, run[:size] AS run
    FROM ({_ngrams_sql("worded", "doc_id", 13)})
    JOIN (SELECT DISTINCT len(run) AS size FROM item_windows) ON size <= len(run)
), hit_words AS (
    SELECT doc_id, item_id::VARCHAR AS item_id, unnest(range(place, place + len(run))) AS hit
    FROM doc_windows JOIN item_windows USING (run)
)
SELECT doc_id, n_words, count(DISTINCT hit) AS n_hit, count(DISTINCT item_id) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item_id, ',' ORDER BY item_id), '')) AS items_sha256,
    n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM (SELECT doc_id, len(words) AS n_words FROM worded) LEFT JOIN hit_words USING (doc_id)
GROUP BY doc_id, n_words
"""

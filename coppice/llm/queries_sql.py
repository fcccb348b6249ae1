"""DuckDB equivalents of the corpus jobs that can be expressed in SQL."""

EXACT_DUPLICATES = r"""
WITH digests AS (
    SELECT doc_id, sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g')) AS text_sha256
    FROM documents
)
SELECT doc_id, min(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = min(doc_id) OVER same AS kept, text_sha256
FROM digests
WINDOW same AS (PARTITION BY text_sha256)
"""


def _connected_components_sql(nodes: str) -> str:
    """Build CTEs where ``classes`` lists each id in ``nodes``, its component's minimum id and its ``links`` degree."""
    return f"""
reached AS (
    SELECT id, id AS other FROM {nodes} UNION SELECT r.id, links.other FROM reached r JOIN links ON links.id = r.other),
classes AS (
    SELECT id, least, coalesce(n, 0) AS n_links FROM (SELECT id, min(other) AS least FROM reached GROUP BY id)
    LEFT JOIN (SELECT id, count(*) AS n FROM links GROUP BY id) USING (id))"""


NEAR_DUPLICATES = rf"""
WITH RECURSIVE texts AS (
    SELECT doc_id AS id, regexp_extract_all(lower(coalesce(text, '')), '[^\x20\x09-\x0D]+') AS words FROM documents),
grams AS MATERIALIZED (
    SELECT id, len(own) AS size, unnest(own) AS gram FROM (
        SELECT id, list_distinct(
            [array_to_string(words[i : i + 4], ' ') FOR i IN generate_series(1, greatest(len(words) - 4, 1))]) AS own
        FROM texts)),
links AS MATERIALIZED (
    SELECT a.id, b.id AS other FROM grams a JOIN grams b ON a.gram = b.gram AND a.id != b.id
    GROUP BY a.id, b.id, a.size, b.size HAVING 5 * count(*) >= 4 * (a.size + b.size - count(*))),
{_connected_components_sql("texts")}
SELECT id AS doc_id, least AS class_id, n_links, id = least AS kept FROM classes
"""

NEAR_DUPLICATE_VECTORS = f"""
WITH RECURSIVE vectors AS (SELECT vec_id AS id, label, embedding::DOUBLE[] AS v FROM embeddings),
usable AS MATERIALIZED (
    FROM vectors WHERE len([x FOR x IN v IF isfinite(x)]) = len(v) AND len([x FOR x IN v IF x != 0]) > 0),
links AS MATERIALIZED (
    SELECT a.id, b.id AS other FROM usable a JOIN usable b ON a.label = b.label AND len(a.v) = len(b.v)
    WHERE a.id != b.id AND list_cosine_similarity(a.v, b.v) >= 0.98),
{_connected_components_sql("vectors")}
SELECT id AS vec_id, n_links, least AS component_id, id = least AS kept FROM classes
"""

"""DuckDB reference queries for the two duplicate searches. They compare all pairs, so only suit small tables."""

# Connected components: label each ``id`` in ``items`` with the smallest ID reachable via the symmetric ``links``.
_COMPONENTS_CTE = """
reached(id, other) AS (
    SELECT id, id FROM items
    UNION
    SELECT reached.id, links.other FROM reached JOIN links ON links.id = reached.other
), components AS (
    SELECT id, min(other) AS component_id FROM reached GROUP BY id
)"""

EMBEDDING_GROUPS = f"""
WITH RECURSIVE items AS (
    SELECT vec_id AS id, embedding::DOUBLE[] AS vector FROM embeddings
), usable AS MATERIALIZED (
    SELECT * FROM items
    WHERE len([x FOR x IN vector IF isfinite(x)]) = len(vector) AND len([x FOR x IN vector IF x <> 0]) > 0
), links AS MATERIALIZED (
    SELECT a.id, b.id AS other FROM usable a JOIN usable b ON len(a.vector) = len(b.vector) AND a.id <> b.id
    WHERE list_cosine_similarity(a.vector, b.vector) >= 0.95
), {_COMPONENTS_CTE}
SELECT id AS vec_id, (SELECT count(*) FROM links WHERE links.id = components.id) AS n_links,
       component_id, id = component_id AS kept
FROM components
"""

DOCUMENT_GROUPS = rf"""
WITH RECURSIVE texts AS (
    SELECT doc_id AS id,
           translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS lowered,
           regexp_extract_all(lowered, '[^\x20\x09-\x0D]+') AS words
    FROM documents
), placed AS (
    SELECT id, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), shingles AS MATERIALIZED (
    SELECT DISTINCT id, concat_ws(' ', word, lead(word) OVER w, lead(word, 2) OVER w, lead(word, 3) OVER w) AS shingle
    FROM placed
    WINDOW w AS (PARTITION BY id ORDER BY place)
    QUALIFY place <= greatest(n_words - 3, 1)
), items AS MATERIALIZED (
    SELECT id, count(shingle) AS n_shingles FROM texts LEFT JOIN shingles USING (id) GROUP BY id
), pairs AS (
    SELECT a.id, b.id AS other, count(*) AS shared
    FROM shingles a JOIN shingles b ON a.shingle = b.shingle AND a.id <> b.id
    GROUP BY a.id, b.id
), links AS MATERIALIZED (
    SELECT pairs.id, other FROM pairs JOIN items a ON a.id = pairs.id JOIN items b ON b.id = other
    WHERE 100 * shared >= 80 * (a.n_shingles + b.n_shingles - shared)
), {_COMPONENTS_CTE}
SELECT id AS doc_id, n_shingles, component_id, id = component_id AS kept FROM items JOIN components USING (id)
"""

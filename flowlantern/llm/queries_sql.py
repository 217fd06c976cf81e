"""DuckDB SQL that states the results of some corpus queries by brute force. The tests compare the two."""

NEAR_DUPLICATE_GROUPS = r"""
WITH RECURSIVE
split AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
),
shingles AS (
    SELECT DISTINCT doc_id, array_to_string(words[place:place + 4], ' ') AS shingle
    FROM (SELECT *, unnest(range(1, greatest(len(words) - 4, 1) + 1)) AS place FROM split WHERE len(words) > 0)
),
sizes AS (SELECT doc_id, count(*) AS size FROM shingles GROUP BY doc_id),
overlapping AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS common
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
),
links AS (
    SELECT one, other FROM overlapping JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * common >= 80 * (a.size + b.size - common)
),
reached(doc_id, other) AS (
    SELECT one, other FROM links
    UNION
    SELECT doc_id, links.other FROM reached JOIN links ON links.one = reached.other
)
SELECT doc_id, coalesce(size, 0) AS n_shingles,
    coalesce((SELECT min(other) FROM reached WHERE reached.doc_id = documents.doc_id), doc_id) AS component_id,
    (SELECT count(*) FROM links WHERE one = doc_id AND other <> one) AS n_links
FROM documents LEFT JOIN sizes USING (doc_id)
"""

BEST_INNER_PRODUCTS = """
WITH vectors AS (
    SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS vector FROM embeddings
    WHERE len([x FOR x IN embedding IF x IS NULL OR NOT isfinite(x)]) = 0
),
scored AS (
    SELECT asked.vec_id AS query_id, found.vec_id, list_inner_product(asked.vector, found.vector)::BIGINT AS score
    FROM vectors asked JOIN vectors found ON asked.vec_id <> found.vec_id
    WHERE asked.vec_id % 50 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INTEGER AS rank, vec_id, score
FROM scored QUALIFY rank <= 5
"""

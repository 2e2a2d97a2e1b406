"""DuckDB reference queries that tests use to verify the exactly computed output columns."""

PAGE_RECORDS_SQL = """
WITH hashed AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes,
           unhex(sha1(coalesce(html, '')))::BIT::VARCHAR AS bits,
           min(page_id) OVER (PARTITION BY coalesce(html, '')) AS original
    FROM pages
)
SELECT page_id, payload_bytes,
       array_to_string([
           'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[('0b' || substr(bits, n, 5))::INT + 1]
           FOR n IN range(1, 160, 5)
       ], '') AS payload_digest,
       if(page_id = original, 'response', 'revisit') AS record_type,
       nullif(original, page_id) AS refers_to
FROM hashed
"""

LICENSE_NAME_PLACES_SQL = r"""
WITH split AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents
),
places AS (
    SELECT doc_id, n - 1 AS place, CASE
        WHEN words[n:n + 3] = ['gnu', 'general', 'public', 'license'] THEN 'gpl'
        WHEN words[n:n + 1] = ['apache', 'license'] THEN 'apache'
        WHEN words[n:n + 1] = ['cc', 'by'] THEN 'cc-by'
        WHEN words[n:n + 1] = ['mit', 'license'] THEN 'mit' END AS label
    FROM (
        SELECT *, unnest([n FOR word, n IN words IF word IN ('gnu', 'apache', 'cc', 'mit')]) AS n
        FROM split
    )
)
SELECT doc_id, len(words) AS n_words, count(place) AS n_base,
       min(place) AS first_word, max(place) AS last_word,
       coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM split LEFT JOIN (FROM places WHERE label IS NOT NULL) USING (doc_id)
GROUP BY ALL
"""

SHINGLE_COMPONENTS_SQL = r"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
numbered AS (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS n FROM split),
shingles AS (
    SELECT DISTINCT doc_id, concat_ws(' ', word, lead(word, 1) OVER text, lead(word, 2) OVER text,
                                      lead(word, 3) OVER text, lead(word, 4) OVER text) AS shingle
    FROM numbered
    WINDOW text AS (PARTITION BY doc_id ORDER BY n)
    QUALIFY n = 0 OR lead(word, 4) OVER text IS NOT NULL
),
sizes AS (
    SELECT doc_id, count(shingle) AS size FROM split LEFT JOIN shingles USING (doc_id) GROUP BY ALL
),
links AS (
    SELECT one, other
    FROM (
        SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS shared
        FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
    )
    JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * shared >= 75 * (a.size + b.size - shared)
),
reached AS (
    SELECT doc_id, doc_id AS found FROM sizes
    UNION
    SELECT doc_id, other FROM reached JOIN links ON found = one
)
SELECT doc_id, size AS n_shingles, min(found) AS component_id
FROM reached JOIN sizes USING (doc_id)
GROUP BY ALL
"""

COSINE_COMPONENTS_SQL = """
WITH RECURSIVE usable AS MATERIALIZED (
    SELECT vec_id, embedding::DOUBLE[] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
      AND len([x FOR x IN embedding IF x != 0]) > 0
),
links AS (
    SELECT a.vec_id AS one, b.vec_id AS other
    FROM usable a JOIN usable b
      ON a.vec_id != b.vec_id AND list_cosine_similarity(a.vector, b.vector) >= 0.95
),
reached AS (
    SELECT vec_id, vec_id AS found FROM embeddings
    UNION
    SELECT vec_id, other FROM reached JOIN links ON found = one
)
SELECT vec_id, (SELECT count(*) FROM links WHERE one = vec_id) AS n_links,
       min(found) AS component_id, vec_id = min(found) AS kept
FROM reached
GROUP BY vec_id
"""

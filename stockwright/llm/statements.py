"""Brute-force DuckDB reference SQL for the corpus queries, run on views of small tables."""

NEAR_DUPLICATE_GROUPS = r"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), places AS (
    SELECT DISTINCT doc_id, len(words) AS n, unnest(range(len(words))) AS start,
        unnest(words) AS word
    FROM split
), sets AS (
    SELECT DISTINCT doc_id, concat_ws(' ', word, lead(word, 1) OVER w, lead(word, 2) OVER w,
        lead(word, 3) OVER w, lead(word, 4) OVER w) AS shingle
    FROM places WINDOW w AS (PARTITION BY doc_id ORDER BY start)
    QUALIFY start = 0 OR start + 5 <= n
), postings AS MATERIALIZED (
    SELECT doc_id, count(*) OVER (PARTITION BY doc_id) AS size, shingle FROM sets
), links AS MATERIALIZED (
    SELECT a.doc_id AS one, b.doc_id AS other
    FROM postings a JOIN postings b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 75 * (a.size + b.size - count(*))
), reach(doc_id, reached) AS (
    SELECT doc_id, doc_id FROM split
    UNION
    SELECT other, reached FROM reach JOIN links ON doc_id = one WHERE reached < other
)
SELECT doc_id, coalesce(size, 0) AS n_shingles, component_id, doc_id = component_id AS kept
FROM split JOIN (SELECT doc_id, min(reached) AS component_id FROM reach GROUP BY 1) USING (doc_id)
LEFT JOIN (SELECT DISTINCT doc_id, size FROM postings) USING (doc_id)
"""

TEXT_MEASURES = r"""
WITH split AS (
    SELECT doc_id, coalesce(text, '') AS body,
        regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
        [l FOR l IN string_split(body, chr(10)) IF regexp_matches(l, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), places AS (
    SELECT DISTINCT doc_id, unnest(range(len(words))) AS start, unnest(words) AS word FROM split
), windows AS (
    SELECT doc_id, start, word || ' ' || lead(word) OVER w || ' ' || lead(word, 2) OVER w AS triple
    FROM places WINDOW w AS (PARTITION BY doc_id ORDER BY start)
    QUALIFY triple IS NOT NULL
), repeats AS (
    SELECT doc_id, count(DISTINCT start + step) AS covered
    FROM (FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, triple) > 1), range(3) t(step)
    GROUP BY doc_id
)
SELECT doc_id, len(words)::BIGINT AS n_words,
    coalesce(length(array_to_string(words, '')), 0)::BIGINT AS word_chars,
    len(regexp_extract_all(body, '[#*$%&|<>]'))::BIGINT AS n_symbols,
    (len(lines) - len(list_distinct(lines)))::BIGINT AS n_dup_lines,
    coalesce(covered, 0)::BIGINT AS n_repeat_words,
    n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM split LEFT JOIN repeats USING (doc_id)
"""

ARCHIVED_PAGES = """
WITH measured AS (
    SELECT page_id, strlen(coalesce(html, ''))::BIGINT AS payload_bytes,
        sha256(coalesce(html, '')) AS payload_digest
    FROM pages
), referred AS (
    SELECT *, CASE WHEN payload_bytes >= 100
        THEN nullif(min(page_id) OVER (PARTITION BY payload_digest), page_id) END AS refers_to
    FROM measured
)
SELECT page_id, payload_bytes, payload_digest,
    CASE WHEN refers_to IS NULL THEN 'response' ELSE 'revisit' END AS record_type, refers_to
FROM referred
"""

LICENSE_PHRASES = r"""
WITH split AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents
), numbered AS (
    SELECT DISTINCT doc_id, unnest(range(len(words))) AS start, unnest(words) AS word FROM split
), starts AS (
    SELECT doc_id, start, [word, lead(word) OVER w, lead(word, 2) OVER w] AS ahead,
        CASE WHEN ahead[1:2] = ['cc', 'by'] THEN 'cc-by'
            WHEN ahead = ['general', 'public', 'license'] THEN 'gpl'
            WHEN ahead = ['all', 'rights', 'reserved'] THEN 'reserved' END AS name
    FROM numbered WINDOW w AS (PARTITION BY doc_id ORDER BY start)
), places AS (
    SELECT doc_id, count(*) AS n_base, min(start) AS first_word, max(start) AS last_word,
        string_agg(DISTINCT name, ',' ORDER BY name) AS base_labels
    FROM starts WHERE name IS NOT NULL GROUP BY doc_id
)
SELECT doc_id, len(words)::BIGINT AS n_words, coalesce(n_base, 0) AS n_base, first_word, last_word,
    coalesce(base_labels, '') AS base_labels
FROM split LEFT JOIN places USING (doc_id)
"""

SIMILAR_VECTOR_GROUPS = """
WITH RECURSIVE usable AS MATERIALIZED (
    SELECT row_number() OVER () AS row_id, vec_id, embedding::DOUBLE[] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
        AND len([x FOR x IN embedding IF x <> 0]) > 0
), links AS MATERIALIZED (
    SELECT a.row_id, a.vec_id AS one, b.vec_id AS other
    FROM usable a JOIN usable b
        ON a.row_id <> b.row_id AND list_cosine_similarity(a.vector, b.vector) >= 0.9
), reach(vec_id, reached) AS (
    SELECT vec_id, vec_id FROM embeddings
    UNION
    SELECT other, reached FROM reach JOIN links ON vec_id = one WHERE reached < other
)
SELECT vec_id, coalesce(n_links, 0) AS n_links, component_id, vec_id = component_id AS kept
FROM embeddings
JOIN (SELECT vec_id, min(reached) AS component_id FROM reach GROUP BY 1) USING (vec_id)
LEFT JOIN (SELECT DISTINCT one AS vec_id, count(*) AS n_links FROM links GROUP BY row_id, one)
    USING (vec_id)
"""

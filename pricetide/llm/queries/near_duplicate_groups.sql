-- The overlap of every two documents with a shingle in common, then the closure of the links.
WITH RECURSIVE docs AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), doc_words AS (
    SELECT doc_id, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM docs
), shingles AS (
    SELECT DISTINCT doc_id, string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS shingle
    FROM doc_words QUALIFY place = 1 OR place + 4 <= n_words
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles FROM docs LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), common AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS shared
    FROM shingles a JOIN shingles b USING (shingle) WHERE a.doc_id != b.doc_id GROUP BY ALL
), links AS (
    SELECT one, other
    FROM common JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * shared >= 80 * (a.n_shingles + b.n_shingles - shared)
), reachable(doc_id, reached) AS (
    SELECT doc_id, doc_id FROM docs
    UNION
    SELECT doc_id, other FROM reachable JOIN links ON reached = one
)
SELECT doc_id, n_shingles, component_id, count(*) OVER (PARTITION BY component_id) AS component_size,
    coalesce(n_links, 0) AS n_links
FROM sizes
JOIN (SELECT doc_id, min(reached) AS component_id FROM reachable GROUP BY doc_id) USING (doc_id)
LEFT JOIN (SELECT one AS doc_id, count(*) AS n_links FROM links GROUP BY one) USING (doc_id)

-- The components of documents that share 90% of their three-word shingles, by comparing all pairs
-- that share any. DuckDB.
WITH RECURSIVE split AS (
    SELECT doc_id,
           regexp_extract_all(
               translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x20\x09-\x0D]+'
           ) AS words
    FROM documents
),
shingles AS (
    SELECT DISTINCT doc_id,
           unnest([array_to_string(words[i:i + 2], ' ')
                   FOR i IN generate_series(1, greatest(len(words) - 2, 1))]) AS shingle
    FROM split
    WHERE len(words) > 0
),
sizes AS (
    SELECT doc_id, count(*) AS n_shingles FROM shingles GROUP BY doc_id
),
common AS (
    SELECT a.doc_id, b.doc_id AS other_id, count(*) AS n_common
    FROM shingles a JOIN shingles b USING (shingle)
    GROUP BY ALL
),
links AS (
    SELECT common.doc_id, other_id, n_common, a.n_shingles + b.n_shingles - n_common AS n_either
    FROM common JOIN sizes a USING (doc_id) JOIN sizes b ON b.doc_id = other_id
    WHERE 100 * n_common >= 90 * n_either
),
reached AS (
    SELECT doc_id, doc_id AS other_id FROM documents
    UNION
    SELECT reached.doc_id, links.other_id FROM reached JOIN links ON links.doc_id = reached.other_id
),
classes AS (
    SELECT doc_id, min(other_id) AS class_id FROM links WHERE n_common = n_either GROUP BY doc_id
)
SELECT doc_id, coalesce(n_shingles, 0) AS n_shingles, min(other_id) AS component_id,
       coalesce(class_id, doc_id) AS class_id
FROM reached LEFT JOIN sizes USING (doc_id) LEFT JOIN classes USING (doc_id)
GROUP BY ALL

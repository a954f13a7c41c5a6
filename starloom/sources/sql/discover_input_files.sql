-- The first file of each delivery for each keyword, and the number of candidates.
WITH listing AS (
    SELECT DISTINCT folder, file_name, unnest(['transactions', 'customers', 'articles']) AS keyword
    FROM landing_lines
),
tested AS (
    SELECT *, contains(lower(file_name), keyword)
              AND NOT contains(lower(file_name), 'sample_submission')
              AND (file_name LIKE '%.csv' OR file_name LIKE '%.parquet') AS is_match
    FROM listing
)
SELECT folder, keyword, min(file_name) FILTER (is_match) AS file_name,
       count(*) FILTER (is_match) AS n_matches
FROM tested
GROUP BY folder, keyword

-- The fact count against the lines of 2019, and the facts without an article.
WITH counts AS (
    SELECT (SELECT count(*) FROM raw_transactions WHERE year(t_dat) = 2019) AS source_rows,
           count(*) AS fact_rows, count(*) - count(article_id_nk) AS orphans
    FROM fact_sales LEFT JOIN dim_article USING (article_sk)
)
SELECT source_rows, fact_rows, fact_rows >= source_rows AS count_ok, orphans,
       CASE WHEN orphans > 0 THEN 'failed' WHEN count_ok THEN 'ok' ELSE 'warning' END AS status
FROM counts

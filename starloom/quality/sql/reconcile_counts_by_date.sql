-- Raw lines against stored facts for each date.
WITH counts AS (
    SELECT date_sk, count(*) FILTER (is_line) AS source_lines,
           count(*) FILTER (NOT is_line) AS loaded_facts
    FROM (
        SELECT strftime(t_dat, '%Y%m%d')::BIGINT AS date_sk, true AS is_line FROM raw_transactions
        UNION ALL SELECT date_sk, false FROM fact_sales
    )
    GROUP BY date_sk
)
SELECT *, source_lines - loaded_facts AS shortfall,
       CASE WHEN loaded_facts = 0 THEN 'not_loaded' WHEN source_lines = 0 THEN 'no_source'
            WHEN shortfall > 0 THEN 'short' ELSE 'ok' END AS status
FROM counts

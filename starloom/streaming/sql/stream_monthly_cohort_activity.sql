-- Active customers, lines and revenue of all lines by month and generation.
WITH lines AS (
    SELECT t_dat, customer_id, sales_channel_id,
           strftime(t_dat, '%Y%m%d')::BIGINT AS date_sk,
           lpad(article_id, greatest(length(article_id), 10)::INT, '0') AS article_id,
           TRY_CAST(TRY_CAST(price::VARCHAR AS DECIMAL(18, 6)) AS DECIMAL(10, 6)) AS price
    FROM raw_transactions
)
SELECT date_trunc('month', t_dat)::DATE AS month, generation_cohort AS cohort,
       count(DISTINCT customer_id) AS active_customers, count(*) AS n_lines, sum(price) AS revenue
FROM lines JOIN dim_customer ON customer_id = customer_id_nk
WHERE t_dat IS NOT NULL AND price IS NOT NULL AND cohort IS NOT NULL
GROUP BY ALL

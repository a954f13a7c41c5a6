-- Each date's facts before and after the raw lines replace their dates.
WITH lines AS (
    SELECT t_dat, customer_id, sales_channel_id,
           strftime(t_dat, '%Y%m%d')::BIGINT AS date_sk,
           lpad(article_id, greatest(length(article_id), 10)::INT, '0') AS article_id,
           TRY_CAST(TRY_CAST(price::VARCHAR AS DECIMAL(18, 6)) AS DECIMAL(10, 6)) AS price
    FROM raw_transactions
),
batch AS (
    SELECT date_sk, customer_sk, article_sk, channel_sk, price
    FROM lines
    JOIN dim_customer ON customer_id = customer_id_nk
    JOIN dim_article ON article_id = article_id_nk
    JOIN dim_channel USING (sales_channel_id)
    WHERE t_dat IS NOT NULL AND price IS NOT NULL
),
stored AS (
    SELECT date_sk, count(*) AS n, sum(price) AS revenue FROM fact_sales GROUP BY date_sk
),
fresh AS (
    SELECT date_sk, count(*) AS n, sum(price) AS revenue FROM batch GROUP BY date_sk
)
SELECT date_sk,
       CASE WHEN fresh.n IS NULL THEN 'kept' WHEN stored.n IS NULL THEN 'added'
            ELSE 'replaced' END AS action,
       coalesce(stored.n, 0) AS n_before, coalesce(fresh.n, stored.n) AS n_after,
       coalesce(fresh.revenue, stored.revenue) AS revenue
FROM stored FULL JOIN fresh USING (date_sk)

-- The product types with each week's three highest revenues, over all lines.
WITH lines AS (
    SELECT t_dat, customer_id, sales_channel_id,
           strftime(t_dat, '%Y%m%d')::BIGINT AS date_sk,
           lpad(article_id, greatest(length(article_id), 10)::INT, '0') AS article_id,
           TRY_CAST(TRY_CAST(price::VARCHAR AS DECIMAL(18, 6)) AS DECIMAL(10, 6)) AS price
    FROM raw_transactions
)
SELECT date_trunc('week', t_dat)::DATE AS week_start,
       upper(trim(product_type_name, ' ')) AS product_type, sum(price) AS revenue,
       dense_rank() OVER (PARTITION BY week_start ORDER BY revenue DESC) AS revenue_rank
FROM lines JOIN dim_article ON article_id = article_id_nk
WHERE t_dat IS NOT NULL AND price IS NOT NULL
GROUP BY week_start, product_type
QUALIFY revenue_rank <= 3

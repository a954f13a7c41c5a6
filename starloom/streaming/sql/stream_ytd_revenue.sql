-- Daily revenue of all lines, accumulated through each year per channel.
WITH lines AS (
    SELECT t_dat, customer_id, sales_channel_id,
           strftime(t_dat, '%Y%m%d')::BIGINT AS date_sk,
           lpad(article_id, greatest(length(article_id), 10)::INT, '0') AS article_id,
           TRY_CAST(TRY_CAST(price::VARCHAR AS DECIMAL(18, 6)) AS DECIMAL(10, 6)) AS price
    FROM raw_transactions
)
SELECT t_dat, sales_channel_id, count(*) AS n_lines, sum(price) AS revenue,
       sum(revenue) OVER (PARTITION BY year(t_dat), sales_channel_id ORDER BY t_dat) AS revenue_ytd
FROM lines
WHERE t_dat IS NOT NULL AND sales_channel_id IS NOT NULL AND price IS NOT NULL
GROUP BY t_dat, sales_channel_id

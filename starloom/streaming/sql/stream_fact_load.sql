-- The facts of all resolvable lines by date and channel.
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
)
SELECT date_sk, channel_sk, count(*) AS n_facts, count(DISTINCT customer_sk) AS n_customers,
       count(DISTINCT article_sk) AS n_articles, sum(price) AS revenue
FROM batch
GROUP BY date_sk, channel_sk

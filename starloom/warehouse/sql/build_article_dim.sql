-- The unambiguous articles that were sold.
WITH lines AS (
    SELECT t_dat, customer_id, sales_channel_id,
           strftime(t_dat, '%Y%m%d')::BIGINT AS date_sk,
           lpad(article_id, greatest(length(article_id), 10)::INT, '0') AS article_id,
           TRY_CAST(TRY_CAST(price::VARCHAR AS DECIMAL(18, 6)) AS DECIMAL(10, 6)) AS price
    FROM raw_transactions
),
articles AS (
    SELECT *
    FROM (
        SELECT DISTINCT * REPLACE (
            lpad(article_id, greatest(length(article_id), 10)::INT, '0') AS article_id
        )
        FROM raw_articles
    )
    WHERE article_id IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY article_id) = 1
),
sold AS (
    SELECT article_id AS article_id_nk, * EXCLUDE (article_id)
    FROM articles SEMI JOIN lines USING (article_id)
)
SELECT * FROM sold

-- The facts by month and channel after loading 2018 to 2020 without a stop.
WITH lines AS (
    SELECT t_dat, customer_id, sales_channel_id,
           strftime(t_dat, '%Y%m%d')::BIGINT AS date_sk,
           lpad(article_id, greatest(length(article_id), 10)::INT, '0') AS article_id,
           TRY_CAST(TRY_CAST(price::VARCHAR AS DECIMAL(18, 6)) AS DECIMAL(10, 6)) AS price
    FROM raw_transactions
    WHERE year(t_dat) BETWEEN 2018 AND 2020
),
customers AS (
    SELECT *
    FROM (SELECT DISTINCT * REPLACE (if(isnan(age), NULL, age) AS age) FROM raw_customers)
    WHERE customer_id IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY customer_id) = 1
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
)
SELECT date_trunc('month', t_dat)::DATE AS month, sales_channel_id, count(*) AS n_facts,
       count(DISTINCT customer_id) AS n_customers, count(DISTINCT article_id) AS n_articles,
       sum(price) AS revenue
FROM lines
JOIN customers USING (customer_id)
JOIN articles USING (article_id)
WHERE sales_channel_id IS NOT NULL AND price IS NOT NULL
GROUP BY ALL

-- The raw lines of each day by the first reason against loading them.
WITH lines AS (
    SELECT t_dat, customer_id, sales_channel_id,
           strftime(t_dat, '%Y%m%d')::BIGINT AS date_sk,
           lpad(article_id, greatest(length(article_id), 10)::INT, '0') AS article_id,
           TRY_CAST(TRY_CAST(price::VARCHAR AS DECIMAL(18, 6)) AS DECIMAL(10, 6)) AS price
    FROM raw_transactions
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
),
listed_articles AS (
    SELECT lpad(article_id, greatest(length(article_id), 10)::INT, '0') AS id FROM raw_articles
)
SELECT t_dat,
       CASE WHEN t_dat IS NULL THEN 'no_date'
            WHEN (customer_id IN (SELECT customer_id FROM raw_customers)) IS NOT TRUE
            THEN 'unknown_customer'
            WHEN customer_id NOT IN (SELECT customer_id FROM customers) THEN 'conflicting_customer'
            WHEN (article_id IN (SELECT id FROM listed_articles)) IS NOT TRUE THEN 'unknown_article'
            WHEN article_id NOT IN (SELECT article_id FROM articles) THEN 'conflicting_article'
            WHEN sales_channel_id IS NULL THEN 'no_channel'
            WHEN price IS NULL THEN 'bad_price'
            ELSE 'loadable' END AS outcome,
       count(*) AS n_lines
FROM lines
GROUP BY 1, 2

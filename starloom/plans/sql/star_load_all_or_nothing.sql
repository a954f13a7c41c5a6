-- The rows of each table before, during and after an attempt to load 2020.
WITH lines AS (
    SELECT t_dat, customer_id, sales_channel_id,
           strftime(t_dat, '%Y%m%d')::BIGINT AS date_sk,
           lpad(article_id, greatest(length(article_id), 10)::INT, '0') AS article_id,
           TRY_CAST(TRY_CAST(price::VARCHAR AS DECIMAL(18, 6)) AS DECIMAL(10, 6)) AS price
    FROM raw_transactions
    WHERE year(t_dat) = 2020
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
known_customers AS (
    SELECT customer_id_nk AS customer_id FROM dim_customer
    UNION SELECT customer_id FROM customers SEMI JOIN lines USING (customer_id)
),
known_articles AS (
    SELECT article_id_nk AS article_id FROM dim_article
    UNION SELECT article_id FROM articles SEMI JOIN lines USING (article_id)
),
batch AS (
    SELECT date_sk, coalesce(customer_sk::VARCHAR, 'new ' || customer_id) AS customer,
           coalesce(article_sk::VARCHAR, 'new ' || article_id) AS article, price,
           false AS is_orphan
    FROM lines
    JOIN known_customers USING (customer_id)
    JOIN known_articles USING (article_id)
    LEFT JOIN dim_customer ON customer_id = customer_id_nk
    LEFT JOIN dim_article ON article_id = article_id_nk
    WHERE sales_channel_id IS NOT NULL AND price IS NOT NULL
),
stored AS (
    SELECT date_sk, customer_sk::VARCHAR AS customer, article_sk::VARCHAR AS article, price,
           article_id_nk IS NULL AS is_orphan
    FROM fact_sales LEFT JOIN dim_article USING (article_sk)
),
staged AS (
    SELECT * FROM batch
    UNION ALL SELECT * FROM stored ANTI JOIN batch USING (date_sk)
),
known_dates AS (
    SELECT date_sk FROM dim_date UNION SELECT date_sk FROM lines
),
known_channels AS (
    SELECT sales_channel_id FROM dim_channel
    UNION SELECT sales_channel_id FROM lines WHERE sales_channel_id IS NOT NULL
),
sizes (table_name, rows_before, rows_staged) AS (
    SELECT 'dim_date', count(*), (SELECT count(*) FROM known_dates) FROM dim_date
    UNION ALL
    SELECT 'dim_customer', count(*), (SELECT count(*) FROM known_customers) FROM dim_customer
    UNION ALL
    SELECT 'dim_article', count(*), (SELECT count(*) FROM known_articles) FROM dim_article
    UNION ALL
    SELECT 'dim_channel', count(*), (SELECT count(*) FROM known_channels) FROM dim_channel
    UNION ALL
    SELECT 'fact_sales', count(*), (SELECT count(*) FROM staged) FROM fact_sales
)
SELECT table_name, rows_before, rows_staged,
       if(orphans = 0, rows_staged, rows_before) AS rows_published,
       orphans, orphans = 0 AS committed
FROM (SELECT *, (SELECT count(*) FROM staged WHERE is_orphan) AS orphans FROM sizes)

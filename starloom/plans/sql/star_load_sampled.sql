-- The facts that a load of the 2019 customer sample publishes, with their dimensions' values.
WITH lines AS (
    SELECT t_dat, customer_id, sales_channel_id,
           strftime(t_dat, '%Y%m%d')::BIGINT AS date_sk,
           lpad(article_id, greatest(length(article_id), 10)::INT, '0') AS article_id,
           TRY_CAST(TRY_CAST(price::VARCHAR AS DECIMAL(18, 6)) AS DECIMAL(10, 6)) AS price
    FROM raw_transactions
    WHERE year(t_dat) = 2019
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
drawn AS (
    SELECT customer_id
    FROM (SELECT DISTINCT customer_id FROM lines WHERE customer_id IS NOT NULL)
    QUALIFY row_number() OVER (ORDER BY md5(customer_id || '|42'), customer_id)
            <= count(*) OVER () // 20
),
buyers AS (
    SELECT customer_id AS customer_id_nk, TRY_CAST(round_even(filled, 0) AS INT) AS age,
           CASE WHEN filled < 25 THEN 'Gen Z' WHEN filled <= 40 THEN 'Millennial'
                WHEN filled <= 59 THEN 'Gen X' ELSE 'Boomer' END AS generation_cohort,
           club_member_status, fashion_news_frequency, postal_code
    FROM (
        SELECT *, coalesce(age, median(age) OVER ()) AS filled
        FROM customers SEMI JOIN drawn USING (customer_id)
    )
)
SELECT t_dat AS full_date, customer_id_nk, age, generation_cohort AS cohort,
       article_id AS article_id_nk, sales_channel_id, price
FROM lines
JOIN buyers ON customer_id = customer_id_nk
JOIN articles USING (article_id)
WHERE sales_channel_id IS NOT NULL AND price IS NOT NULL

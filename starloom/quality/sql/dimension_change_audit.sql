-- The stored texts that differ in the fresh exports.
WITH customers AS (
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
compared AS (
    SELECT 'customer' AS dimension, customer_id_nk AS natural_key,
           unnest(['club_member_status', 'fashion_news_frequency', 'postal_code']) AS attribute,
           unnest([o.club_member_status, o.fashion_news_frequency, o.postal_code]) AS old_value,
           unnest([n.club_member_status, n.fashion_news_frequency, n.postal_code]) AS new_value
    FROM dim_customer o JOIN customers n ON customer_id = customer_id_nk
    UNION ALL
    SELECT 'article' AS dimension, article_id_nk AS natural_key,
           unnest(['product_type_name', 'product_group_name', 'colour_group_name',
                   'department_name', 'index_name']) AS attribute,
           unnest([o.product_type_name, o.product_group_name, o.colour_group_name,
                   o.department_name, o.index_name]) AS old_value,
           unnest([n.product_type_name, n.product_group_name, n.colour_group_name,
                   n.department_name, n.index_name]) AS new_value
    FROM dim_article o JOIN articles n ON article_id = article_id_nk
)
SELECT * FROM compared WHERE old_value IS DISTINCT FROM new_value

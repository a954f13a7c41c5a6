-- What a refresh of the four volatile attributes does to each text of each customer and article.
WITH records AS (
    SELECT DISTINCT 'customer' AS dimension, customer_id AS natural_key,
           if(isnan(age), NULL, age) AS age,
           [club_member_status, fashion_news_frequency, postal_code] AS texts,
           greatest(length(customer_id), length(postal_code)) > 255
               OR greatest(length(club_member_status), length(fashion_news_frequency)) > 50
               AS too_long
    FROM raw_customers
    UNION ALL
    SELECT DISTINCT 'article', lpad(article_id, greatest(length(article_id), 10)::INT, '0'), NULL,
           [product_type_name, product_group_name, colour_group_name, department_name, index_name]
               AS texts,
           length(article_id) > 20 OR list_max([length(text) FOR text IN texts]) > 100
    FROM raw_articles
),
offered AS (
    SELECT dimension, natural_key, count(*) AS n_records, any_value(texts) AS fresh,
           bool_or(too_long) AS too_long
    FROM records
    WHERE natural_key IS NOT NULL
    GROUP BY ALL
),
known AS (
    SELECT 'customer' AS dimension, customer_id_nk AS natural_key,
           [club_member_status, fashion_news_frequency, postal_code] AS stored
    FROM dim_customer
    UNION ALL
    SELECT 'article', article_id_nk,
           [product_type_name, product_group_name, colour_group_name, department_name, index_name]
    FROM dim_article
),
attributes (dimension, place, attribute, is_chosen) AS (
    VALUES ('customer', 1, 'club_member_status', true),
           ('customer', 2, 'fashion_news_frequency', true),
           ('customer', 3, 'postal_code', false),
           ('article', 1, 'product_type_name', false),
           ('article', 2, 'product_group_name', false),
           ('article', 3, 'colour_group_name', false),
           ('article', 4, 'department_name', true),
           ('article', 5, 'index_name', true)
)
SELECT dimension, natural_key, attribute,
       CASE WHEN n_records IS NULL THEN 'kept'
            WHEN n_records > 1 THEN 'conflicting'
            WHEN too_long THEN 'too_long'
            WHEN stored IS NOT NULL THEN 'updated'
            ELSE 'inserted' END AS action,
       if(action = 'inserted' OR action = 'updated' AND is_chosen, fresh[place], stored[place])
           AS published_value
FROM offered FULL JOIN known USING (dimension, natural_key)
JOIN attributes USING (dimension)

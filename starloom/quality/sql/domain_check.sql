-- The raw values that exceed the star's text lengths or price range.
WITH findings (table_name, column_name, violations, max_length) AS (
    SELECT 'raw_customers', 'customer_id',
           count(*) FILTER (length(customer_id) > 255), max(length(customer_id))
    FROM raw_customers
    UNION ALL
    SELECT 'raw_customers', 'club_member_status',
           count(*) FILTER (length(club_member_status) > 50), max(length(club_member_status))
    FROM raw_customers
    UNION ALL
    SELECT 'raw_customers', 'fashion_news_frequency',
           count(*) FILTER (length(fashion_news_frequency) > 50), max(length(fashion_news_frequency))
    FROM raw_customers
    UNION ALL
    SELECT 'raw_customers', 'postal_code',
           count(*) FILTER (length(postal_code) > 255), max(length(postal_code))
    FROM raw_customers
    UNION ALL
    SELECT 'raw_articles', 'article_id',
           count(*) FILTER (length(article_id) > 20), max(length(article_id))
    FROM raw_articles
    UNION ALL
    SELECT 'raw_articles', 'product_type_name',
           count(*) FILTER (length(product_type_name) > 100), max(length(product_type_name))
    FROM raw_articles
    UNION ALL
    SELECT 'raw_articles', 'product_group_name',
           count(*) FILTER (length(product_group_name) > 100), max(length(product_group_name))
    FROM raw_articles
    UNION ALL
    SELECT 'raw_articles', 'colour_group_name',
           count(*) FILTER (length(colour_group_name) > 100), max(length(colour_group_name))
    FROM raw_articles
    UNION ALL
    SELECT 'raw_articles', 'department_name',
           count(*) FILTER (length(department_name) > 100), max(length(department_name))
    FROM raw_articles
    UNION ALL
    SELECT 'raw_articles', 'index_name',
           count(*) FILTER (length(index_name) > 100), max(length(index_name))
    FROM raw_articles
    UNION ALL
    SELECT 'raw_transactions', 'price',
           count(price) - count(*) FILTER (abs(TRY_CAST(price::VARCHAR AS DECIMAL(18, 6))) < 10000),
           NULL
    FROM raw_transactions
)
SELECT *, violations = 0 AS passed FROM findings

-- The repeated values of each key column.
WITH checked (table_name, column_name, cells) AS (
    SELECT 'fact_sales', 'ventas_id', list(ventas_id::VARCHAR) FROM fact_sales
    UNION ALL
    SELECT 'dim_date', 'date_sk', list(date_sk::VARCHAR) FROM dim_date
    UNION ALL
    SELECT 'dim_customer', 'customer_sk', list(customer_sk::VARCHAR) FROM dim_customer
    UNION ALL
    SELECT 'dim_customer', 'customer_id_nk', list(customer_id_nk) FROM dim_customer
    UNION ALL
    SELECT 'dim_article', 'article_sk', list(article_sk::VARCHAR) FROM dim_article
    UNION ALL
    SELECT 'dim_article', 'article_id_nk', list(article_id_nk) FROM dim_article
    UNION ALL
    SELECT 'dim_channel', 'channel_sk', list(channel_sk::VARCHAR) FROM dim_channel
    UNION ALL
    SELECT 'dim_channel', 'sales_channel_id', list(sales_channel_id::VARCHAR) FROM dim_channel
    UNION ALL
    SELECT 'raw_customers', 'customer_id', list(customer_id) FROM raw_customers
    UNION ALL
    SELECT 'raw_articles', 'article_id',
           list(lpad(article_id, greatest(length(article_id), 10)::INT, '0'))
    FROM raw_articles
),
counts AS (
    SELECT table_name, column_name, cell, count(cell) AS n
    FROM (SELECT table_name, column_name, unnest(list_append(cells, NULL)) AS cell FROM checked)
    GROUP BY ALL
)
SELECT table_name, column_name, count(cell) AS n_values, count(*) FILTER (n > 1) AS repeated_values,
       sum(n)::BIGINT - count(cell) AS surplus_rows, repeated_values = 0 AS passed
FROM counts
GROUP BY table_name, column_name

-- The missing values of each mandatory column.
WITH counts AS (
    SELECT 'raw_transactions' AS table_name, count(*) AS n_rows, count(COLUMNS(*))
    FROM (SELECT t_dat, customer_id, article_id, if(isnan(price), NULL, price) AS price,
                 sales_channel_id FROM raw_transactions)
    UNION ALL BY NAME
    SELECT 'raw_customers' AS table_name, count(*) AS n_rows, count(COLUMNS(*))
    FROM (SELECT customer_id FROM raw_customers)
    UNION ALL BY NAME
    SELECT 'raw_articles' AS table_name, count(*) AS n_rows, count(COLUMNS(*))
    FROM (SELECT article_id FROM raw_articles)
    UNION ALL BY NAME
    SELECT 'fact_sales' AS table_name, count(*) AS n_rows, count(COLUMNS(*))
    FROM (SELECT ventas_id, price FROM fact_sales)
    UNION ALL BY NAME
    SELECT 'dim_date' AS table_name, count(*) AS n_rows, count(COLUMNS(*))
    FROM (SELECT date_sk, full_date, year, month, day, quarter FROM dim_date)
    UNION ALL BY NAME
    SELECT 'dim_customer' AS table_name, count(*) AS n_rows, count(COLUMNS(*))
    FROM (SELECT customer_sk, customer_id_nk FROM dim_customer)
    UNION ALL BY NAME
    SELECT 'dim_article' AS table_name, count(*) AS n_rows, count(COLUMNS(*))
    FROM (SELECT article_sk, article_id_nk FROM dim_article)
    UNION ALL BY NAME
    SELECT 'dim_channel' AS table_name, count(*) AS n_rows, count(COLUMNS(*))
    FROM (SELECT channel_sk, sales_channel_id FROM dim_channel)
),
filled AS (
    UNPIVOT counts ON COLUMNS(* EXCLUDE (table_name, n_rows)) INTO NAME column_name VALUE n_filled
)
SELECT table_name, column_name, n_rows, n_rows - n_filled AS n_missing, n_missing = 0 AS passed
FROM filled

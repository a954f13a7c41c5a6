-- The type and the filled rows of every column of the stored star.
WITH counts AS (
    SELECT 'dim_date' AS table_name, count(*) AS n_rows, count(COLUMNS(*)) FROM dim_date
    UNION ALL BY NAME
    SELECT 'dim_customer' AS table_name, count(*) AS n_rows, count(COLUMNS(*)) FROM dim_customer
    UNION ALL BY NAME
    SELECT 'dim_article' AS table_name, count(*) AS n_rows, count(COLUMNS(*)) FROM dim_article
    UNION ALL BY NAME
    SELECT 'dim_channel' AS table_name, count(*) AS n_rows, count(COLUMNS(*)) FROM dim_channel
    UNION ALL BY NAME
    SELECT 'fact_sales' AS table_name, count(*) AS n_rows, count(COLUMNS(*)) FROM fact_sales
),
filled AS (
    UNPIVOT counts ON COLUMNS(* EXCLUDE (table_name, n_rows)) INTO NAME column_name VALUE n_filled
)
SELECT table_name, column_name,
       CASE data_type WHEN 'INTEGER' THEN 'int' WHEN 'VARCHAR' THEN 'string'
            ELSE lower(data_type) END AS data_type,
       n_rows, n_filled
FROM filled JOIN information_schema.columns USING (table_name, column_name)

-- The monthly figures of 2019 for all customers and for the sample.
WITH lines AS (
    SELECT t_dat, customer_id, sales_channel_id,
           strftime(t_dat, '%Y%m%d')::BIGINT AS date_sk,
           lpad(article_id, greatest(length(article_id), 10)::INT, '0') AS article_id,
           TRY_CAST(TRY_CAST(price::VARCHAR AS DECIMAL(18, 6)) AS DECIMAL(10, 6)) AS price
    FROM raw_transactions
    WHERE year(t_dat) = 2019 AND customer_id IS NOT NULL
),
drawn AS (
    SELECT customer_id
    FROM (SELECT DISTINCT customer_id FROM lines WHERE customer_id IS NOT NULL)
    QUALIFY row_number() OVER (ORDER BY md5(customer_id || '|42'), customer_id)
            <= count(*) OVER () // 20
)
SELECT date_trunc('month', t_dat)::DATE AS month,
       count(*) AS all_lines, count(*) FILTER (is_drawn) AS sample_lines,
       count(DISTINCT customer_id) AS all_customers,
       count(DISTINCT customer_id) FILTER (is_drawn) AS sample_customers,
       coalesce(sum(price), 0) AS all_revenue,
       coalesce(sum(price) FILTER (is_drawn), 0) AS sample_revenue,
       20 * sample_revenue::DOUBLE / nullif(all_revenue, 0) AS revenue_ratio
FROM (SELECT *, customer_id IN (FROM drawn) AS is_drawn FROM lines)
GROUP BY 1

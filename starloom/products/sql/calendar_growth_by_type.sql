-- Each type's revenue in every month of the span, against one and twelve months before.
WITH sales AS (
    SELECT upper(trim(product_type_name, ' ')) AS product_type, price,
           date_trunc('month', full_date)::DATE AS month
    FROM fact_sales
    JOIN dim_date USING (date_sk)
    JOIN dim_article USING (article_sk)
    WHERE product_type IS NOT NULL
),
span AS (
    SELECT unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH))::DATE AS month
    FROM sales
),
monthly AS (
    SELECT product_type, month, coalesce(sum(price), 0) AS revenue,
           lag(revenue) OVER timeline AS last_month, lag(revenue, 12) OVER timeline AS last_year
    FROM (FROM span, (SELECT DISTINCT product_type FROM sales))
    LEFT JOIN sales USING (product_type, month)
    GROUP BY product_type, month
    WINDOW timeline AS (PARTITION BY product_type ORDER BY month)
)
SELECT product_type, month, revenue,
       round(((revenue - last_month) * 100 / nullif(last_month, 0))::DECIMAL(30, 9), 2) AS mom_pct,
       round(((revenue - last_year) * 100 / nullif(last_year, 0))::DECIMAL(30, 9), 2) AS yoy_pct
FROM monthly

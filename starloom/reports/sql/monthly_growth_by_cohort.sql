-- Each generation's monthly figures against its last month with sales.
WITH sales AS (
    SELECT customer_sk, generation_cohort AS cohort, full_date, price,
           date_trunc('month', full_date)::DATE AS month
    FROM fact_sales
    JOIN dim_date USING (date_sk)
    JOIN dim_customer USING (customer_sk)
    WHERE generation_cohort IS NOT NULL
),
monthly AS (
    SELECT month, cohort, count(DISTINCT customer_sk) AS active_customers, sum(price) AS revenue
    FROM sales
    GROUP BY month, cohort
)
SELECT *, lag(revenue) OVER (PARTITION BY cohort ORDER BY month) AS prev_revenue,
       round(((revenue - prev_revenue) * 100 / nullif(prev_revenue, 0))::DECIMAL(30, 9), 2)
           AS growth_pct
FROM monthly
ORDER BY cohort, month DESC

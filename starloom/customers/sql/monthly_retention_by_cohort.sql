-- Each month's buyers and those of them who buy in the next month too.
WITH sales AS (
    SELECT customer_sk, generation_cohort AS cohort, full_date, price,
           date_trunc('month', full_date)::DATE AS month
    FROM fact_sales
    JOIN dim_date USING (date_sk)
    JOIN dim_customer USING (customer_sk)
    WHERE generation_cohort IS NOT NULL
),
active AS (
    SELECT DISTINCT customer_sk, cohort, month FROM sales
)
SELECT now.month, now.cohort, count(*) AS active_customers,
       CASE WHEN now.month < (SELECT max(month) FROM active) THEN count(later.month) END
           AS retained_customers,
       CASE WHEN now.month < (SELECT max(month) FROM active) THEN count(later.month) / count(*) END
           AS retention_rate
FROM active now
LEFT JOIN active later
  ON later.customer_sk = now.customer_sk AND later.month = now.month + INTERVAL 1 MONTH
GROUP BY now.month, now.cohort

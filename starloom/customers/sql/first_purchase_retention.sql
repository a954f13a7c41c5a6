-- The buyers of each first month, followed through the later months.
WITH sales AS (
    SELECT customer_sk, generation_cohort AS cohort, full_date, price,
           date_trunc('month', full_date)::DATE AS month
    FROM fact_sales
    JOIN dim_date USING (date_sk)
    JOIN dim_customer USING (customer_sk)
    WHERE generation_cohort IS NOT NULL
),
starts AS (
    SELECT customer_sk, min(month) AS first_month,
           count(*) OVER (PARTITION BY cohort, first_month) AS starting_customers
    FROM sales
    GROUP BY customer_sk, cohort
)
SELECT cohort, first_month, date_diff('month', first_month, month) AS months_since,
       starting_customers, count(DISTINCT customer_sk) AS active_customers,
       active_customers / starting_customers AS retention_rate, sum(price) AS revenue
FROM sales JOIN starts USING (customer_sk)
GROUP BY 1, 2, 3, 4

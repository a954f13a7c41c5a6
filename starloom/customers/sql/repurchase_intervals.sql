-- The gaps between successive shopping days, by generation.
WITH sales AS (
    SELECT customer_sk, generation_cohort AS cohort, full_date, price
    FROM fact_sales
    JOIN dim_date USING (date_sk)
    JOIN dim_customer USING (customer_sk)
    WHERE generation_cohort IS NOT NULL
),
gaps AS (
    SELECT *, full_date - lag(full_date) OVER (PARTITION BY customer_sk ORDER BY full_date) AS gap
    FROM (SELECT DISTINCT customer_sk, cohort, full_date FROM sales)
)
SELECT cohort, count(DISTINCT customer_sk) AS repeat_customers, count(*) AS n_gaps,
       avg(gap) AS mean_days, median(gap) AS median_days, max(gap) AS max_days
FROM gaps
WHERE gap IS NOT NULL
GROUP BY cohort

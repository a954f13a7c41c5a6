-- Each month's customers by whether they bought in it, the month before, or ever.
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
),
states AS (
    SELECT customer_sk, cohort, month,
           bool_or(is_current) AS now, bool_or(NOT is_current) AS before,
           month = min(month) OVER (PARTITION BY customer_sk) AS is_first
    FROM (
        SELECT *, true AS is_current FROM active
        UNION ALL SELECT customer_sk, cohort, (month + INTERVAL 1 MONTH)::DATE, false FROM active
    )
    GROUP BY customer_sk, cohort, month
)
SELECT month, cohort, count(*) FILTER (is_first) AS new_customers,
       count(*) FILTER (now AND before) AS retained_customers,
       count(*) FILTER (now AND NOT before AND NOT is_first) AS reactivated_customers,
       count(*) FILTER (NOT now) AS lapsed_customers
FROM states
WHERE month <= (SELECT max(month) FROM active)
GROUP BY month, cohort

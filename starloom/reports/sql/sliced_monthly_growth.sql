-- The two younger generations' figures in the summer of 2018, against the calendar month before.
WITH sales AS (
    SELECT customer_sk, generation_cohort AS cohort, price,
           date_trunc('month', full_date)::DATE AS month
    FROM fact_sales
    JOIN dim_date USING (date_sk)
    JOIN dim_customer USING (customer_sk)
    WHERE full_date BETWEEN '2018-06-01' AND '2018-09-30'
      AND generation_cohort IN ('Gen Z', 'Millennial')
),
span AS (
    SELECT unnest(generate_series(DATE '2018-06-01', DATE '2018-09-01', INTERVAL 1 MONTH))::DATE
               AS month
),
monthly AS (
    SELECT month, cohort, count(DISTINCT customer_sk) AS active_customers,
           coalesce(sum(price), 0) AS revenue
    FROM (FROM span, (SELECT unnest(['Gen Z', 'Millennial']) AS cohort))
    LEFT JOIN sales USING (month, cohort)
    GROUP BY month, cohort
)
SELECT *, lag(revenue) OVER (PARTITION BY cohort ORDER BY month) AS prev_revenue,
       round(((revenue - prev_revenue) * 100 / nullif(prev_revenue, 0))::DECIMAL(30, 9), 2)
           AS growth_pct
FROM monthly
ORDER BY cohort, month DESC

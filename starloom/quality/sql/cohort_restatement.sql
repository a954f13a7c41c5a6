-- Customers and their sales by stored and by restated generation.
WITH reported AS (
    SELECT customer_id AS customer_id_nk,
           CASE WHEN min(age) < 25 THEN 'Gen Z' WHEN min(age) <= 40 THEN 'Millennial'
                WHEN min(age) <= 59 THEN 'Gen X' ELSE 'Boomer' END AS cohort
    FROM raw_customers
    WHERE NOT isnan(age)
    GROUP BY customer_id
    HAVING count(DISTINCT age) = 1
)
SELECT generation_cohort AS old_cohort, coalesce(cohort, generation_cohort) AS new_cohort,
       count(DISTINCT customer_sk) AS n_customers, count(ventas_id) AS n_sales,
       coalesce(sum(price), 0) AS revenue
FROM dim_customer
LEFT JOIN reported USING (customer_id_nk)
LEFT JOIN fact_sales USING (customer_sk)
GROUP BY 1, 2

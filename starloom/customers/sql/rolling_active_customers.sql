-- Every sale counted in each of the 30 daily windows that hold it.
WITH sales AS (
    SELECT customer_sk, generation_cohort AS cohort, full_date, price
    FROM fact_sales
    JOIN dim_date USING (date_sk)
    JOIN dim_customer USING (customer_sk)
    WHERE generation_cohort IS NOT NULL
)
SELECT as_of_date, cohort, count(DISTINCT customer_sk) AS active_customers, sum(price) AS revenue
FROM (SELECT *, full_date + unnest(range(30))::INT AS as_of_date FROM sales)
WHERE as_of_date <= (SELECT max(full_date) FROM sales)
GROUP BY as_of_date, cohort

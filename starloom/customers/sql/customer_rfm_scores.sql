-- Every buyer scored by the number of buyers who are strictly worse.
WITH buyers AS (
    SELECT customer_sk, generation_cohort AS cohort,
           max(max(full_date)) OVER () - max(full_date) AS recency_days,
           count(DISTINCT full_date) AS frequency, sum(price) AS spend
    FROM fact_sales
    JOIN dim_date USING (date_sk)
    JOIN dim_customer USING (customer_sk)
    GROUP BY customer_sk, cohort
)
SELECT *,
       1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER () AS r_score,
       1 + 5 * (rank() OVER (ORDER BY frequency) - 1) // count(*) OVER () AS f_score,
       1 + 5 * (rank() OVER (ORDER BY spend) - 1) // count(*) OVER () AS m_score
FROM buyers

-- The headline figures for every subset of month, cohort and channel.
WITH sales AS (
    SELECT customer_sk, generation_cohort AS cohort, sales_channel_id, price,
           date_trunc('month', full_date)::DATE AS month
    FROM fact_sales
    LEFT JOIN dim_date USING (date_sk)
    LEFT JOIN dim_customer USING (customer_sk)
    LEFT JOIN dim_channel USING (channel_sk)
)
SELECT grouping(month) = 0 AS by_month, grouping(cohort) = 0 AS by_cohort,
       grouping(sales_channel_id) = 0 AS by_channel, month, cohort, sales_channel_id,
       count(*) AS n_sales, sum(price) AS revenue,
       count(DISTINCT customer_sk) AS active_customers, sum(price)::DOUBLE / count(*) AS avg_ticket
FROM sales
GROUP BY CUBE (month, cohort, sales_channel_id)
HAVING n_sales > 0

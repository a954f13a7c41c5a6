-- Monthly revenue, accumulated through each year per generation and channel.
SELECT year, month, generation_cohort AS cohort, sales_channel_id, sum(price) AS revenue,
       sum(revenue) OVER (PARTITION BY year, cohort, sales_channel_id ORDER BY month) AS revenue_ytd
FROM fact_sales
JOIN dim_date USING (date_sk)
JOIN dim_customer USING (customer_sk)
JOIN dim_channel USING (channel_sk)
WHERE cohort IS NOT NULL
GROUP BY year, month, cohort, sales_channel_id
ORDER BY year DESC, month DESC, cohort, sales_channel_id

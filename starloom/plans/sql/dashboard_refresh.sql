-- All facts by day, cohort, channel and tone.
SELECT full_date, generation_cohort AS cohort, sales_channel_id,
       nullif(regexp_extract(upper(colour_group_name), '^[A-Z]+'), '') AS main_tone,
       count(*) AS n_sales, sum(price) AS revenue, count(DISTINCT customer_sk) AS active_customers
FROM fact_sales
LEFT JOIN dim_date USING (date_sk)
LEFT JOIN dim_customer USING (customer_sk)
LEFT JOIN dim_article USING (article_sk)
LEFT JOIN dim_channel USING (channel_sk)
GROUP BY ALL

-- Monthly revenue, accumulated through each year per channel.
SELECT year, month, sales_channel_id, sum(price) AS revenue,
       sum(revenue) OVER (PARTITION BY year, sales_channel_id ORDER BY month) AS revenue_ytd
FROM fact_sales
JOIN dim_date USING (date_sk)
JOIN dim_channel USING (channel_sk)
GROUP BY year, month, sales_channel_id

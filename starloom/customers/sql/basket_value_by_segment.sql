-- The size and value of the baskets of each generation and channel.
WITH baskets AS (
    SELECT generation_cohort AS cohort, sales_channel_id, count(*) AS units, sum(price) AS worth
    FROM fact_sales
    JOIN dim_customer USING (customer_sk)
    JOIN dim_channel USING (channel_sk)
    WHERE date_sk IS NOT NULL AND cohort IS NOT NULL
    GROUP BY customer_sk, date_sk, channel_sk, cohort, sales_channel_id
)
SELECT cohort, sales_channel_id, count(*) AS n_baskets, avg(units) AS avg_units,
       sum(worth)::DOUBLE / count(*) AS avg_value, median(worth::DOUBLE) AS median_value
FROM baskets
GROUP BY cohort, sales_channel_id

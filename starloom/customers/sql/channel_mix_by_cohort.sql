-- Each generation's yearly buyers by the channels that they use.
WITH buyers AS (
    SELECT year, generation_cohort AS cohort,
           ['store_only', 'online_only', 'both'][bit_or(sales_channel_id)] AS channel_use,
           sum(if(sales_channel_id = 1, price, 0)) AS store,
           sum(if(sales_channel_id = 2, price, 0)) AS online
    FROM fact_sales
    JOIN dim_date USING (date_sk)
    JOIN dim_customer USING (customer_sk)
    JOIN dim_channel USING (channel_sk)
    WHERE cohort IS NOT NULL AND sales_channel_id IN (1, 2)
    GROUP BY customer_sk, year, cohort
)
SELECT year, cohort, channel_use, count(*) AS n_customers,
       n_customers / sum(n_customers) OVER (PARTITION BY year, cohort) AS customer_share,
       sum(store) AS store_revenue, sum(online) AS online_revenue
FROM buyers
GROUP BY year, cohort, channel_use

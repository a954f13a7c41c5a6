-- The four panels for the two younger generations in the summer of 2018.
WITH sales AS (
    SELECT *
    FROM fact_sales
    JOIN dim_date USING (date_sk)
    JOIN dim_customer USING (customer_sk)
    LEFT JOIN dim_article USING (article_sk)
    LEFT JOIN dim_channel USING (channel_sk)
    WHERE full_date BETWEEN '2018-06-01' AND '2018-09-30'
      AND generation_cohort IN ('Gen Z', 'Millennial')
),
labelled AS (
    SELECT customer_sk, price, unnest(['total', 'month', 'channel', 'tone']) AS panel,
           unnest(['all', strftime(full_date, '%Y-%m'), sales_channel_id::VARCHAR,
                   nullif(regexp_extract(upper(colour_group_name), '^[A-Z]+'), '')]) AS label
    FROM sales
)
SELECT panel, label, count(*) AS n_sales, sum(price) AS revenue,
       count(DISTINCT customer_sk) AS active_customers, sum(price)::DOUBLE / count(*) AS avg_ticket
FROM labelled
GROUP BY panel, label

-- Daily spending in one season over daily spending in all seasons.
WITH seasons AS (
    SELECT season, count(*) AS n_days, sum(n_days) OVER () AS all_days
    FROM dim_date
    WHERE season IS NOT NULL
    GROUP BY season
),
totals AS (
    SELECT generation_cohort AS cohort, upper(trim(product_group_name, ' ')) AS product_group,
           season, sum(price) AS revenue
    FROM fact_sales
    JOIN dim_date USING (date_sk)
    JOIN dim_customer USING (customer_sk)
    JOIN dim_article USING (article_sk)
    WHERE cohort IS NOT NULL AND product_group IS NOT NULL
    GROUP BY ALL
)
SELECT totals.*, n_days,
       (revenue::DOUBLE / n_days)
           / (nullif(sum(revenue) OVER (PARTITION BY cohort, product_group), 0)::DOUBLE / all_days)
           AS seasonal_index
FROM totals JOIN seasons USING (season)

-- The labels that rank among the first three by revenue or by volume.
WITH sales AS (
    SELECT generation_cohort AS cohort, sales_channel_id, price, dim_article.*
    FROM fact_sales
    JOIN dim_customer USING (customer_sk)
    JOIN dim_article USING (article_sk)
    JOIN dim_channel USING (channel_sk)
    WHERE generation_cohort IS NOT NULL
),
labelled AS (
    UNPIVOT sales
    ON product_type_name, product_group_name, colour_group_name, department_name, index_name
    INTO NAME attribute VALUE raw_label
),
totals AS (
    SELECT cohort, sales_channel_id, attribute, upper(trim(raw_label, ' ')) AS label,
           count(*) AS n_sales, sum(price) AS revenue
    FROM labelled
    GROUP BY ALL
)
SELECT *, dense_rank() OVER (rivals ORDER BY revenue DESC) AS revenue_rank,
       dense_rank() OVER (rivals ORDER BY n_sales DESC) AS volume_rank
FROM totals
WINDOW rivals AS (PARTITION BY cohort, sales_channel_id, attribute)
QUALIFY revenue_rank <= 3 OR volume_rank <= 3

-- The number of rows and the total revenue of each of the five standard reports.
WITH sales AS (
    SELECT *, upper(trim(product_type_name, ' ')) AS product_type
    FROM fact_sales
    LEFT JOIN dim_date USING (date_sk)
    LEFT JOIN dim_customer USING (customer_sk)
    LEFT JOIN dim_article USING (article_sk)
    LEFT JOIN dim_channel USING (channel_sk)
),
growth AS (
    SELECT sum(price) AS revenue FROM sales
    WHERE full_date IS NOT NULL AND generation_cohort IS NOT NULL
    GROUP BY date_trunc('month', full_date), generation_cohort
),
attributes AS (
    SELECT sum(price) AS revenue FROM sales
    WHERE product_group_name IS NOT NULL
    GROUP BY upper(trim(product_group_name, ' ')), product_type
    HAVING count(*) > 50
),
leaders AS (
    SELECT sum(price) AS revenue FROM sales
    WHERE article_id_nk IS NOT NULL AND generation_cohort IS NOT NULL
    GROUP BY generation_cohort, product_type
    QUALIFY dense_rank() OVER (PARTITION BY generation_cohort ORDER BY revenue DESC) <= 3
),
ytd AS (
    SELECT sum(price) AS revenue FROM sales
    WHERE full_date IS NOT NULL AND sales_channel_id IS NOT NULL AND generation_cohort IS NOT NULL
    GROUP BY year, month, generation_cohort, sales_channel_id
)
SELECT 'monthly_growth_by_cohort' AS report, count(*) AS n_rows, sum(revenue) AS revenue FROM growth
UNION ALL SELECT 'attribute_value', count(*), sum(revenue) FROM attributes
UNION ALL SELECT 'catalog_cleanup', count(colour_group_name), NULL FROM dim_article
UNION ALL SELECT 'top_product_types_by_cohort', count(*), sum(revenue) FROM leaders
UNION ALL SELECT 'ytd_revenue_by_cohort_channel', count(*), sum(revenue) FROM ytd

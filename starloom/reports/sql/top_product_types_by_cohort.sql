-- The product types with each generation's three highest revenues.
SELECT generation_cohort AS cohort, upper(trim(product_type_name, ' ')) AS product_type,
       sum(price) AS revenue,
       dense_rank() OVER (PARTITION BY cohort ORDER BY revenue DESC) AS revenue_rank
FROM fact_sales
JOIN dim_customer USING (customer_sk)
JOIN dim_article USING (article_sk)
WHERE cohort IS NOT NULL
GROUP BY cohort, product_type
QUALIFY revenue_rank <= 3
ORDER BY cohort, revenue_rank, product_type

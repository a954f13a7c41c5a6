-- Revenue, sales and revenue share of each main tone.
SELECT nullif(regexp_extract(upper(colour_group_name), '^[A-Z]+'), '') AS main_tone,
       sum(price) AS revenue, count(*) AS n_sales,
       revenue::DOUBLE / nullif(sum(revenue) OVER (), 0) AS revenue_share
FROM fact_sales
JOIN dim_article USING (article_sk)
WHERE colour_group_name IS NOT NULL
GROUP BY main_tone

-- A tone's share within a generation, and that share over its share among all.
SELECT generation_cohort AS cohort,
       nullif(regexp_extract(upper(colour_group_name), '^[A-Z]+'), '') AS main_tone,
       count(*) AS n_sales,
       n_sales / sum(n_sales) OVER (PARTITION BY cohort) AS share_in_cohort,
       share_in_cohort / (sum(n_sales) OVER (PARTITION BY main_tone) / sum(n_sales) OVER ()) AS lift
FROM fact_sales
JOIN dim_customer USING (customer_sk)
JOIN dim_article USING (article_sk)
WHERE cohort IS NOT NULL AND colour_group_name IS NOT NULL
GROUP BY cohort, main_tone

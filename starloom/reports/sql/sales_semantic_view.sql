-- Every fact with the attributes of its dimensions.
SELECT ventas_id, full_date, season, customer_id_nk, age, generation_cohort, article_id_nk,
       product_type_name, product_group_name, colour_group_name, department_name, index_name,
       sales_channel_id, price
FROM fact_sales
LEFT JOIN dim_date USING (date_sk)
LEFT JOIN dim_customer USING (customer_sk)
LEFT JOIN dim_article USING (article_sk)
LEFT JOIN dim_channel USING (channel_sk)

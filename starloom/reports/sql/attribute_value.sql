-- The product groups and types with more than 50 sales.
SELECT upper(trim(product_group_name, ' ')) AS product_group,
       array_to_string(list_transform(
           regexp_extract_all(trim(product_type_name, ' '), '[\pL\pN]+|[^\pL\pN]+'),
           lambda run: upper(run[1]) || lower(run[2:])
       ), '') AS product_type,
       sum(price)::DOUBLE / count(*) AS avg_ticket, sum(price) AS revenue, count(*) AS n_sales
FROM fact_sales
JOIN dim_article USING (article_sk)
WHERE product_group_name IS NOT NULL
GROUP BY ALL
HAVING n_sales > 50
ORDER BY revenue DESC, product_group, product_type

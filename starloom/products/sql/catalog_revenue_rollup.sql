-- Every node of the range, group and type hierarchy, joined to its parent.
WITH sales AS (
    SELECT upper(trim(index_name, ' ')) AS index_name,
           upper(trim(product_group_name, ' ')) AS product_group,
           upper(trim(product_type_name, ' ')) AS product_type, article_sk, price
    FROM fact_sales
    JOIN dim_article USING (article_sk)
),
nodes AS (
    SELECT 3 - bit_count(grouping(index_name, product_group, product_type)) AS depth,
           index_name, product_group, product_type, count(DISTINCT article_sk) AS n_articles,
           count(*) AS n_sales, sum(price) AS revenue,
           [index_name, product_group, product_type] AS path
    FROM sales
    GROUP BY ROLLUP (index_name, product_group, product_type)
    HAVING n_sales > 0
)
SELECT node.* EXCLUDE (path), node.revenue::DOUBLE / nullif(parent.revenue, 0) AS share_of_parent
FROM nodes node
LEFT JOIN nodes parent
  ON parent.depth = node.depth - 1
 AND parent.path[:parent.depth] IS NOT DISTINCT FROM node.path[:parent.depth]

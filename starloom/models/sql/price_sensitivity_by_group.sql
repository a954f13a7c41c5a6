-- The within-article slope of log volume on log price, by product group.
WITH observations AS (
    SELECT article_sk, upper(trim(product_group_name, ' ')) AS product_group,
           ln(sum(price)::DOUBLE / count(*)) AS log_price, ln(count(*)) AS log_volume
    FROM fact_sales
    JOIN dim_date USING (date_sk)
    JOIN dim_article USING (article_sk)
    WHERE price > 0 AND product_group IS NOT NULL
    GROUP BY article_sk, product_group, date_trunc('month', full_date)
),
centred AS (
    SELECT article_sk, product_group, log_price - avg(log_price) OVER article AS x,
           log_volume - avg(log_volume) OVER article AS y
    FROM observations
    WINDOW article AS (PARTITION BY article_sk)
    QUALIFY count(*) OVER article > 1
)
SELECT product_group, count(DISTINCT article_sk) AS n_articles, count(*) AS n_observations,
       CASE WHEN sum(x * x) < 1e-9 THEN NULL WHEN abs(sum(x * y) / sum(x * x)) < 1e-9 THEN 0
            ELSE sum(x * y) / sum(x * x) END AS elasticity
FROM centred
GROUP BY product_group

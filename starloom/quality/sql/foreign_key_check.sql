-- The null and the dangling values of each foreign key.
WITH findings (key_column, n_facts, null_keys, dangling_facts, dangling_keys) AS (
    SELECT 'date_sk', count(*), count(*) - count(f.date_sk),
           count(f.date_sk) - count(d.date_sk),
           count(DISTINCT f.date_sk) - count(DISTINCT d.date_sk)
    FROM fact_sales f LEFT JOIN dim_date d ON f.date_sk = d.date_sk
    UNION ALL
    SELECT 'customer_sk', count(*), count(*) - count(f.customer_sk),
           count(f.customer_sk) - count(d.customer_sk),
           count(DISTINCT f.customer_sk) - count(DISTINCT d.customer_sk)
    FROM fact_sales f LEFT JOIN dim_customer d ON f.customer_sk = d.customer_sk
    UNION ALL
    SELECT 'article_sk', count(*), count(*) - count(f.article_sk),
           count(f.article_sk) - count(d.article_sk),
           count(DISTINCT f.article_sk) - count(DISTINCT d.article_sk)
    FROM fact_sales f LEFT JOIN dim_article d ON f.article_sk = d.article_sk
    UNION ALL
    SELECT 'channel_sk', count(*), count(*) - count(f.channel_sk),
           count(f.channel_sk) - count(d.channel_sk),
           count(DISTINCT f.channel_sk) - count(DISTINCT d.channel_sk)
    FROM fact_sales f LEFT JOIN dim_channel d ON f.channel_sk = d.channel_sk
)
SELECT *, dangling_facts = 0 AS passed FROM findings

-- The facts by date and by the keys that they break once their real dates have been added.
WITH checked AS (
    SELECT date_sk, price,
           date_sk IS NOT NULL AND full_date IS NULL AS lacks_date,
           lacks_date AND date_sk BETWEEN 10000000 AND 99999999
               AND try_strptime(date_sk::VARCHAR, '%Y%m%d') IS NOT NULL AS date_added,
           concat_ws(
               ',',
               if(dim_article.article_sk IS NULL, 'article_sk', NULL),
               if(fact_sales.channel_sk IS DISTINCT FROM dim_channel.channel_sk,
                  'channel_sk', NULL),
               if(fact_sales.customer_sk IS DISTINCT FROM dim_customer.customer_sk,
                  'customer_sk', NULL),
               if(lacks_date AND NOT date_added, 'date_sk', NULL)
           ) AS broken_keys
    FROM fact_sales
    LEFT JOIN dim_date USING (date_sk)
    LEFT JOIN dim_article USING (article_sk)
    LEFT JOIN dim_channel USING (channel_sk)
    LEFT JOIN dim_customer USING (customer_sk)
)
SELECT date_sk, broken_keys, broken_keys = '' AS published, date_added, count(*) AS n_facts,
       sum(price)::DECIMAL(20, 6) AS revenue
FROM checked
GROUP BY ALL

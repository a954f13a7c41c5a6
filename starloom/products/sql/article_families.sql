-- Each article with the lowest key that it can reach over strong links, by brute force.
WITH RECURSIVE order_lines AS (
    SELECT customer_sk, date_sk, article_sk, count(*) OVER (PARTITION BY article_sk) AS n_orders
    FROM fact_sales
    JOIN dim_channel USING (channel_sk)
    WHERE sales_channel_id = 2
      AND customer_sk IS NOT NULL AND date_sk IS NOT NULL AND article_sk IS NOT NULL
    GROUP BY customer_sk, date_sk, article_sk
),
pairs AS (
    SELECT a.article_sk AS article_a, b.article_sk AS article_b, count(*) AS orders_both,
           a.n_orders AS orders_a, b.n_orders AS orders_b
    FROM order_lines a JOIN order_lines b USING (customer_sk, date_sk)
    WHERE a.article_sk < b.article_sk
    GROUP BY ALL
    HAVING orders_both >= 2
),
links AS (
    SELECT unnest([article_a, article_b]) AS source, unnest([article_b, article_a]) AS target
    FROM pairs
    WHERE 20 * orders_both >= greatest(orders_a, orders_b)
),
reached (article_sk, origin) AS (
    SELECT article_sk, article_sk FROM order_lines
    UNION
    SELECT target, origin FROM reached JOIN links ON source = article_sk WHERE origin < target
)
SELECT article_sk, min(origin) AS family_id, count(*) OVER (PARTITION BY family_id) AS family_size
FROM reached
GROUP BY article_sk

-- The article pairs with two or more common online orders, by brute force.
WITH order_lines AS (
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
)
SELECT *, orders_both * (SELECT count(DISTINCT (customer_sk, date_sk)) FROM order_lines)
              / (orders_a * orders_b) AS lift
FROM pairs

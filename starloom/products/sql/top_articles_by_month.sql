-- Each month's ten leading articles per channel, with their rank a month before.
WITH ranked AS (
    SELECT *, dense_rank() OVER (PARTITION BY month, sales_channel_id ORDER BY revenue DESC)
                  AS revenue_rank
    FROM (
        SELECT date_trunc('month', full_date)::DATE AS month, sales_channel_id, article_id_nk,
               count(*) AS n_sales, sum(price) AS revenue
        FROM fact_sales
        JOIN dim_date USING (date_sk)
        JOIN dim_article USING (article_sk)
        JOIN dim_channel USING (channel_sk)
        GROUP BY 1, 2, 3
    )
)
SELECT now.*, earlier.revenue_rank AS prev_rank
FROM ranked now
LEFT JOIN ranked earlier
  ON earlier.month + INTERVAL 1 MONTH = now.month
 AND earlier.sales_channel_id = now.sales_channel_id
 AND earlier.article_id_nk = now.article_id_nk
WHERE now.revenue_rank <= 10

-- Every article classed by the revenue of the articles above it.
WITH revenues AS (
    SELECT article_id_nk, coalesce(sum(price), 0) AS revenue
    FROM dim_article LEFT JOIN fact_sales USING (article_sk)
    GROUP BY article_sk, article_id_nk
),
accumulated AS (
    SELECT *, sum(greatest(revenue, 0)) OVER () AS everything,
           sum(revenue) OVER (ORDER BY revenue DESC) - sum(revenue) OVER (PARTITION BY revenue)
               AS above
    FROM revenues
)
SELECT article_id_nk, revenue, if(revenue > 0, above::DOUBLE / everything, NULL) AS share_above,
       CASE WHEN revenue <= 0 THEN 'C' WHEN above < 0.8 * everything THEN 'A'
            WHEN above < 0.95 * everything THEN 'B' ELSE 'C' END AS abc_class
FROM accumulated

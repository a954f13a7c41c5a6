-- Each line credited to the last change before its day.
WITH lines AS (
    SELECT t_dat, customer_id, sales_channel_id,
           strftime(t_dat, '%Y%m%d')::BIGINT AS date_sk,
           lpad(article_id, greatest(length(article_id), 10)::INT, '0') AS article_id,
           TRY_CAST(TRY_CAST(price::VARCHAR AS DECIMAL(18, 6)) AS DECIMAL(10, 6)) AS price
    FROM raw_transactions
),
in_force AS (
    SELECT customer_id, t_dat, update_id, club_member_status
    FROM lines JOIN customer_updates USING (customer_id)
    WHERE changed_at < t_dat::TIMESTAMP
    QUALIFY row_number() OVER (
        PARTITION BY customer_id, t_dat ORDER BY changed_at DESC, update_id DESC
    ) = 1
)
SELECT date_trunc('month', t_dat)::DATE AS month, update_id IS NOT NULL AS has_record,
       club_member_status, count(*) AS n_lines, count(DISTINCT customer_id) AS n_customers,
       sum(price) AS revenue
FROM lines LEFT JOIN in_force USING (customer_id, t_dat)
WHERE t_dat IS NOT NULL AND customer_id IS NOT NULL AND price IS NOT NULL
GROUP BY ALL

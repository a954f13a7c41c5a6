-- The twentieth of 2019's customers with the smallest digests.
WITH lines AS (
    SELECT * FROM raw_transactions WHERE year(t_dat) = 2019
),
drawn AS (
    SELECT customer_id
    FROM (SELECT DISTINCT customer_id FROM lines WHERE customer_id IS NOT NULL)
    QUALIFY row_number() OVER (ORDER BY md5(customer_id || '|42'), customer_id)
            <= count(*) OVER () // 20
)
SELECT customer_id, count(*) AS n_lines, min(t_dat) AS first_date, max(t_dat) AS last_date
FROM lines JOIN drawn USING (customer_id)
GROUP BY customer_id

-- The late lines of each day of arrival.
WITH delays AS (
    SELECT t_dat, landed_at::DATE AS landed_date, landed_date - t_dat AS delay
    FROM raw_transactions
)
SELECT landed_date, count(*) AS n_lines, count(*) FILTER (delay > 1) AS late_lines,
       count(DISTINCT t_dat) FILTER (delay > 1) AS dates_to_reload, max(delay) AS max_delay_days
FROM delays
WHERE delay IS NOT NULL
GROUP BY landed_date

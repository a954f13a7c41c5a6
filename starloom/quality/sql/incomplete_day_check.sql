-- Each day's lines against the median of its weekday in the four weeks on either side.
WITH daily AS (
    SELECT t_dat AS day, count(*) AS n FROM raw_transactions WHERE t_dat IS NOT NULL GROUP BY t_dat
),
calendar AS (
    SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS t_dat FROM daily
)
SELECT t_dat, coalesce(sum(n) FILTER (day = t_dat), 0)::BIGINT AS n_lines,
       median(n) FILTER (day <> t_dat) AS usual_lines,
       coalesce(n_lines < least(usual_lines / 2, usual_lines - 5 * sqrt(usual_lines)), false)
           AS incomplete
FROM calendar
JOIN daily ON day BETWEEN t_dat - 28 AND t_dat + 28 AND dayofweek(day) = dayofweek(t_dat)
GROUP BY t_dat
HAVING t_dat BETWEEN min(day) AND max(day)

-- The days that occur in the transactions.
WITH days AS (
    SELECT DISTINCT strftime(t_dat, '%Y%m%d')::BIGINT AS date_sk, t_dat AS full_date,
           year(t_dat) AS year, month(t_dat) AS month, day(t_dat) AS day,
           quarter(t_dat) AS quarter,
           ['Invierno', 'Primavera', 'Verano', 'Otoño'][month(t_dat) % 12 // 3 + 1] AS season
    FROM raw_transactions
    WHERE t_dat IS NOT NULL
)
SELECT * FROM days

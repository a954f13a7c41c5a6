-- The unambiguous customers who bought, with filled ages and generations.
WITH customers AS (
    SELECT *
    FROM (SELECT DISTINCT * REPLACE (if(isnan(age), NULL, age) AS age) FROM raw_customers)
    WHERE customer_id IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY customer_id) = 1
),
buyers AS (
    SELECT customer_id AS customer_id_nk, TRY_CAST(round_even(filled, 0) AS INT) AS age,
           CASE WHEN filled < 25 THEN 'Gen Z' WHEN filled <= 40 THEN 'Millennial'
                WHEN filled <= 59 THEN 'Gen X' ELSE 'Boomer' END AS generation_cohort,
           club_member_status, fashion_news_frequency, postal_code
    FROM (
        SELECT *, coalesce(age, median(age) OVER ()) AS filled
        FROM customers SEMI JOIN raw_transactions USING (customer_id)
    )
)
SELECT * FROM buyers

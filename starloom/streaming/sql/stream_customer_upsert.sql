-- The customers after the whole change log, without the new keys, whose values are free.
WITH winners AS (
    SELECT *, coalesce(if(isnan(age), NULL, age), (SELECT median(age) FROM dim_customer)) AS filled
    FROM customer_updates
    WHERE customer_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY update_id DESC) = 1
)
SELECT customer_id AS customer_id_nk, customer_sk AS stored_sk, update_id AS last_update_id,
       TRY_CAST(round_even(filled, 0) AS INT) AS age,
       CASE WHEN filled < 25 THEN 'Gen Z' WHEN filled <= 40 THEN 'Millennial'
            WHEN filled <= 59 THEN 'Gen X' ELSE 'Boomer' END AS generation_cohort,
       winners.club_member_status, winners.fashion_news_frequency, winners.postal_code
FROM winners LEFT JOIN dim_customer ON customer_id = customer_id_nk
UNION ALL
SELECT customer_id_nk, customer_sk, NULL, * EXCLUDE (customer_sk, customer_id_nk)
FROM dim_customer ANTI JOIN winners ON customer_id = customer_id_nk

-- Every version of every customer, from the last change of each day.
WITH daily AS (
    SELECT * REPLACE (if(isnan(age), NULL, age) AS age), changed_at::DATE + 1 AS valid_from
    FROM customer_updates
    WHERE customer_id IS NOT NULL AND changed_at IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY customer_id, valid_from ORDER BY changed_at DESC, update_id DESC
    ) = 1
),
opening AS (
    SELECT *
    FROM (
        SELECT *, [age::VARCHAR, club_member_status, fashion_news_frequency, postal_code] AS state
        FROM daily
    )
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY customer_id ORDER BY valid_from)
)
SELECT customer_id AS customer_id_nk, (row_number() OVER timeline)::INT AS version, valid_from,
       lead(valid_from) OVER timeline - 1 AS valid_to, update_id, age, club_member_status,
       fashion_news_frequency, postal_code
FROM opening
WINDOW timeline AS (PARTITION BY customer_id ORDER BY valid_from)

-- The type sets in at least 0.5% of the baskets, grown by one type at a time.
WITH RECURSIVE contents AS (
    SELECT DISTINCT customer_sk || '/' || date_sk AS basket,
           upper(trim(product_type_name, ' ')) AS product_type
    FROM fact_sales
    JOIN dim_article USING (article_sk)
    WHERE basket IS NOT NULL AND product_type IS NOT NULL
),
occurrences (basket, members, all_baskets) AS (
    SELECT basket, []::VARCHAR[], count(*) OVER () FROM contents GROUP BY basket
    UNION ALL
    SELECT basket, list_append(members, product_type), all_baskets
    FROM occurrences JOIN contents USING (basket)
    WHERE len(members) = 0 OR product_type > members[-1]
    QUALIFY 200 * count(*) OVER (PARTITION BY members, product_type) >= all_baskets
)
SELECT array_to_string(members, ' | ') AS product_types, len(members) AS set_size,
       count(*) AS n_baskets, count(*) / all_baskets AS support
FROM occurrences
WHERE len(members) > 0
GROUP BY members, all_baskets

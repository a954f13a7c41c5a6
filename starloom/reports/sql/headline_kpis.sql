-- The headline figures over all facts.
SELECT sum(price) AS total_revenue, count(DISTINCT customer_sk) AS active_customers,
       sum(price)::DOUBLE / count(*) AS avg_ticket, count(*) AS n_sales
FROM fact_sales

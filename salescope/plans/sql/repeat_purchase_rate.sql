-- Buyers, repeat buyers and their percentage.
-- DuckDB dialect; tables are views named after the five shop tables.
WITH counts AS (
    SELECT customer_id, count(*) AS n FROM (SELECT DISTINCT * FROM shop_orders) o WHERE order_status = 'Completed' GROUP BY customer_id
)
SELECT count(*) AS total_customers_with_orders,
       CAST(sum(CASE WHEN n > 1 THEN 1 ELSE 0 END) AS BIGINT) AS repeat_customers,
       CASE WHEN (count(*)) <> 0 THEN CAST(sign(sum(CASE WHEN n > 1 THEN 1 ELSE 0 END)) * sign(count(*)) * ((2 * abs(CAST((sum(CASE WHEN n > 1 THEN 1 ELSE 0 END)) * 100 AS HUGEINT)) * 10000 + abs(CAST((count(*)) * 100 AS HUGEINT))) // (2 * abs(CAST((count(*)) * 100 AS HUGEINT)))) AS DECIMAL(38,0)) * 0.01 END AS repeat_purchase_rate_pct
FROM counts

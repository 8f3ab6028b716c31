-- Distinct orders per status and each status's share.
-- DuckDB dialect; tables are views named after the five shop tables.
WITH g AS (SELECT order_status, count(*) AS order_count FROM (SELECT DISTINCT * FROM shop_orders) o GROUP BY order_status)
SELECT order_status, order_count, CASE WHEN ((SELECT sum(order_count) FROM g)) <> 0 THEN CAST(sign(order_count) * sign((SELECT sum(order_count) FROM g)) * ((2 * abs(CAST((order_count) * 100 AS HUGEINT)) * 10000 + abs(CAST(((SELECT sum(order_count) FROM g)) * 100 AS HUGEINT))) // (2 * abs(CAST(((SELECT sum(order_count) FROM g)) * 100 AS HUGEINT)))) AS DECIMAL(38,0)) * 0.01 END AS pct_of_total
FROM g ORDER BY order_count DESC, order_status NULLS FIRST

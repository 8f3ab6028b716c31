-- Buyers, repeat buyers and their percentage per segment.
-- DuckDB dialect; tables are views named after the five shop tables.
WITH counts AS (
    SELECT customer_id, count(*) AS n FROM (SELECT DISTINCT * FROM shop_orders) o WHERE order_status = 'Completed' GROUP BY customer_id
),
g AS (
    SELECT c.segment, count(*) AS buyers, count(*) FILTER (WHERE n > 1) AS repeat_buyers
    FROM counts JOIN (SELECT DISTINCT * FROM customers) c ON c.customer_id = counts.customer_id GROUP BY c.segment
)
SELECT segment, buyers, repeat_buyers, CASE WHEN (buyers) <> 0 THEN CAST(sign(repeat_buyers) * sign(buyers) * ((2 * abs(CAST((repeat_buyers) * 100 AS HUGEINT)) * 10000 + abs(CAST((buyers) * 100 AS HUGEINT))) // (2 * abs(CAST((buyers) * 100 AS HUGEINT)))) AS DECIMAL(38,0)) * 0.01 END AS repeat_pct
FROM g ORDER BY buyers DESC, segment NULLS FIRST

-- Buyers, buyers at churn risk and their share per segment.
-- DuckDB dialect; tables are views named after the five shop tables.
WITH last AS (
    SELECT customer_id, max(order_date) AS last_order_date FROM (SELECT DISTINCT * FROM shop_orders) o WHERE order_status = 'Completed' GROUP BY customer_id
),
g AS (
    SELECT c.segment, count(*) AS buyers,
           count(*) FILTER (WHERE date_diff('day', l.last_order_date, (SELECT max(order_date) FROM shop_orders)) > 90) AS at_risk
    FROM last l JOIN (SELECT DISTINCT * FROM customers) c ON c.customer_id = l.customer_id GROUP BY c.segment
)
SELECT segment, buyers, at_risk, CASE WHEN (buyers) <> 0 THEN CAST(sign(at_risk) * sign(buyers) * ((2 * abs(CAST((at_risk) * 100 AS HUGEINT)) * 10000 + abs(CAST((buyers) * 100 AS HUGEINT))) // (2 * abs(CAST((buyers) * 100 AS HUGEINT)))) AS DECIMAL(38,0)) * 0.01 END AS at_risk_pct FROM g ORDER BY at_risk DESC, segment NULLS FIRST

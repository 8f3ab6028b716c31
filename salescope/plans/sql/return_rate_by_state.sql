-- Cancellation and return rates per shipping state.
-- DuckDB dialect; tables are views named after the five shop tables.
WITH g AS (
    SELECT ship_state, count(*) AS orders, count(*) FILTER (WHERE order_status = 'Cancelled') AS cancelled_orders,
           count(*) FILTER (WHERE order_status = 'Returned') AS returned_orders
    FROM (SELECT DISTINCT * FROM shop_orders) o GROUP BY ship_state
)
SELECT ship_state, orders, cancelled_orders, returned_orders, CASE WHEN (orders) <> 0 THEN CAST(sign(cancelled_orders) * sign(orders) * ((2 * abs(CAST((cancelled_orders) * 100 AS HUGEINT)) * 10000 + abs(CAST((orders) * 100 AS HUGEINT))) // (2 * abs(CAST((orders) * 100 AS HUGEINT)))) AS DECIMAL(38,0)) * 0.01 END AS cancel_rate_pct,
       CASE WHEN (orders) <> 0 THEN CAST(sign(returned_orders) * sign(orders) * ((2 * abs(CAST((returned_orders) * 100 AS HUGEINT)) * 10000 + abs(CAST((orders) * 100 AS HUGEINT))) // (2 * abs(CAST((orders) * 100 AS HUGEINT)))) AS DECIMAL(38,0)) * 0.01 END AS return_rate_pct
FROM g ORDER BY orders DESC, ship_state NULLS FIRST

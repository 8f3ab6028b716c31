-- Shipments per order month and shipping state, with mean days to shipment and to delivery.
-- DuckDB dialect; tables are views named after the stored tables.
WITH placed AS (SELECT DISTINCT order_id, order_date, ship_state FROM shop_orders),
sent AS (SELECT DISTINCT shipment_id, order_id, shipped_date, delivered_date FROM shipments),
days AS (
    SELECT strftime(order_date, '%Y-%m') AS month, ship_state, delivered_date,
           datediff('day', order_date, shipped_date) AS to_ship, datediff('day', order_date, delivered_date) AS to_delivery
    FROM sent JOIN placed USING (order_id)
)
SELECT month, ship_state, count(*) AS shipments, count(*) FILTER (WHERE delivered_date IS NULL) AS undelivered,
       CAST(round(avg(to_ship), 2) AS DECIMAL(38,2)) AS avg_days_to_ship,
       CAST(round(avg(to_delivery), 2) AS DECIMAL(38,2)) AS avg_days_to_delivery
FROM days GROUP BY month, ship_state

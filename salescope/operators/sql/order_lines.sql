-- Distinct orders joined to their distinct lines.
-- DuckDB dialect; tables are views named after the five shop tables.
SELECT i.order_item_id, o.order_id, o.customer_id, o.order_date, o.order_status, o.ship_state, i.product_id, i.quantity, i.unit_price
FROM (SELECT DISTINCT * FROM shop_orders) o JOIN (SELECT DISTINCT * FROM order_items) i ON i.order_id = o.order_id

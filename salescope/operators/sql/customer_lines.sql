-- Customers to orders to lines.
-- DuckDB dialect; tables are views named after the five shop tables.
SELECT i.order_item_id, o.order_id, o.order_date, o.order_status, c.customer_id, c.customer_name, c.segment, i.product_id, i.quantity, i.unit_price
FROM (SELECT DISTINCT * FROM customers) c JOIN (SELECT DISTINCT * FROM shop_orders) o ON o.customer_id = c.customer_id JOIN (SELECT DISTINCT * FROM order_items) i ON i.order_id = o.order_id

-- Every orders row as stored.
-- DuckDB dialect; tables are views named after the five shop tables.
SELECT order_id, customer_id, order_date, order_status, ship_state FROM shop_orders

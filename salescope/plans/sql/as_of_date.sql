-- Latest order date over all orders.
-- DuckDB dialect; tables are views named after the five shop tables.
SELECT max(order_date) AS as_of_date FROM shop_orders

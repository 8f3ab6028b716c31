-- The sample statement of the SQL entry point: completed revenue per segment and year.
-- DuckDB dialect; tables are views named after the five shop tables.
SELECT c.segment, year(o.order_date) AS year, sum(i.quantity * i.unit_price) AS revenue
FROM (SELECT DISTINCT * FROM shop_orders) o
JOIN (SELECT DISTINCT * FROM order_items) i ON i.order_id = o.order_id
JOIN (SELECT DISTINCT * FROM customers) c ON c.customer_id = o.customer_id
WHERE o.order_status = 'Completed'
GROUP BY c.segment, year(o.order_date)

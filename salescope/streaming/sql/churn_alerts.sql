-- Idle spells of more than 90 days, closed or open; DuckDB dialect.
WITH days AS (SELECT DISTINCT customer_id, order_date FROM shop_orders WHERE order_status = 'Completed'),
spells AS (SELECT *, lead(order_date) OVER (PARTITION BY customer_id ORDER BY order_date) AS returned_on FROM days)
SELECT customer_id, customer_name, order_date AS last_order_date, order_date + 91 AS at_risk_from, returned_on
FROM spells JOIN (SELECT DISTINCT customer_id, customer_name FROM customers) USING (customer_id)
WHERE coalesce(returned_on, (SELECT max(order_date) FROM shop_orders)) - order_date > 90

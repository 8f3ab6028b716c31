-- Signup date, first completed order and days between per known buyer.
-- DuckDB dialect; tables are views named after the five shop tables.
WITH first AS (
    SELECT customer_id, min(order_date) AS first_order_date FROM (SELECT DISTINCT * FROM shop_orders) o WHERE order_status = 'Completed' GROUP BY customer_id
)
SELECT c.customer_id, c.signup_date, f.first_order_date, CAST(date_diff('day', c.signup_date, f.first_order_date) AS BIGINT) AS days_to_first_order
FROM first f JOIN (SELECT DISTINCT * FROM customers) c ON c.customer_id = f.customer_id

-- One wide row per customer id.
-- DuckDB dialect; tables are views named after the five shop tables.
WITH o AS (SELECT DISTINCT * FROM shop_orders), sales AS (
    SELECT o.order_id, o.customer_id, o.order_date, o.ship_state, i.product_id, i.quantity, i.unit_price,
           i.quantity * i.unit_price AS line_revenue
    FROM (SELECT DISTINCT * FROM shop_orders) o JOIN (SELECT DISTINCT * FROM order_items) i ON i.order_id = o.order_id
    WHERE o.order_status = 'Completed'
),
per AS (
    SELECT customer_id, count(*) AS orders_total,
           count(*) FILTER (WHERE order_status = 'Completed') AS completed_orders,
           count(*) FILTER (WHERE order_status = 'Cancelled') AS cancelled_orders,
           count(*) FILTER (WHERE order_status = 'Returned') AS returned_orders,
           min(order_date) AS first_order_date,
           max(order_date) FILTER (WHERE order_status = 'Completed') AS last_completed_date
    FROM o GROUP BY customer_id
),
rev AS (SELECT customer_id, sum(line_revenue) AS revenue FROM sales GROUP BY customer_id)
SELECT c.customer_id, coalesce(per.orders_total, 0) AS orders_total, coalesce(per.completed_orders, 0) AS completed_orders,
       coalesce(per.cancelled_orders, 0) AS cancelled_orders, coalesce(per.returned_orders, 0) AS returned_orders,
       per.first_order_date, per.last_completed_date,
       coalesce(CAST(round(rev.revenue, 2) AS DECIMAL(38,2)), 0.00) AS lifetime_revenue,
       CASE WHEN per.last_completed_date IS NULL THEN NULL ELSE date_diff('day', per.last_completed_date, (SELECT max(order_date) FROM shop_orders)) > 90 END AS is_churned
FROM (SELECT DISTINCT customer_id FROM customers) c
LEFT JOIN per ON per.customer_id = c.customer_id LEFT JOIN rev ON rev.customer_id = c.customer_id

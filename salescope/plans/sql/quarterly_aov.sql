-- Average completed order value per quarter.
-- DuckDB dialect; tables are views named after the five shop tables.
WITH sales AS (
    SELECT o.order_id, o.customer_id, o.order_date, o.ship_state, i.product_id, i.quantity, i.unit_price,
           i.quantity * i.unit_price AS line_revenue
    FROM (SELECT DISTINCT * FROM shop_orders) o JOIN (SELECT DISTINCT * FROM order_items) i ON i.order_id = o.order_id
    WHERE o.order_status = 'Completed'
),
g AS (
    SELECT strftime(order_date, '%Y') || '-Q' || CAST(quarter(order_date) AS VARCHAR) AS quarter,
           sum(line_revenue) AS revenue, count(DISTINCT order_id) AS orders
    FROM sales GROUP BY 1
)
SELECT quarter, CASE WHEN (orders) <> 0 THEN CAST(sign(revenue) * sign(orders) * ((2 * abs(CAST((revenue) * 100 AS HUGEINT)) * 100 + abs(CAST((orders) * 100 AS HUGEINT))) // (2 * abs(CAST((orders) * 100 AS HUGEINT)))) AS DECIMAL(38,0)) * 0.01 END AS avg_order_value FROM g ORDER BY quarter

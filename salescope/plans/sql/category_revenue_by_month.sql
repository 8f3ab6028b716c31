-- Completed units and revenue per month and category name.
-- DuckDB dialect; tables are views named after the five shop tables.
WITH sales AS (
    SELECT o.order_id, o.customer_id, o.order_date, o.ship_state, i.product_id, i.quantity, i.unit_price,
           i.quantity * i.unit_price AS line_revenue
    FROM (SELECT DISTINCT * FROM shop_orders) o JOIN (SELECT DISTINCT * FROM order_items) i ON i.order_id = o.order_id
    WHERE o.order_status = 'Completed'
),
psales AS (
    SELECT s.*, p.product_name, p.category_id, p.unit_cost, c.category_name
    FROM sales s JOIN (SELECT DISTINCT * FROM products) p ON p.product_id = s.product_id JOIN (SELECT DISTINCT * FROM categories) c ON c.category_id = p.category_id
)
SELECT strftime(order_date, '%Y-%m') AS month, category_name, CAST(sum(quantity) AS BIGINT) AS units_sold, CAST(round(sum(line_revenue), 2) AS DECIMAL(38,2)) AS revenue
FROM psales GROUP BY 1, 2 ORDER BY 1, 2

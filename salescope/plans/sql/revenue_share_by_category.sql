-- Revenue and share of all known-category revenue per category name.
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
),
g AS (SELECT category_name, sum(line_revenue) AS revenue FROM psales GROUP BY category_name),
t AS (SELECT sum(revenue) AS total FROM g)
SELECT category_name, CAST(round(revenue, 2) AS DECIMAL(38,2)) AS revenue, CASE WHEN (t.total) <> 0 THEN CAST(sign(revenue) * sign(t.total) * ((2 * abs(CAST((revenue) * 100 AS HUGEINT)) * 10000 + abs(CAST((t.total) * 100 AS HUGEINT))) // (2 * abs(CAST((t.total) * 100 AS HUGEINT)))) AS DECIMAL(38,0)) * 0.01 END AS share_pct
FROM g, t ORDER BY revenue DESC NULLS LAST, category_name

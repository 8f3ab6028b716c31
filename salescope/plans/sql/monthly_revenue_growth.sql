-- Completed revenue per month and change from the previous month present.
-- DuckDB dialect; tables are views named after the five shop tables.
WITH sales AS (
    SELECT o.order_id, o.customer_id, o.order_date, o.ship_state, i.product_id, i.quantity, i.unit_price,
           i.quantity * i.unit_price AS line_revenue
    FROM (SELECT DISTINCT * FROM shop_orders) o JOIN (SELECT DISTINCT * FROM order_items) i ON i.order_id = o.order_id
    WHERE o.order_status = 'Completed'
),
g AS (SELECT strftime(order_date, '%Y-%m') AS p, sum(line_revenue) AS revenue FROM sales GROUP BY 1)
SELECT p AS month, CAST(round(revenue, 2) AS DECIMAL(38,2)) AS revenue,
       CASE WHEN (prev) <> 0 THEN CAST(sign(revenue - prev) * sign(prev) * ((2 * abs(CAST((revenue - prev) * 100 AS HUGEINT)) * 10000 + abs(CAST((prev) * 100 AS HUGEINT))) // (2 * abs(CAST((prev) * 100 AS HUGEINT)))) AS DECIMAL(38,0)) * 0.01 END AS mom_growth_pct
FROM (SELECT p, revenue, lag(revenue) OVER (ORDER BY p) AS prev FROM g) ORDER BY p

-- Manifest of running the twelve business reports: each ok, with its own row count.
-- DuckDB dialect; tables are views named after the five shop tables.
SELECT 'monthly_revenue' AS report, 'ok' AS status, (SELECT count(*) FROM (
WITH sales AS (
    SELECT o.order_id, o.customer_id, o.order_date, o.ship_state, i.product_id, i.quantity, i.unit_price,
           i.quantity * i.unit_price AS line_revenue
    FROM (SELECT DISTINCT * FROM shop_orders) o JOIN (SELECT DISTINCT * FROM order_items) i ON i.order_id = o.order_id
    WHERE o.order_status = 'Completed'
)
SELECT strftime(order_date, '%Y-%m') AS month, CAST(round(sum(line_revenue), 2) AS DECIMAL(38,2)) AS revenue, count(DISTINCT order_id) AS orders_count
FROM sales GROUP BY 1 ORDER BY 1
)) AS row_count, CAST(NULL AS VARCHAR) AS error
UNION ALL
SELECT 'top_customers' AS report, 'ok' AS status, (SELECT count(*) FROM (
WITH sales AS (
    SELECT o.order_id, o.customer_id, o.order_date, o.ship_state, i.product_id, i.quantity, i.unit_price,
           i.quantity * i.unit_price AS line_revenue
    FROM (SELECT DISTINCT * FROM shop_orders) o JOIN (SELECT DISTINCT * FROM order_items) i ON i.order_id = o.order_id
    WHERE o.order_status = 'Completed'
)
SELECT c.customer_id, c.customer_name, c.segment, CAST(round(sum(s.line_revenue), 2) AS DECIMAL(38,2)) AS lifetime_revenue, count(DISTINCT s.order_id) AS total_orders
FROM sales s JOIN (SELECT DISTINCT * FROM customers) c ON c.customer_id = s.customer_id
GROUP BY c.customer_id, c.customer_name, c.segment
ORDER BY sum(s.line_revenue) DESC NULLS LAST, c.customer_id LIMIT 10
)) AS row_count, CAST(NULL AS VARCHAR) AS error
UNION ALL
SELECT 'top_products' AS report, 'ok' AS status, (SELECT count(*) FROM (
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
SELECT product_id, product_name, category_name, CAST(sum(quantity) AS BIGINT) AS units_sold, CAST(round(sum(line_revenue), 2) AS DECIMAL(38,2)) AS revenue
FROM psales GROUP BY product_id, product_name, category_name
ORDER BY sum(line_revenue) DESC NULLS LAST, product_id LIMIT 10
)) AS row_count, CAST(NULL AS VARCHAR) AS error
UNION ALL
SELECT 'category_margin' AS report, 'ok' AS status, (SELECT count(*) FROM (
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
g AS (
    SELECT category_name, sum(line_revenue) AS revenue, sum(quantity * unit_cost) AS total_cost,
           sum(quantity * (unit_price - unit_cost)) AS gross_profit
    FROM psales GROUP BY category_name
)
SELECT category_name, CAST(round(revenue, 2) AS DECIMAL(38,2)) AS revenue, CAST(round(total_cost, 2) AS DECIMAL(38,2)) AS total_cost, CAST(round(gross_profit, 2) AS DECIMAL(38,2)) AS gross_profit,
       CASE WHEN (revenue) <> 0 THEN CAST(sign(gross_profit) * sign(revenue) * ((2 * abs(CAST((gross_profit) * 100 AS HUGEINT)) * 10000 + abs(CAST((revenue) * 100 AS HUGEINT))) // (2 * abs(CAST((revenue) * 100 AS HUGEINT)))) AS DECIMAL(38,0)) * 0.01 END AS margin_pct
FROM g ORDER BY gross_profit DESC NULLS LAST, category_name
)) AS row_count, CAST(NULL AS VARCHAR) AS error
UNION ALL
SELECT 'repeat_purchase_rate' AS report, 'ok' AS status, (SELECT count(*) FROM (
WITH counts AS (
    SELECT customer_id, count(*) AS n FROM (SELECT DISTINCT * FROM shop_orders) o WHERE order_status = 'Completed' GROUP BY customer_id
)
SELECT count(*) AS total_customers_with_orders,
       CAST(sum(CASE WHEN n > 1 THEN 1 ELSE 0 END) AS BIGINT) AS repeat_customers,
       CASE WHEN (count(*)) <> 0 THEN CAST(sign(sum(CASE WHEN n > 1 THEN 1 ELSE 0 END)) * sign(count(*)) * ((2 * abs(CAST((sum(CASE WHEN n > 1 THEN 1 ELSE 0 END)) * 100 AS HUGEINT)) * 10000 + abs(CAST((count(*)) * 100 AS HUGEINT))) // (2 * abs(CAST((count(*)) * 100 AS HUGEINT)))) AS DECIMAL(38,0)) * 0.01 END AS repeat_purchase_rate_pct
FROM counts
)) AS row_count, CAST(NULL AS VARCHAR) AS error
UNION ALL
SELECT 'quarterly_aov' AS report, 'ok' AS status, (SELECT count(*) FROM (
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
)) AS row_count, CAST(NULL AS VARCHAR) AS error
UNION ALL
SELECT 'customer_acquisition' AS report, 'ok' AS status, (SELECT count(*) FROM (
SELECT strftime(signup_date, '%Y-%m') AS signup_month, count(*) AS new_customers
FROM (SELECT DISTINCT * FROM customers) c GROUP BY 1 ORDER BY 1 NULLS FIRST
)) AS row_count, CAST(NULL AS VARCHAR) AS error
UNION ALL
SELECT 'churn_risk' AS report, 'ok' AS status, (SELECT count(*) FROM (
WITH last AS (
    SELECT customer_id, max(order_date) AS last_order_date FROM (SELECT DISTINCT * FROM shop_orders) o WHERE order_status = 'Completed' GROUP BY customer_id
)
SELECT c.customer_id, c.customer_name, l.last_order_date,
       CAST(date_diff('day', l.last_order_date, (SELECT max(order_date) FROM shop_orders)) AS BIGINT) AS days_since_last_order
FROM last l JOIN (SELECT DISTINCT * FROM customers) c ON c.customer_id = l.customer_id
WHERE date_diff('day', l.last_order_date, (SELECT max(order_date) FROM shop_orders)) > 90
ORDER BY days_since_last_order DESC, c.customer_id
)) AS row_count, CAST(NULL AS VARCHAR) AS error
UNION ALL
SELECT 'revenue_by_state' AS report, 'ok' AS status, (SELECT count(*) FROM (
WITH sales AS (
    SELECT o.order_id, o.customer_id, o.order_date, o.ship_state, i.product_id, i.quantity, i.unit_price,
           i.quantity * i.unit_price AS line_revenue
    FROM (SELECT DISTINCT * FROM shop_orders) o JOIN (SELECT DISTINCT * FROM order_items) i ON i.order_id = o.order_id
    WHERE o.order_status = 'Completed'
)
SELECT ship_state, CAST(round(sum(line_revenue), 2) AS DECIMAL(38,2)) AS revenue, count(DISTINCT order_id) AS orders_count
FROM sales GROUP BY ship_state ORDER BY sum(line_revenue) DESC NULLS LAST, ship_state NULLS FIRST
)) AS row_count, CAST(NULL AS VARCHAR) AS error
UNION ALL
SELECT 'order_status_mix' AS report, 'ok' AS status, (SELECT count(*) FROM (
WITH g AS (SELECT order_status, count(*) AS order_count FROM (SELECT DISTINCT * FROM shop_orders) o GROUP BY order_status)
SELECT order_status, order_count, CASE WHEN ((SELECT sum(order_count) FROM g)) <> 0 THEN CAST(sign(order_count) * sign((SELECT sum(order_count) FROM g)) * ((2 * abs(CAST((order_count) * 100 AS HUGEINT)) * 10000 + abs(CAST(((SELECT sum(order_count) FROM g)) * 100 AS HUGEINT))) // (2 * abs(CAST(((SELECT sum(order_count) FROM g)) * 100 AS HUGEINT)))) AS DECIMAL(38,0)) * 0.01 END AS pct_of_total
FROM g ORDER BY order_count DESC, order_status NULLS FIRST
)) AS row_count, CAST(NULL AS VARCHAR) AS error
UNION ALL
SELECT 'customer_rfm' AS report, 'ok' AS status, (SELECT count(*) FROM (
WITH sales AS (
    SELECT o.order_id, o.customer_id, o.order_date, o.ship_state, i.product_id, i.quantity, i.unit_price,
           i.quantity * i.unit_price AS line_revenue
    FROM (SELECT DISTINCT * FROM shop_orders) o JOIN (SELECT DISTINCT * FROM order_items) i ON i.order_id = o.order_id
    WHERE o.order_status = 'Completed'
),
g AS (
    SELECT customer_id, max(order_date) AS last_order_date, count(DISTINCT order_id) AS frequency, sum(line_revenue) AS monetary
    FROM sales GROUP BY customer_id
)
SELECT c.customer_id, c.customer_name, CAST(date_diff('day', g.last_order_date, (SELECT max(order_date) FROM shop_orders)) AS BIGINT) AS recency_days,
       g.frequency, CAST(round(g.monetary, 2) AS DECIMAL(38,2)) AS monetary
FROM g JOIN (SELECT DISTINCT * FROM customers) c ON c.customer_id = g.customer_id
ORDER BY g.monetary DESC NULLS LAST, c.customer_id
)) AS row_count, CAST(NULL AS VARCHAR) AS error
UNION ALL
SELECT 'yoy_revenue_growth' AS report, 'ok' AS status, (SELECT count(*) FROM (
WITH sales AS (
    SELECT o.order_id, o.customer_id, o.order_date, o.ship_state, i.product_id, i.quantity, i.unit_price,
           i.quantity * i.unit_price AS line_revenue
    FROM (SELECT DISTINCT * FROM shop_orders) o JOIN (SELECT DISTINCT * FROM order_items) i ON i.order_id = o.order_id
    WHERE o.order_status = 'Completed'
),
g AS (SELECT strftime(order_date, '%Y') AS p, sum(line_revenue) AS revenue FROM sales GROUP BY 1)
SELECT p AS year, CAST(round(revenue, 2) AS DECIMAL(38,2)) AS revenue,
       CASE WHEN (prev) <> 0 THEN CAST(sign(revenue - prev) * sign(prev) * ((2 * abs(CAST((revenue - prev) * 100 AS HUGEINT)) * 10000 + abs(CAST((prev) * 100 AS HUGEINT))) // (2 * abs(CAST((prev) * 100 AS HUGEINT)))) AS DECIMAL(38,0)) * 0.01 END AS yoy_growth_pct
FROM (SELECT p, revenue, lag(revenue) OVER (ORDER BY p) AS prev FROM g) ORDER BY p
)) AS row_count, CAST(NULL AS VARCHAR) AS error

-- Three highest-revenue customers per segment.
-- DuckDB dialect; tables are views named after the five shop tables.
WITH sales AS (
    SELECT o.order_id, o.customer_id, o.order_date, o.ship_state, i.product_id, i.quantity, i.unit_price,
           i.quantity * i.unit_price AS line_revenue
    FROM (SELECT DISTINCT * FROM shop_orders) o JOIN (SELECT DISTINCT * FROM order_items) i ON i.order_id = o.order_id
    WHERE o.order_status = 'Completed'
),
g AS (
    SELECT c.segment, c.customer_id, c.customer_name, sum(s.line_revenue) AS revenue, count(DISTINCT s.order_id) AS total_orders
    FROM sales s JOIN (SELECT DISTINCT * FROM customers) c ON c.customer_id = s.customer_id GROUP BY c.segment, c.customer_id, c.customer_name
),
r AS (SELECT *, row_number() OVER (PARTITION BY segment ORDER BY revenue DESC NULLS LAST, customer_id) AS rank_in_segment FROM g)
SELECT segment, CAST(rank_in_segment AS INTEGER) AS rank_in_segment, customer_id, customer_name, CAST(round(revenue, 2) AS DECIMAL(38,2)) AS lifetime_revenue, total_orders
FROM r WHERE rank_in_segment <= 3 ORDER BY segment NULLS FIRST, rank_in_segment

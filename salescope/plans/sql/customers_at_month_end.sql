-- Churn risk and RFM values per buyer at the end of the month before the latest order.
-- DuckDB dialect; tables are views named after the stored tables.
WITH month_end AS (SELECT CAST(date_trunc('month', max(order_date)) - INTERVAL 1 DAY AS DATE) AS as_of FROM shop_orders),
completed AS (
    SELECT DISTINCT o.* FROM shop_orders o, month_end WHERE order_status = 'Completed' AND order_date <= as_of
),
buyers AS (SELECT customer_id, max(order_date) AS last_order FROM completed GROUP BY customer_id),
sales AS (
    SELECT c.customer_id, max(c.order_date) AS last_sale, count(DISTINCT c.order_id) AS frequency, sum(i.quantity * i.unit_price) AS monetary
    FROM completed c JOIN (SELECT DISTINCT * FROM order_items) i USING (order_id) GROUP BY c.customer_id
)
SELECT as_of, b.customer_id, k.customer_name, datediff('day', last_order, as_of) AS days_since_last_order,
       datediff('day', last_order, as_of) > 90 AS at_risk, datediff('day', last_sale, as_of) AS recency_days,
       coalesce(frequency, 0) AS frequency, CAST(round(monetary, 2) AS DECIMAL(38,2)) AS monetary
FROM buyers b JOIN (SELECT DISTINCT customer_id, customer_name FROM customers) k USING (customer_id)
LEFT JOIN sales USING (customer_id), month_end

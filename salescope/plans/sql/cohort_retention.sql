-- Cohort size and active customers per signup month and months since signup.
-- DuckDB dialect; tables are views named after the five shop tables.
WITH cohorts AS (
    SELECT DISTINCT customer_id, date_trunc('month', signup_date) AS cohort FROM customers WHERE signup_date IS NOT NULL
),
sizes AS (SELECT cohort, count(DISTINCT customer_id) AS cohort_size FROM cohorts GROUP BY cohort),
active AS (SELECT DISTINCT customer_id, date_trunc('month', order_date) AS m FROM shop_orders WHERE order_status = 'Completed')
SELECT strftime(c.cohort, '%Y-%m') AS cohort_month,
       CAST((year(a.m) * 12 + month(a.m)) - (year(c.cohort) * 12 + month(c.cohort)) AS INTEGER) AS months_since_signup,
       s.cohort_size, count(DISTINCT c.customer_id) AS active_customers
FROM cohorts c JOIN active a ON a.customer_id = c.customer_id JOIN sizes s ON s.cohort = c.cohort
GROUP BY c.cohort, 2, s.cohort_size ORDER BY c.cohort, 2

-- Stored or derived email per distinct customer row.
-- DuckDB dialect; tables are views named after the five shop tables.
SELECT customer_id,
       coalesce(email, replace(lower(customer_name), ' ', '.') || CAST(customer_id AS VARCHAR) || '@example.com') AS email,
       email IS NULL AND customer_name IS NOT NULL AS derived
FROM (SELECT DISTINCT * FROM customers) c

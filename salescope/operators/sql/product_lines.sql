-- Lines with their order, product and category.
-- DuckDB dialect; tables are views named after the five shop tables.
SELECT i.order_item_id, o.order_id, o.order_date, o.order_status, p.product_id, p.product_name, c.category_id, c.category_name,
       i.quantity, i.unit_price, p.unit_price AS list_price, p.unit_cost
FROM (SELECT DISTINCT * FROM order_items) i JOIN (SELECT DISTINCT * FROM shop_orders) o ON o.order_id = i.order_id JOIN (SELECT DISTINCT * FROM products) p ON p.product_id = i.product_id JOIN (SELECT DISTINCT * FROM categories) c ON c.category_id = p.category_id

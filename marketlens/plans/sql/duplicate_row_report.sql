SELECT 'customers_dataset' AS table_name, (SELECT COUNT(*) FROM customers_dataset) AS row_count, (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM customers_dataset)) AS distinct_rows
UNION ALL
SELECT 'orders_dataset' AS table_name, (SELECT COUNT(*) FROM orders_dataset) AS row_count, (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM orders_dataset)) AS distinct_rows
UNION ALL
SELECT 'order_reviews_dataset' AS table_name, (SELECT COUNT(*) FROM order_reviews_dataset) AS row_count, (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM order_reviews_dataset)) AS distinct_rows
UNION ALL
SELECT 'product_category_name_translation' AS table_name, (SELECT COUNT(*) FROM product_category_name_translation) AS row_count, (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM product_category_name_translation)) AS distinct_rows
UNION ALL
SELECT 'geolocation_dataset' AS table_name, (SELECT COUNT(*) FROM geolocation_dataset) AS row_count, (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM geolocation_dataset)) AS distinct_rows
UNION ALL
SELECT 'order_payments_dataset' AS table_name, (SELECT COUNT(*) FROM order_payments_dataset) AS row_count, (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM order_payments_dataset)) AS distinct_rows
UNION ALL
SELECT 'sellers_dataset' AS table_name, (SELECT COUNT(*) FROM sellers_dataset) AS row_count, (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM sellers_dataset)) AS distinct_rows
UNION ALL
SELECT 'order_items_dataset' AS table_name, (SELECT COUNT(*) FROM order_items_dataset) AS row_count, (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM order_items_dataset)) AS distinct_rows
UNION ALL
SELECT 'products_dataset' AS table_name, (SELECT COUNT(*) FROM products_dataset) AS row_count, (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM products_dataset)) AS distinct_rows

WITH customers AS (SELECT DISTINCT * FROM customers_dataset),
sellers AS (SELECT DISTINCT * FROM sellers_dataset),
products AS (SELECT DISTINCT * FROM products_dataset),
orders AS (SELECT DISTINCT *, customer_id IS NULL OR customer_id IN (SELECT customer_id FROM customers WHERE customer_id IS NOT NULL) AS fine FROM orders_dataset),
known AS (SELECT order_id FROM orders WHERE fine),
items AS (SELECT DISTINCT *, order_id IN (FROM known) AND product_id IN (SELECT product_id FROM products) AND seller_id IN (SELECT seller_id FROM sellers) AS fine FROM order_items_dataset),
payments AS (SELECT DISTINCT *, order_id IN (FROM known) AS fine FROM order_payments_dataset),
reviews AS (SELECT DISTINCT *, order_id IN (FROM known) AS fine FROM order_reviews_dataset),
counts AS (
    SELECT 'customers_dataset' AS table_name, (SELECT count(*) FROM customers_dataset) AS rows_read, count(*) AS different, 0 AS faulty,
           count(*) FILTER (customer_state <> upper(trim(customer_state, ' '))) AS corrected FROM customers
    UNION ALL SELECT 'sellers_dataset', (SELECT count(*) FROM sellers_dataset), count(*), 0, 0 FROM sellers
    UNION ALL SELECT 'products_dataset', (SELECT count(*) FROM products_dataset), count(*), count(*) - count(DISTINCT product_id), 0 FROM products
    UNION ALL SELECT 'geolocation_dataset', (SELECT count(*) FROM geolocation_dataset), count(*), 0, 0 FROM (SELECT DISTINCT * FROM geolocation_dataset)
    UNION ALL SELECT 'product_category_name_translation', (SELECT count(*) FROM product_category_name_translation), count(*), 0, 0
              FROM (SELECT DISTINCT * FROM product_category_name_translation)
    UNION ALL SELECT 'orders_dataset', (SELECT count(*) FROM orders_dataset), count(*), count(*) FILTER (NOT fine),
              count(*) FILTER (fine AND order_status <> lower(trim(order_status, ' '))) FROM orders
    UNION ALL SELECT 'order_items_dataset', (SELECT count(*) FROM order_items_dataset), count(*), count(*) FILTER (NOT fine), 0 FROM items
    UNION ALL SELECT 'order_payments_dataset', (SELECT count(*) FROM order_payments_dataset), count(*), count(*) FILTER (NOT fine), 0 FROM payments
    UNION ALL SELECT 'order_reviews_dataset', (SELECT count(*) FROM order_reviews_dataset), count(*), count(*) FILTER (NOT fine), 0 FROM reviews
)
SELECT table_name, rows_read, rows_read - different AS repeats_dropped, CAST(faulty AS BIGINT) AS rows_quarantined,
       different - faulty AS rows_written, CAST(corrected AS BIGINT) AS rows_corrected
FROM counts

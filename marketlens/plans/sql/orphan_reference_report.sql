SELECT 'orders_dataset.customer_id' AS reference,
       COUNT(customer_id) AS child_rows,
       COUNT(*) FILTER (WHERE customer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM customers_dataset x WHERE x.customer_id = ch.customer_id)) AS orphan_rows,
       COUNT(*) FILTER (WHERE customer_id IS NULL) AS null_rows
FROM orders_dataset ch
UNION ALL
SELECT 'order_items_dataset.order_id' AS reference,
       COUNT(order_id) AS child_rows,
       COUNT(*) FILTER (WHERE order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM orders_dataset x WHERE x.order_id = ch.order_id)) AS orphan_rows,
       COUNT(*) FILTER (WHERE order_id IS NULL) AS null_rows
FROM order_items_dataset ch
UNION ALL
SELECT 'order_payments_dataset.order_id' AS reference,
       COUNT(order_id) AS child_rows,
       COUNT(*) FILTER (WHERE order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM orders_dataset x WHERE x.order_id = ch.order_id)) AS orphan_rows,
       COUNT(*) FILTER (WHERE order_id IS NULL) AS null_rows
FROM order_payments_dataset ch
UNION ALL
SELECT 'order_reviews_dataset.order_id' AS reference,
       COUNT(order_id) AS child_rows,
       COUNT(*) FILTER (WHERE order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM orders_dataset x WHERE x.order_id = ch.order_id)) AS orphan_rows,
       COUNT(*) FILTER (WHERE order_id IS NULL) AS null_rows
FROM order_reviews_dataset ch
UNION ALL
SELECT 'order_items_dataset.product_id' AS reference,
       COUNT(product_id) AS child_rows,
       COUNT(*) FILTER (WHERE product_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM products_dataset x WHERE x.product_id = ch.product_id)) AS orphan_rows,
       COUNT(*) FILTER (WHERE product_id IS NULL) AS null_rows
FROM order_items_dataset ch
UNION ALL
SELECT 'order_items_dataset.seller_id' AS reference,
       COUNT(seller_id) AS child_rows,
       COUNT(*) FILTER (WHERE seller_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM sellers_dataset x WHERE x.seller_id = ch.seller_id)) AS orphan_rows,
       COUNT(*) FILTER (WHERE seller_id IS NULL) AS null_rows
FROM order_items_dataset ch
UNION ALL
SELECT 'products_dataset.product_category_name' AS reference,
       COUNT(product_category_name) AS child_rows,
       COUNT(*) FILTER (WHERE product_category_name IS NOT NULL AND NOT EXISTS (SELECT 1 FROM product_category_name_translation x WHERE x.product_category_name = ch.product_category_name)) AS orphan_rows,
       COUNT(*) FILTER (WHERE product_category_name IS NULL) AS null_rows
FROM products_dataset ch

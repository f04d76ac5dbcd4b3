SELECT 'customers_dataset' AS table_name, 'customer_id' AS column_name, COUNT(*) AS row_count,
       COUNT(*) FILTER (WHERE customer_id IS NULL) AS missing_count FROM customers_dataset
UNION ALL
SELECT 'customers_dataset' AS table_name, 'customer_unique_id' AS column_name, COUNT(*) AS row_count,
       COUNT(*) FILTER (WHERE customer_unique_id IS NULL) AS missing_count FROM customers_dataset
UNION ALL
SELECT 'customers_dataset' AS table_name, 'customer_zip_code_prefix' AS column_name, COUNT(*) AS row_count,
       COUNT(*) FILTER (WHERE customer_zip_code_prefix IS NULL) AS missing_count FROM customers_dataset
UNION ALL
SELECT 'customers_dataset' AS table_name, 'customer_city' AS column_name, COUNT(*) AS row_count,
       COUNT(*) FILTER (WHERE customer_city IS NULL) AS missing_count FROM customers_dataset
UNION ALL
SELECT 'customers_dataset' AS table_name, 'customer_state' AS column_name, COUNT(*) AS row_count,
       COUNT(*) FILTER (WHERE customer_state IS NULL) AS missing_count FROM customers_dataset
UNION ALL
SELECT 'orders_dataset' AS table_name, 'order_id' AS column_name, COUNT(*) AS row_count,
       COUNT(*) FILTER (WHERE order_id IS NULL) AS missing_count FROM orders_dataset
UNION ALL
SELECT 'orders_dataset' AS table_name, 'customer_id' AS column_name, COUNT(*) AS row_count,
       COUNT(*) FILTER (WHERE customer_id IS NULL) AS missing_count FROM orders_dataset
UNION ALL
SELECT 'orders_dataset' AS table_name, 'order_status' AS column_name, COUNT(*) AS row_count,
       COUNT(*) FILTER (WHERE order_status IS NULL) AS missing_count FROM orders_dataset
UNION ALL
SELECT 'orders_dataset' AS table_name, 'order_purchase_timestamp' AS column_name, COUNT(*) AS row_count,
       COUNT(*) FILTER (WHERE order_purchase_timestamp IS NULL) AS missing_count FROM orders_dataset
UNION ALL
SELECT 'orders_dataset' AS table_name, 'order_approved_at' AS column_name, COUNT(*) AS row_count,
       COUNT(*) FILTER (WHERE order_approved_at IS NULL) AS missing_count FROM orders_dataset
UNION ALL
SELECT 'orders_dataset' AS table_name, 'order_delivered_carrier_date' AS column_name, COUNT(*) AS row_count,
       COUNT(*) FILTER (WHERE order_delivered_carrier_date IS NULL) AS missing_count FROM orders_dataset
UNION ALL
SELECT 'orders_dataset' AS table_name, 'order_delivered_customer_date' AS column_name, COUNT(*) AS row_count,
       COUNT(*) FILTER (WHERE order_delivered_customer_date IS NULL) AS missing_count FROM orders_dataset
UNION ALL
SELECT 'orders_dataset' AS table_name, 'order_estimated_delivery_date' AS column_name, COUNT(*) AS row_count,
       COUNT(*) FILTER (WHERE order_estimated_delivery_date IS NULL) AS missing_count FROM orders_dataset
UNION ALL
SELECT 'order_reviews_dataset' AS table_name, 'review_id' AS column_name, COUNT(*) AS row_count,
       COUNT(*) FILTER (WHERE review_id IS NULL) AS missing_count FROM order_reviews_dataset
UNION ALL
SELECT 'order_reviews_dataset' AS table_name, 'order_id' AS column_name, COUNT(*) AS row_count,
       COUNT(*) FILTER (WHERE order_id IS NULL) AS missing_count FROM order_reviews_dataset
UNION ALL
SELECT 'order_reviews_dataset' AS table_name, 'review_score' AS column_name, COUNT(*) AS row_count,
       COUNT(*) FILTER (WHERE review_score IS NULL) AS missing_count FROM order_reviews_dataset
UNION ALL
SELECT 'order_reviews_dataset' AS table_name, 'review_comment_title' AS column_name, COUNT(*) AS row_count,
       COUNT(*) FILTER (WHERE review_comment_title IS NULL) AS missing_count FROM order_reviews_dataset
UNION ALL
SELECT 'order_reviews_dataset' AS table_name, 'review_comment_message' AS column_name, COUNT(*) AS row_count,
       COUNT(*) FILTER (WHERE review_comment_message IS NULL) AS missing_count FROM order_reviews_dataset
UNION ALL
SELECT 'order_reviews_dataset' AS table_name, 'review_creation_date' AS column_name, COUNT(*) AS row_count,
       COUNT(*) FILTER (WHERE review_creation_date IS NULL) AS missing_count FROM order_reviews_dataset
UNION ALL
SELECT 'order_reviews_dataset' AS table_name, 'review_answer_timestamp' AS column_name, COUNT(*) AS row_count,
       COUNT(*) FILTER (WHERE review_answer_timestamp IS NULL) AS missing_count FROM order_reviews_dataset
UNION ALL
SELECT 'product_category_name_translation' AS table_name, 'product_category_name' AS column_name, COUNT(*) AS row_count,
       COUNT(*) FILTER (WHERE product_category_name IS NULL) AS missing_count FROM product_category_name_translation
UNION ALL
SELECT 'product_category_name_translation' AS table_name, 'product_category_name_english' AS column_name, COUNT(*) AS row_count,
       COUNT(*) FILTER (WHERE product_category_name_english IS NULL) AS missing_count FROM product_category_name_translation
UNION ALL
SELECT 'geolocation_dataset' AS table_name, 'geolocation_zip_code_prefix' AS column_name, COUNT(*) AS row_count,
       COUNT(*) FILTER (WHERE geolocation_zip_code_prefix IS NULL) AS missing_count FROM geolocation_dataset
UNION ALL
SELECT 'geolocation_dataset' AS table_name, 'geolocation_lat' AS column_name, COUNT(*) AS row_count,
       COUNT(*) FILTER (WHERE geolocation_lat IS NULL OR isnan(geolocation_lat)) AS missing_count FROM geolocation_dataset
UNION ALL
SELECT 'geolocation_dataset' AS table_name, 'geolocation_lng' AS column_name, COUNT(*) AS row_count,
       COUNT(*) FILTER (WHERE geolocation_lng IS NULL OR isnan(geolocation_lng)) AS missing_count FROM geolocation_dataset
UNION ALL
SELECT 'geolocation_dataset' AS table_name, 'geolocation_city' AS column_name, COUNT(*) AS row_count,
       COUNT(*) FILTER (WHERE geolocation_city IS NULL) AS missing_count FROM geolocation_dataset
UNION ALL
SELECT 'geolocation_dataset' AS table_name, 'geolocation_state' AS column_name, COUNT(*) AS row_count,
       COUNT(*) FILTER (WHERE geolocation_state IS NULL) AS missing_count FROM geolocation_dataset
UNION ALL
SELECT 'order_payments_dataset' AS table_name, 'order_id' AS column_name, COUNT(*) AS row_count,
       COUNT(*) FILTER (WHERE order_id IS NULL) AS missing_count FROM order_payments_dataset
UNION ALL
SELECT 'order_payments_dataset' AS table_name, 'payment_sequential' AS column_name, COUNT(*) AS row_count,
       COUNT(*) FILTER (WHERE payment_sequential IS NULL) AS missing_count FROM order_payments_dataset
UNION ALL
SELECT 'order_payments_dataset' AS table_name, 'payment_type' AS column_name, COUNT(*) AS row_count,
       COUNT(*) FILTER (WHERE payment_type IS NULL) AS missing_count FROM order_payments_dataset
UNION ALL
SELECT 'order_payments_dataset' AS table_name, 'payment_installments' AS column_name, COUNT(*) AS row_count,
       COUNT(*) FILTER (WHERE payment_installments IS NULL) AS missing_count FROM order_payments_dataset
UNION ALL
SELECT 'order_payments_dataset' AS table_name, 'payment_value' AS column_name, COUNT(*) AS row_count,
       COUNT(*) FILTER (WHERE payment_value IS NULL OR isnan(payment_value)) AS missing_count FROM order_payments_dataset
UNION ALL
SELECT 'sellers_dataset' AS table_name, 'seller_id' AS column_name, COUNT(*) AS row_count,
       COUNT(*) FILTER (WHERE seller_id IS NULL) AS missing_count FROM sellers_dataset
UNION ALL
SELECT 'sellers_dataset' AS table_name, 'seller_zip_code_prefix' AS column_name, COUNT(*) AS row_count,
       COUNT(*) FILTER (WHERE seller_zip_code_prefix IS NULL) AS missing_count FROM sellers_dataset
UNION ALL
SELECT 'sellers_dataset' AS table_name, 'seller_city' AS column_name, COUNT(*) AS row_count,
       COUNT(*) FILTER (WHERE seller_city IS NULL) AS missing_count FROM sellers_dataset
UNION ALL
SELECT 'sellers_dataset' AS table_name, 'seller_state' AS column_name, COUNT(*) AS row_count,
       COUNT(*) FILTER (WHERE seller_state IS NULL) AS missing_count FROM sellers_dataset
UNION ALL
SELECT 'order_items_dataset' AS table_name, 'order_id' AS column_name, COUNT(*) AS row_count,
       COUNT(*) FILTER (WHERE order_id IS NULL) AS missing_count FROM order_items_dataset
UNION ALL
SELECT 'order_items_dataset' AS table_name, 'order_item_id' AS column_name, COUNT(*) AS row_count,
       COUNT(*) FILTER (WHERE order_item_id IS NULL) AS missing_count FROM order_items_dataset
UNION ALL
SELECT 'order_items_dataset' AS table_name, 'product_id' AS column_name, COUNT(*) AS row_count,
       COUNT(*) FILTER (WHERE product_id IS NULL) AS missing_count FROM order_items_dataset
UNION ALL
SELECT 'order_items_dataset' AS table_name, 'seller_id' AS column_name, COUNT(*) AS row_count,
       COUNT(*) FILTER (WHERE seller_id IS NULL) AS missing_count FROM order_items_dataset
UNION ALL
SELECT 'order_items_dataset' AS table_name, 'shipping_limit_date' AS column_name, COUNT(*) AS row_count,
       COUNT(*) FILTER (WHERE shipping_limit_date IS NULL) AS missing_count FROM order_items_dataset
UNION ALL
SELECT 'order_items_dataset' AS table_name, 'price' AS column_name, COUNT(*) AS row_count,
       COUNT(*) FILTER (WHERE price IS NULL OR isnan(price)) AS missing_count FROM order_items_dataset
UNION ALL
SELECT 'order_items_dataset' AS table_name, 'freight_value' AS column_name, COUNT(*) AS row_count,
       COUNT(*) FILTER (WHERE freight_value IS NULL OR isnan(freight_value)) AS missing_count FROM order_items_dataset
UNION ALL
SELECT 'products_dataset' AS table_name, 'product_id' AS column_name, COUNT(*) AS row_count,
       COUNT(*) FILTER (WHERE product_id IS NULL) AS missing_count FROM products_dataset
UNION ALL
SELECT 'products_dataset' AS table_name, 'product_category_name' AS column_name, COUNT(*) AS row_count,
       COUNT(*) FILTER (WHERE product_category_name IS NULL) AS missing_count FROM products_dataset
UNION ALL
SELECT 'products_dataset' AS table_name, 'product_name_length' AS column_name, COUNT(*) AS row_count,
       COUNT(*) FILTER (WHERE product_name_length IS NULL) AS missing_count FROM products_dataset
UNION ALL
SELECT 'products_dataset' AS table_name, 'product_description_length' AS column_name, COUNT(*) AS row_count,
       COUNT(*) FILTER (WHERE product_description_length IS NULL) AS missing_count FROM products_dataset
UNION ALL
SELECT 'products_dataset' AS table_name, 'product_photos_qty' AS column_name, COUNT(*) AS row_count,
       COUNT(*) FILTER (WHERE product_photos_qty IS NULL) AS missing_count FROM products_dataset
UNION ALL
SELECT 'products_dataset' AS table_name, 'product_weight_g' AS column_name, COUNT(*) AS row_count,
       COUNT(*) FILTER (WHERE product_weight_g IS NULL) AS missing_count FROM products_dataset
UNION ALL
SELECT 'products_dataset' AS table_name, 'product_length_cm' AS column_name, COUNT(*) AS row_count,
       COUNT(*) FILTER (WHERE product_length_cm IS NULL) AS missing_count FROM products_dataset
UNION ALL
SELECT 'products_dataset' AS table_name, 'product_height_cm' AS column_name, COUNT(*) AS row_count,
       COUNT(*) FILTER (WHERE product_height_cm IS NULL) AS missing_count FROM products_dataset
UNION ALL
SELECT 'products_dataset' AS table_name, 'product_width_cm' AS column_name, COUNT(*) AS row_count,
       COUNT(*) FILTER (WHERE product_width_cm IS NULL) AS missing_count FROM products_dataset

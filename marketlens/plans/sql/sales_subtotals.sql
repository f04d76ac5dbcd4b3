WITH sold AS (
    SELECT DISTINCT i.*, customer_id, CAST(date_trunc('month', order_purchase_timestamp AT TIME ZONE 'UTC') AS DATE) AS month
    FROM order_items_dataset i JOIN orders_dataset USING (order_id) WHERE order_status = 'delivered'
), lines AS (
    SELECT month, customer_state, product_category_name_english,
           CASE WHEN price IS NULL OR isnan(price) THEN 0 ELSE CAST(price AS DECIMAL(38,6)) END
           + CASE WHEN freight_value IS NULL OR isnan(freight_value) THEN 0 ELSE CAST(freight_value AS DECIMAL(38,6)) END AS value
    FROM sold
    LEFT JOIN (SELECT DISTINCT customer_id, customer_state FROM customers_dataset) USING (customer_id)
    LEFT JOIN (SELECT product_id, min(product_category_name_english) AS product_category_name_english
               FROM products_dataset JOIN product_category_name_translation USING (product_category_name) GROUP BY product_id) USING (product_id)
)
SELECT grouping(customer_state) = 0 AS by_state, grouping(product_category_name_english) = 0 AS by_category, grouping(month) = 0 AS by_month,
       customer_state, product_category_name_english, month, count(*) AS item_count, CAST(sum(value) AS DOUBLE) AS item_value
FROM lines GROUP BY CUBE (customer_state, product_category_name_english, month) HAVING count(*) > 0

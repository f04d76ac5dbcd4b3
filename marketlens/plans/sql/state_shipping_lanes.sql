WITH centre AS (
    SELECT geolocation_zip_code_prefix AS prefix, median(geolocation_lat) AS lat, median(geolocation_lng) AS lng FROM geolocation_dataset GROUP BY prefix
), sent AS (
    SELECT DISTINCT order_id, order_item_id, seller_state, customer_state, CASE WHEN isnan(freight_value) THEN NULL ELSE freight_value END AS freight,
           seller_zip_code_prefix, customer_zip_code_prefix, order_delivered_customer_date - order_purchase_timestamp AS took
    FROM order_items_dataset JOIN orders_dataset USING (order_id) JOIN sellers_dataset USING (seller_id) JOIN customers_dataset USING (customer_id)
    WHERE order_status = 'delivered' AND seller_state IS NOT NULL AND customer_state IS NOT NULL
)
SELECT seller_state, customer_state, count(*) AS item_count, count(a.lat + b.lat) AS located_count, avg(freight) AS mean_freight_value,
       avg(6371 * 2 * asin(sqrt(sin(radians(b.lat - a.lat) / 2) ^ 2 + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(b.lng - a.lng) / 2) ^ 2))) AS mean_distance_km,
       avg(epoch_us(took) / 86400000000) AS mean_delivery_days
FROM sent LEFT JOIN centre a ON a.prefix = seller_zip_code_prefix LEFT JOIN centre b ON b.prefix = customer_zip_code_prefix
GROUP BY seller_state, customer_state

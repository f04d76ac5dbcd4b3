WITH bought AS (
    SELECT customer_unique_id, max(order_purchase_timestamp) AS last_order_at, count(DISTINCT order_id) AS order_count
    FROM orders_dataset JOIN customers_dataset USING (customer_id) WHERE order_status = 'delivered' GROUP BY customer_unique_id
), paid AS (
    SELECT customer_unique_id, sum(CASE WHEN payment_value IS NULL OR isnan(payment_value) THEN 0 ELSE CAST(payment_value AS DECIMAL(38,6)) END) AS spend
    FROM orders_dataset JOIN customers_dataset USING (customer_id) LEFT JOIN order_payments_dataset USING (order_id)
    WHERE order_status = 'delivered' GROUP BY customer_unique_id
)
SELECT customer_unique_id, last_order_at, order_count, CAST(spend AS DOUBLE) AS spend,
       CAST(1 + 5 * (rank() OVER (ORDER BY last_order_at) - 1) // count(*) OVER () AS INTEGER) AS recency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY order_count) - 1) // count(*) OVER () AS INTEGER) AS frequency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY round(spend, 2)) - 1) // count(*) OVER () AS INTEGER) AS spend_score
FROM bought JOIN paid USING (customer_unique_id)

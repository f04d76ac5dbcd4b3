WITH arrived AS (
    SELECT c.customer_state,
           date_diff('day', CAST(o.order_estimated_delivery_date AT TIME ZONE 'UTC' AS DATE),
                     CAST(o.order_delivered_customer_date AT TIME ZONE 'UTC' AS DATE)) AS delay
    FROM orders_dataset o
    JOIN (SELECT DISTINCT customer_id, customer_state FROM customers_dataset) c USING (customer_id)
    WHERE o.order_status = 'delivered' AND o.order_delivered_customer_date IS NOT NULL AND c.customer_state IS NOT NULL
)
SELECT customer_state, count(*) AS delivered_orders, count(*) FILTER (delay > 0) AS late_orders,
       count(*) FILTER (delay > 0) / count(*) AS late_share, avg(delay) AS mean_delay_days
FROM arrived GROUP BY customer_state

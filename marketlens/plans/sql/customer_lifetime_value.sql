WITH paid AS (
    SELECT o.order_id, o.customer_id, p.payment_sequential,
           CASE WHEN isnan(p.payment_value) THEN NULL ELSE p.payment_value END AS payment_value,
           c.customer_unique_id, c.customer_state
    FROM orders_dataset o
    LEFT JOIN order_payments_dataset p ON o.order_id = p.order_id
    LEFT JOIN customers_dataset c ON o.customer_id = c.customer_id
    WHERE o.order_status = 'delivered'
),
pairs AS (
    SELECT customer_state, customer_unique_id,
           COALESCE(SUM(CAST(payment_value AS DECIMAL(38,6))), 0) AS clv
    FROM paid
    WHERE customer_state IS NOT NULL AND customer_unique_id IS NOT NULL
    GROUP BY customer_state, customer_unique_id
),
stats AS (
    SELECT customer_state,
           CAST(SUM(clv) AS DOUBLE) / COUNT(*) AS avg_customer_value,
           COUNT(*) AS customer_count
    FROM pairs
    GROUP BY customer_state
)
SELECT customer_state, customer_unique_id, CAST(clv AS DOUBLE) AS customer_lifetime_value FROM pairs

WITH paid AS (
    SELECT o.order_id, o.customer_id, p.payment_sequential,
           CASE WHEN isnan(p.payment_value) THEN NULL ELSE p.payment_value END AS payment_value,
           c.customer_unique_id, c.customer_state
    FROM orders_dataset o
    LEFT JOIN order_payments_dataset p ON o.order_id = p.order_id
    LEFT JOIN customers_dataset c ON o.customer_id = c.customer_id
    WHERE o.order_status = 'delivered'
)
SELECT order_id, customer_id, payment_sequential, payment_value, customer_unique_id, customer_state FROM paid

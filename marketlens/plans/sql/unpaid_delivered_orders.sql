WITH unpaid AS (
    SELECT o.order_id, o.customer_id FROM orders_dataset o
    WHERE o.order_status = 'delivered'
      AND NOT EXISTS (SELECT 1 FROM order_payments_dataset p WHERE p.order_id = o.order_id)
),
placed AS (
    SELECT DISTINCT u.order_id, c.customer_state
    FROM unpaid u LEFT JOIN customers_dataset c ON u.customer_id = c.customer_id
)
SELECT customer_state, COUNT(*) AS unpaid_orders FROM placed GROUP BY customer_state

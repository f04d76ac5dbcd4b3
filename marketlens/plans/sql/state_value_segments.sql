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
),
scaled AS (
    SELECT customer_state, avg_customer_value, customer_count,
           avg_customer_value / NULLIF((SELECT MAX(avg_customer_value) FROM stats), 0) AS avg_customer_value_scaled,
           customer_count / NULLIF((SELECT MAX(customer_count) FROM stats), 0) AS customer_count_scaled
    FROM stats
),
cuts AS (SELECT AVG(avg_customer_value_scaled) AS v, AVG(customer_count_scaled) AS c FROM scaled)
SELECT customer_state, avg_customer_value, customer_count, avg_customer_value_scaled, customer_count_scaled,
       CASE WHEN avg_customer_value_scaled >= (SELECT v FROM cuts) AND customer_count_scaled >= (SELECT c FROM cuts)
                THEN 'high value, large base'
            WHEN avg_customer_value_scaled >= (SELECT v FROM cuts) THEN 'high value, small base'
            WHEN customer_count_scaled >= (SELECT c FROM cuts) THEN 'low value, large base'
            ELSE 'low value, small base' END AS segment
FROM scaled ORDER BY avg_customer_value DESC, customer_state

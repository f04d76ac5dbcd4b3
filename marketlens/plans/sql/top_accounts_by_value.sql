SELECT o.customer_id,
       CAST(COALESCE(SUM(CAST(CASE WHEN isnan(p.payment_value) THEN NULL ELSE p.payment_value END
                              AS DECIMAL(38,6))), 0) AS DOUBLE) AS customer_lifetime_value
FROM orders_dataset o LEFT JOIN order_payments_dataset p ON o.order_id = p.order_id
WHERE o.order_status = 'delivered' AND o.customer_id IS NOT NULL
GROUP BY o.customer_id
ORDER BY customer_lifetime_value DESC, customer_id LIMIT 5

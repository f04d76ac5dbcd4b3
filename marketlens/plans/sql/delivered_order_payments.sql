SELECT o.order_id, o.customer_id, p.payment_sequential, p.payment_type, p.payment_installments,
       CASE WHEN isnan(p.payment_value) THEN NULL ELSE p.payment_value END AS payment_value
FROM orders_dataset o LEFT JOIN order_payments_dataset p ON o.order_id = p.order_id
WHERE o.order_status = 'delivered'

SELECT DISTINCT order_status FROM orders_dataset

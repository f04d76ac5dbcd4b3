SELECT * FROM orders_dataset WHERE order_status = 'delivered'

SELECT o.order_id, o.customer_id, o.order_status, i.order_item_id, i.product_id, i.seller_id, i.price
FROM orders_dataset o LEFT JOIN order_items_dataset i ON o.order_id = i.order_id

SELECT i.product_id, o.order_id, o.customer_id, o.order_status, i.order_item_id, i.seller_id, i.price,
       p.product_category_name
FROM orders_dataset o
LEFT JOIN order_items_dataset i ON o.order_id = i.order_id
LEFT JOIN products_dataset p ON i.product_id = p.product_id

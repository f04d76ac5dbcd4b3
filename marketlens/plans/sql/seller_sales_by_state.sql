SELECT s.seller_state,
       sum(CASE WHEN isnan(i.price) THEN 0 ELSE coalesce(i.price, 0) END
           + CASE WHEN isnan(i.freight_value) THEN 0 ELSE coalesce(i.freight_value, 0) END) AS item_value
FROM order_items_dataset i
JOIN orders_dataset o USING (order_id)
JOIN sellers_dataset s USING (seller_id)
WHERE o.order_status = 'delivered'
GROUP BY s.seller_state

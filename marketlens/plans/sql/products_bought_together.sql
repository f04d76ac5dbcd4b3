WITH held AS (
    SELECT DISTINCT order_id, product_id FROM order_items_dataset JOIN orders_dataset USING (order_id) WHERE order_status = 'delivered'
), sold AS (SELECT product_id, count(*) AS orders FROM held GROUP BY product_id)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS orders_together, any_value(x.orders) AS orders_a, any_value(y.orders) AS orders_b,
       count(*) * (SELECT count(DISTINCT order_id) FROM held) / (any_value(x.orders) * any_value(y.orders)) AS lift
FROM held a JOIN held b ON a.order_id = b.order_id AND a.product_id < b.product_id
JOIN sold x ON x.product_id = a.product_id JOIN sold y ON y.product_id = b.product_id
GROUP BY a.product_id, b.product_id

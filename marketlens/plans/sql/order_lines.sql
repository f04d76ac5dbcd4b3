WITH lines AS (
    SELECT o.order_id, o.order_status, i.product_id, pr.product_category_name,
           t.product_category_name_english,
           CASE WHEN o.order_status IN ('canceled', 'unavailable') THEN 1 ELSE 0 END AS is_failed,
           CASE WHEN o.order_status = 'delivered' THEN 1 ELSE 0 END AS is_delivered
    FROM orders_dataset o
    LEFT JOIN order_items_dataset i ON o.order_id = i.order_id
    LEFT JOIN products_dataset pr ON i.product_id = pr.product_id
    LEFT JOIN product_category_name_translation t
           ON pr.product_category_name = t.product_category_name
)
SELECT order_id, order_status, product_id, product_category_name, product_category_name_english, is_failed, is_delivered FROM lines

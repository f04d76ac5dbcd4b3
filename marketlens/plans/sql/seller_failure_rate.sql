WITH lines AS (
    SELECT i.seller_id,
           CASE WHEN o.order_status IN ('canceled', 'unavailable') THEN 1 ELSE 0 END AS is_failed,
           CASE WHEN o.order_status = 'delivered' THEN 1 ELSE 0 END AS is_delivered
    FROM orders_dataset o JOIN order_items_dataset i ON o.order_id = i.order_id
)
SELECT seller_id, CAST(SUM(is_failed) AS BIGINT) AS is_failed,
           CAST(SUM(is_delivered) AS BIGINT) AS is_delivered,
           CASE WHEN SUM(is_delivered) > 0 THEN CAST(SUM(is_failed) AS DOUBLE) / SUM(is_delivered) * 100
                WHEN SUM(is_failed) > 0 THEN 100.0 ELSE 0.0 END AS failed_rate_pct
    FROM lines
    WHERE seller_id IS NOT NULL
    GROUP BY seller_id
ORDER BY failed_rate_pct DESC, seller_id

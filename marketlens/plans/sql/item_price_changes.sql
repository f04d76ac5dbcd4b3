WITH sold AS (
    SELECT DISTINCT order_id, order_item_id, product_id, order_purchase_timestamp AS sold_at, CASE WHEN isnan(price) THEN NULL ELSE price END AS price
    FROM order_items_dataset JOIN orders_dataset USING (order_id) WHERE order_status = 'delivered'
), moments AS (
    SELECT product_id, sold_at AS previous_sold_at, min(price) AS previous_price FROM sold WHERE price IS NOT NULL GROUP BY ALL
), latest AS (
    SELECT s.product_id, s.sold_at, max(previous_sold_at) AS previous_sold_at
    FROM (SELECT DISTINCT product_id, sold_at FROM sold) s JOIN moments m ON m.product_id = s.product_id AND previous_sold_at < s.sold_at GROUP BY ALL
)
SELECT order_id, order_item_id, product_id, sold_at, price, previous_sold_at, previous_price,
       (price - previous_price) / nullif(previous_price, 0) * 100 AS change_pct
FROM sold LEFT JOIN latest USING (product_id, sold_at) LEFT JOIN moments USING (product_id, previous_sold_at)

WITH lines AS (
    SELECT o.order_id, o.order_status, t.product_category_name_english
    FROM orders_dataset o
    JOIN order_items_dataset i USING (order_id)
    JOIN products_dataset p USING (product_id)
    JOIN product_category_name_translation t USING (product_category_name)
), rates AS (
    SELECT product_category_name_english,
           count(*) FILTER (order_status IN ('canceled', 'unavailable')) AS failed,
           count(*) FILTER (order_status = 'delivered') AS delivered
    FROM lines GROUP BY product_category_name_english
), reviewed AS (
    SELECT l.product_category_name_english, r.review_score
    FROM (SELECT DISTINCT order_id, product_category_name_english FROM lines) l
    JOIN order_reviews_dataset r USING (order_id)
    WHERE r.review_score IS NOT NULL
)
SELECT product_category_name_english, count(review_score) AS review_count, avg(review_score) AS mean_review_score,
       count(*) FILTER (review_score <= 2) / nullif(count(review_score), 0) AS low_score_share,
       CASE WHEN delivered > 0 THEN failed / delivered * 100.0 WHEN failed > 0 THEN 100.0 ELSE 0.0 END AS failed_rate_pct
FROM rates LEFT JOIN reviewed USING (product_category_name_english)
GROUP BY product_category_name_english, failed, delivered

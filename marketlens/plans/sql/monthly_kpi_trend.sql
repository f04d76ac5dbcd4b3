WITH o AS (
    SELECT *, CAST(date_trunc('month', order_purchase_timestamp AT TIME ZONE 'UTC') AS DATE) AS month FROM orders_dataset
), calendar AS (
    SELECT CAST(unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS DATE) AS month FROM o
), kpis AS (
    SELECT month,
           (SELECT count(*) FROM o WHERE o.month = c.month) AS order_count,
           (SELECT COALESCE(SUM(CASE WHEN isnan(payment_value) THEN 0 ELSE CAST(payment_value AS DECIMAL(38,6)) END), 0)
            FROM o JOIN order_payments_dataset USING (order_id) WHERE o.month = c.month AND order_status = 'delivered')::DOUBLE AS payment_value,
           (SELECT avg(CASE WHEN order_status IN ('canceled', 'unavailable') THEN 1.0 ELSE 0.0 END) FROM o WHERE o.month = c.month) AS failed_share,
           (SELECT avg(CASE WHEN CAST(order_delivered_customer_date AT TIME ZONE 'UTC' AS DATE)
                                 > CAST(order_estimated_delivery_date AT TIME ZONE 'UTC' AS DATE) THEN 1.0 ELSE 0.0 END)
            FROM o WHERE o.month = c.month AND order_status = 'delivered' AND order_delivered_customer_date IS NOT NULL) AS late_share,
           (SELECT avg(review_score) FROM o JOIN order_reviews_dataset USING (order_id) WHERE o.month = c.month) AS mean_review_score
    FROM calendar c
)
SELECT month, order_count, payment_value,
       (payment_value - lag(payment_value) OVER (ORDER BY month)) / nullif(lag(payment_value) OVER (ORDER BY month), 0) * 100 AS sales_change_pct,
       failed_share, late_share, mean_review_score
FROM kpis

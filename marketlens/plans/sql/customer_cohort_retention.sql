WITH bought AS (
    SELECT DISTINCT customer_unique_id, CAST(date_trunc('month', order_purchase_timestamp AT TIME ZONE 'UTC') AS DATE) AS month
    FROM orders_dataset JOIN customers_dataset USING (customer_id) WHERE order_status = 'delivered'
), cohorts AS (
    SELECT customer_unique_id, min(month) AS cohort_month FROM bought GROUP BY customer_unique_id
), sizes AS (
    SELECT cohort_month, count(*) AS cohort_size FROM cohorts GROUP BY cohort_month
)
SELECT cohort_month, CAST(date_diff('month', cohort_month, month) AS INTEGER) AS months_since, cohort_size,
       count(*) AS active_persons, count(*) / cohort_size AS retention
FROM bought JOIN cohorts USING (customer_unique_id) JOIN sizes USING (cohort_month)
GROUP BY cohort_month, months_since, cohort_size

SELECT customer_unique_id, COUNT(DISTINCT customer_id) AS account_count,
       COUNT(DISTINCT customer_state) AS state_count
FROM customers_dataset WHERE customer_unique_id IS NOT NULL GROUP BY customer_unique_id

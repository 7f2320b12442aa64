SELECT customer_id, total_transactions, total_spent, avg_transaction_value, recency_days
FROM {{ customer_profile }}
ORDER BY customer_id
LIMIT 10

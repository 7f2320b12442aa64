SELECT customer_id, total_spent, last_purchase_date, recency_days, customer_segment
FROM {{ _segmented }}
WHERE recency_days > 90 AND total_spent > 1000

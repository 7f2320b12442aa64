SELECT customer_id, membership_level, last_purchase_date, recency_days
FROM {{ customer_profile }}
WHERE recency_days <= 90

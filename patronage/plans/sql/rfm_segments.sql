SELECT customer_id, recency_days, total_transactions, total_spent,
       recency_score, frequency_score, monetary_score, rfm_score, customer_segment
FROM {{ _segmented }}

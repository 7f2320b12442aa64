WITH segmented AS {{ _segmented }}
SELECT customer_id, 'retention' AS campaign FROM segmented WHERE recency_days > 90 AND total_spent > 1000
UNION ALL
SELECT customer_id, 'loyalty' FROM segmented WHERE customer_segment = 'Potential Loyalists'
UNION ALL
SELECT customer_id, 'reactivation' FROM segmented WHERE customer_segment = 'Lost' AND total_transactions > 0

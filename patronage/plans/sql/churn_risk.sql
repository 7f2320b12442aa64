SELECT customer_id, last_purchase_date, recency_days, churn_risk
FROM {{ _segmented }}

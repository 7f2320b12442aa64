WITH measures AS (
    SELECT customer_id, count(*) AS total_transactions, coalesce(sum(amount), 0)::DOUBLE AS total_spent,
           coalesce(DATE '2024-12-31' - max(transaction_date), 999)::INT AS recency_days
    FROM {{ _purchases }}
    WHERE customer_id IS NOT NULL
    GROUP BY customer_id
)
SELECT customer_id, total_transactions, total_spent, recency_days, rfm_score, customer_segment, churn_risk
FROM {{ _labelled }}

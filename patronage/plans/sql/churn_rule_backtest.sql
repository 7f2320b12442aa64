WITH measures AS (
    SELECT customer_id, count(*) AS total_transactions, coalesce(sum(amount), 0) AS total_spent,
           DATE '2024-10-02' - max(transaction_date) AS recency_days
    FROM {{ _purchases }}
    JOIN shop_customers USING (customer_id)
    WHERE transaction_date <= '2024-10-02'
    GROUP BY customer_id
), later AS (
    SELECT customer_id, count(*) AS later_purchases, sum(amount) AS later_spent
    FROM {{ _purchases }}
    WHERE transaction_date BETWEEN '2024-10-03' AND '2024-12-31'
    GROUP BY customer_id
)
SELECT churn_risk, customer_segment,
       count(*) AS customer_count,
       count(*) - count(later_purchases) AS churned_count,
       churned_count / customer_count AS churn_rate,
       coalesce(sum(later_spent), 0)::DOUBLE AS later_revenue
FROM {{ _labelled }}
LEFT JOIN later USING (customer_id)
GROUP BY churn_risk, customer_segment

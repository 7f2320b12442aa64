SELECT churn_risk, count(*) AS customer_count,
       avg(total_spent) AS avg_lifetime_value, avg(total_transactions) AS avg_transactions
FROM {{ _segmented }}
GROUP BY churn_risk

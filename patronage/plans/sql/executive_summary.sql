SELECT (SELECT sum(amount)::DOUBLE FROM {{ _purchases }}) AS total_revenue,
       count(*) AS total_customers,
       count(*) FILTER (recency_days <= 90) AS active_customers,
       100 * active_customers / nullif(total_customers, 0) AS active_pct,
       avg(total_spent) AS avg_lifetime_value,
       active_pct AS retention_pct,
       count(*) FILTER (recency_days > 90) AS high_risk_customers,
       count(*) FILTER (recency_days > 90 AND total_spent > 1000) AS high_value_at_risk
FROM {{ customer_profile }}

SELECT snapshot_date, customer_segment,
       count(*) AS customer_count,
       sum(total_spent)::DOUBLE AS total_spent,
       count(*) FILTER (recency_days > 90) AS high_risk_count
FROM {{ _snapshots }}
GROUP BY snapshot_date, customer_segment

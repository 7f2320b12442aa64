SELECT (dayofweek(transaction_date) + 1)::INT AS day_of_week, count(*) AS transaction_count, avg(amount) AS avg_amount
FROM {{ _purchases }}
GROUP BY day_of_week
ORDER BY day_of_week NULLS FIRST

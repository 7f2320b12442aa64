SELECT (isodow(transaction_date) >= 6)::INT AS is_weekend,
       count(*) AS transaction_count,
       sum(amount)::DOUBLE AS total_revenue,
       avg(amount) AS avg_amount,
       count(DISTINCT transaction_date) AS trading_days,
       transaction_count / trading_days AS transactions_per_day
FROM {{ _purchases }}
WHERE transaction_date IS NOT NULL
GROUP BY is_weekend

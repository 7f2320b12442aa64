SELECT payment_method, count(*) AS usage_count, avg(amount) AS avg_transaction
FROM {{ _purchases }}
GROUP BY payment_method
ORDER BY usage_count DESC, payment_method NULLS LAST

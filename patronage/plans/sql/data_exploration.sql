SELECT (SELECT count(*) FROM shop_customers) AS customer_count,
       count(*) AS transaction_count,
       min(amount) AS min_amount, max(amount) AS max_amount,
       avg(amount) AS avg_amount, stddev_samp(amount) AS stddev_amount
FROM shop_transactions

SELECT transaction_id, customer_id, strftime(registration_date, '%Y-%m') AS cohort_month, transaction_date, amount
FROM shop_transactions
JOIN shop_customers USING (customer_id)

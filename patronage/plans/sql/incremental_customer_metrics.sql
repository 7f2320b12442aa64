SELECT customer_id,
       count(*) AS total_transactions,
       coalesce(sum(amount), 0)::DOUBLE AS total_spent,
       coalesce(avg(amount), 0) AS avg_transaction_value,
       min(transaction_date) AS first_purchase_date,
       max(transaction_date) AS last_purchase_date,
       count(DISTINCT date_trunc('quarter', received_at))::INT AS batches_seen
FROM (SELECT DISTINCT * FROM {{ _purchases }})
WHERE customer_id IS NOT NULL
GROUP BY customer_id

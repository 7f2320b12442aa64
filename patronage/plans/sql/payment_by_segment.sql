SELECT customer_segment, payment_method, count(*) AS transaction_count,
       count(*) / sum(count(*)) OVER (PARTITION BY customer_segment) AS share
FROM shop_transactions
JOIN {{ _segmented }} USING (customer_id)
GROUP BY customer_segment, payment_method

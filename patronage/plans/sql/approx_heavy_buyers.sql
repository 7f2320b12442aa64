SELECT customer_id, count(*) AS row_estimate, (sum(count(*)) OVER ())::BIGINT AS total_rows
FROM shop_transactions
WHERE customer_id IS NOT NULL
GROUP BY customer_id
QUALIFY 1000 * row_estimate >= total_rows

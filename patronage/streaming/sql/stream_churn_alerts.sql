SELECT customer_id, day AS last_purchase_date, day + 91 AS alert_date,
       lead(day) OVER (PARTITION BY customer_id ORDER BY day) AS returned_on
FROM (SELECT DISTINCT customer_id, transaction_date AS day FROM shop_transactions)
WHERE customer_id IS NOT NULL AND day <= '2024-12-31'
QUALIFY alert_date <= '2024-12-31' AND (returned_on IS NULL OR returned_on > alert_date)

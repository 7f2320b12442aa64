SELECT c.*,
       count(t.transaction_id) AS total_transactions,
       coalesce(sum(amount), 0)::DOUBLE AS total_spent,
       coalesce(avg(amount), 0) AS avg_transaction_value,
       min(transaction_date) AS first_purchase_date,
       max(transaction_date) AS last_purchase_date,
       coalesce(DATE '2024-12-31' - max(transaction_date), 999)::INT AS recency_days,
       coalesce(count(t.transaction_id) / (max(transaction_date) - min(transaction_date) + 1), 0)
           AS purchase_frequency,
       count(product_category) AS category_diversity,
       CASE WHEN count(t.transaction_id) > 0 THEN count(*) FILTER (isodow(transaction_date) >= 6) END
           AS weekend_purchases
FROM shop_customers c
LEFT JOIN {{ _purchases }} t ON t.customer_id = c.customer_id
GROUP BY ALL

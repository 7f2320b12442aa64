WITH tallies AS (
    SELECT customer_id AS tallied_id, string_agg(product_category || '=' || n, '|' ORDER BY product_category) AS tally
    FROM (SELECT customer_id, product_category, count(*) AS n FROM shop_transactions GROUP BY ALL)
    GROUP BY customer_id
)
SELECT customer_id,
       count(*) AS total_transactions,
       count(*) FILTER (isodow(transaction_date) >= 6) AS weekend_purchases,
       sum(amount)::DOUBLE AS total_spent,
       avg(amount) AS avg_transaction_value,
       min(transaction_date) AS first_purchase_date,
       max(transaction_date) AS last_purchase_date,
       (DATE '2024-12-31' - max(transaction_date))::INT AS recency_days,
       count(*) / (max(transaction_date) - min(transaction_date) + 1) AS purchase_frequency,
       count(product_category) AS category_diversity,
       coalesce(any_value(tally), '') AS categories_purchased
FROM {{ _purchases }}
JOIN tallies ON tallied_id IS NOT DISTINCT FROM customer_id
GROUP BY customer_id

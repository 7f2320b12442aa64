SELECT product_category,
       (row_number() OVER (PARTITION BY product_category ORDER BY sum(amount) DESC, customer_id))::INT AS spend_rank,
       customer_id, membership_level,
       sum(amount)::DOUBLE AS category_spent,
       count(*) AS purchase_count
FROM {{ _purchases }}
JOIN shop_customers USING (customer_id)
WHERE product_category IS NOT NULL AND amount IS NOT NULL
GROUP BY product_category, customer_id, membership_level
QUALIFY spend_rank <= 10

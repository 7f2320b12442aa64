WITH categories AS (
    SELECT customer_id, count(*) AS distinct_categories,
           first(product_category ORDER BY n DESC, product_category) AS top_category,
           max(n) / sum(n) AS top_category_share
    FROM (SELECT customer_id, product_category, count(*) AS n FROM shop_transactions GROUP BY ALL)
    WHERE product_category IS NOT NULL
    GROUP BY customer_id
), methods AS (
    SELECT customer_id, first(payment_method ORDER BY n DESC, payment_method) AS top_payment_method
    FROM (SELECT customer_id, payment_method, count(*) AS n FROM shop_transactions GROUP BY ALL)
    WHERE payment_method IS NOT NULL
    GROUP BY customer_id
)
SELECT customer_id, coalesce(distinct_categories, 0) AS distinct_categories,
       top_category, top_category_share, top_payment_method
FROM shop_customers
LEFT JOIN categories USING (customer_id)
LEFT JOIN methods USING (customer_id)

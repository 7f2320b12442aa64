SELECT transaction_id, customer_id, transaction_date,
       category.proper_label AS product_category,
       amount,
       CASE WHEN quantity >= 1 THEN quantity END AS quantity,
       method.proper_label AS payment_method,
       CASE WHEN hour_of_day BETWEEN 0 AND 23 THEN hour_of_day END AS hour_of_day
FROM (SELECT DISTINCT * FROM shop_transactions) t
LEFT JOIN label_spellings category
       ON category.field_name = 'product_category' AND category.spelling = lower(trim(t.product_category, ' '))
LEFT JOIN label_spellings method
       ON method.field_name = 'payment_method' AND method.spelling = lower(trim(t.payment_method, ' '))

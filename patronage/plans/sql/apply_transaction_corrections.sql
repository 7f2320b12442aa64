WITH amended AS (
    SELECT transaction_id,
           count(DISTINCT correction_id) AS corrections,
           last(is_void ORDER BY corrected_at, correction_id) AS is_void,
           last(customer_id ORDER BY corrected_at, correction_id) FILTER (customer_id IS NOT NULL) AS new_customer,
           last(product_category ORDER BY corrected_at, correction_id) FILTER (product_category IS NOT NULL)
               AS new_category,
           last(amount ORDER BY corrected_at, correction_id) FILTER (amount IS NOT NULL) AS new_amount
    FROM transaction_corrections
    GROUP BY transaction_id
)
SELECT transaction_id,
       coalesce(new_customer, customer_id) AS customer_id,
       transaction_date,
       coalesce(new_category, product_category) AS product_category,
       coalesce(new_amount, amount) AS amount,
       coalesce(corrections, 0) AS correction_count
FROM (SELECT DISTINCT * FROM shop_transactions)
LEFT JOIN amended USING (transaction_id)
WHERE is_void IS NOT TRUE

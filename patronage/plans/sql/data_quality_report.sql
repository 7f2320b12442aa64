WITH failures AS (
    SELECT count(*) AS checked_rows,
           count(*) - count(DISTINCT transaction_id) AS repeated_row,
           count(*) FILTER (t.customer_id IS NULL) AS null_customer,
           count(*) FILTER (t.customer_id IS NOT NULL AND c.customer_id IS NULL) AS unknown_customer,
           count(*) FILTER (transaction_date IS NULL) AS null_date,
           count(*) FILTER (transaction_date > '2024-12-31') AS future_date,
           count(*) FILTER (transaction_date < registration_date) AS before_registration,
           count(*) FILTER (amount IS NULL) AS null_amount,
           count(*) FILTER (amount <= 0) AS amount_not_positive,
           count(*) FILTER (quantity NOT BETWEEN 1 AND 10) AS quantity_out_of_range,
           count(*) FILTER (hour_of_day NOT BETWEEN 0 AND 23) AS hour_out_of_range
    FROM shop_transactions t
    LEFT JOIN shop_customers c ON c.customer_id = t.customer_id
)
SELECT check_name, checked_rows, failed_rows
FROM (UNPIVOT failures ON COLUMNS(* EXCLUDE checked_rows) INTO NAME check_name VALUE failed_rows)
UNION ALL
SELECT 'age_out_of_range', count(*), count(*) FILTER (age NOT BETWEEN 18 AND 75)
FROM shop_customers

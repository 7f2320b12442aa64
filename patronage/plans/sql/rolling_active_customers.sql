WITH days AS (SELECT DATE '2024-01-01' + n::INT AS report_date FROM range(366) AS numbers(n)),
active AS (
    SELECT report_date,
           count(DISTINCT customer_id) FILTER (transaction_date >= report_date - 30) AS active_30,
           count(DISTINCT customer_id) AS active_90
    FROM shop_transactions
    JOIN shop_customers USING (customer_id)
    JOIN days ON transaction_date BETWEEN report_date - 90 AND report_date
    WHERE registration_date <= report_date
    GROUP BY report_date
), registered AS (
    SELECT report_date, count(customer_id) AS registered_customers
    FROM days
    LEFT JOIN shop_customers ON registration_date <= report_date
    GROUP BY report_date
)
SELECT report_date, registered_customers,
       coalesce(active_30, 0) AS active_30,
       coalesce(active_90, 0) AS active_90,
       100 * coalesce(active_90, 0) / nullif(registered_customers, 0) AS active_pct
FROM registered
LEFT JOIN active USING (report_date)

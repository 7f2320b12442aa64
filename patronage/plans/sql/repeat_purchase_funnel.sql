WITH purchases AS (FROM shop_transactions WHERE transaction_date <= '2024-12-31'),
firsts AS (
    SELECT c.customer_id, registration_date, min(transaction_date) AS first_day
    FROM shop_customers c
    LEFT JOIN purchases p ON p.customer_id = c.customer_id AND transaction_date - registration_date BETWEEN 0 AND 90
    WHERE registration_date <= '2024-12-31'
    GROUP BY ALL
), repeats AS (
    SELECT f.*, min(transaction_date) AS second_day
    FROM firsts f
    LEFT JOIN purchases p ON p.customer_id = f.customer_id AND transaction_date - first_day BETWEEN 1 AND 90
    GROUP BY ALL
)
SELECT strftime(registration_date, '%Y-%m') AS cohort_month,
       count(*) AS cohort_size,
       count(first_day) AS first_buyers,
       count(second_day) AS repeat_buyers,
       avg(first_day - registration_date) AS avg_days_to_first,
       avg(second_day - first_day) AS avg_days_to_repeat,
       max(registration_date) + 180 <= '2024-12-31' AS is_complete
FROM repeats
GROUP BY cohort_month

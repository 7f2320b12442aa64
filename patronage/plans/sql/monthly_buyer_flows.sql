WITH active AS (
    SELECT DISTINCT customer_id, date_trunc('month', transaction_date) AS month
    FROM shop_transactions
    WHERE customer_id IS NOT NULL AND transaction_date IS NOT NULL
), kinds AS (
    SELECT month, lag(month) OVER buyer AS month_before, lead(month) OVER buyer AS month_after
    FROM active
    WINDOW buyer AS (PARTITION BY customer_id ORDER BY month)
), months AS (SELECT unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS this_month FROM active)
SELECT strftime(this_month, '%Y-%m') AS purchase_month,
       count(*) FILTER (month = this_month) AS buyers,
       count(*) FILTER (month = this_month AND month_before IS NULL) AS new_buyers,
       count(*) FILTER (month = this_month AND month_before = month - INTERVAL 1 MONTH) AS retained_buyers,
       count(*) FILTER (month = this_month AND month_before < month - INTERVAL 1 MONTH) AS reactivated_buyers,
       count(*) FILTER (month < this_month AND month_after IS DISTINCT FROM this_month) AS lapsed_buyers
FROM months
LEFT JOIN kinds ON month BETWEEN this_month - INTERVAL 1 MONTH AND this_month
GROUP BY this_month

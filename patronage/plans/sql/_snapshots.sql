-- Every registered customer's labels at each month end of 2024.
WITH month_ends AS (SELECT last_day(make_date(2024, month, 1)) AS snapshot_date FROM range(1, 13) AS months(month)),
measures AS (
    SELECT snapshot_date, c.customer_id,
           count(t.transaction_id) AS total_transactions,
           coalesce(sum(amount), 0) AS total_spent,
           coalesce(snapshot_date - max(transaction_date), 999) AS recency_days
    FROM month_ends
    JOIN shop_customers c ON registration_date <= snapshot_date
    LEFT JOIN {{ _purchases }} t ON t.customer_id = c.customer_id AND transaction_date <= snapshot_date
    GROUP BY snapshot_date, c.customer_id
)
SELECT * FROM {{ _labelled }}

WITH measures AS (
    SELECT export_date, c.customer_id,
           count(t.transaction_id) AS total_transactions,
           coalesce(sum(amount), 0) AS total_spent,
           coalesce(export_date - max(transaction_date), 999) AS recency_days
    FROM (VALUES (DATE '2024-11-30'), (DATE '2024-12-31')) AS days(export_date)
    JOIN shop_customers c ON registration_date <= export_date
    LEFT JOIN {{ _purchases }} t ON t.customer_id = c.customer_id AND received_at::DATE <= export_date
    GROUP BY export_date, c.customer_id
), exports AS {{ _labelled }}
SELECT customer_id, later.customer_segment, later.churn_risk,
       earlier.customer_segment AS previous_segment, earlier.churn_risk AS previous_risk,
       CASE WHEN earlier.export_date IS NULL THEN 'insert'
            WHEN later.customer_segment <> previous_segment OR later.churn_risk <> previous_risk THEN 'update'
            ELSE 'same' END AS change_type
FROM (FROM exports WHERE export_date = '2024-12-31') later
LEFT JOIN (FROM exports WHERE export_date = '2024-11-30') earlier USING (customer_id)

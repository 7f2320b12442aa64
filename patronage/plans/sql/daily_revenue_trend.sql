WITH days AS (
    SELECT unnest(generate_series(min(transaction_date), max(transaction_date), INTERVAL 1 DAY))::DATE AS report_date
    FROM shop_transactions
), daily AS (
    SELECT report_date, count(transaction_id) AS transaction_count, count(DISTINCT customer_id) AS buyers,
           coalesce(sum(amount), 0) AS takings
    FROM days
    LEFT JOIN {{ _purchases }} ON transaction_date = report_date
    GROUP BY report_date
)
SELECT report_date, transaction_count, buyers,
       takings::DOUBLE AS revenue,
       sum(takings) OVER (ORDER BY report_date ROWS 6 PRECEDING) / 7 AS avg_revenue_7d,
       (sum(takings) OVER (PARTITION BY year(report_date) ORDER BY report_date))::DOUBLE AS revenue_ytd
FROM daily

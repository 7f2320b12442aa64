WITH gaps AS (
    SELECT customer_id, day, day - lag(day) OVER (PARTITION BY customer_id ORDER BY day) AS gap
    FROM (SELECT DISTINCT customer_id, transaction_date AS day FROM shop_transactions)
    WHERE customer_id IS NOT NULL AND day <= '2024-12-31'
)
SELECT customer_id,
       count(*) AS purchase_days,
       arg_min(gap, day)::INT AS first_gap_days,
       max(gap)::INT AS max_gap_days,
       avg(gap) AS avg_gap_days,
       median(gap)::DOUBLE AS median_gap_days,
       (DATE '2024-12-31' - max(day))::INT AS recency_days,
       recency_days > max_gap_days AS is_overdue
FROM gaps
GROUP BY customer_id
HAVING count(*) >= 2

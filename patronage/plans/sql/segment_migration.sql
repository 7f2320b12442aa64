WITH snapshots AS {{ _snapshots }},
quarter AS (
    SELECT customer_id, sum(amount) AS spent
    FROM {{ _purchases }}
    WHERE transaction_date BETWEEN '2024-10-01' AND '2024-12-31'
    GROUP BY customer_id
), moves AS (
    SELECT coalesce(earlier.customer_segment, 'New') AS from_segment, later.customer_segment AS to_segment, spent
    FROM (FROM snapshots WHERE snapshot_date = '2024-12-31') later
    LEFT JOIN (FROM snapshots WHERE snapshot_date = '2024-09-30') earlier USING (customer_id)
    LEFT JOIN quarter USING (customer_id)
)
SELECT from_segment, to_segment, count(*) AS customer_count,
       count(*) / sum(count(*)) OVER (PARTITION BY from_segment) AS share,
       coalesce(sum(spent), 0)::DOUBLE AS quarter_revenue
FROM moves
GROUP BY from_segment, to_segment

WITH scored AS (
    SELECT customer_id,
           (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INT AS recency_score,
           (1 + 5 * (rank() OVER (ORDER BY total_transactions) - 1) // count(*) OVER ())::INT AS frequency_score,
           (1 + 5 * (rank() OVER (ORDER BY total_spent) - 1) // count(*) OVER ())::INT AS monetary_score
    FROM {{ customer_profile }}
    WHERE total_transactions > 0
)
SELECT scored.*, customer_segment
FROM scored
JOIN {{ _segment_of_scores }} USING (recency_score, frequency_score, monetary_score)

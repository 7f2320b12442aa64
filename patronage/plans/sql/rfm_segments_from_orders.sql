WITH measures AS (
    SELECT c_custkey AS customer_id,
           coalesce(DATE '2001-08-01' - max(o_orderdate)::DATE, 999)::INT AS recency_days,
           count(o_custkey) AS total_transactions,
           coalesce(sum(TRY_CAST(o_totalprice::VARCHAR AS DECIMAL(38, 2))), 0)::DOUBLE AS total_spent
    FROM customer
    LEFT JOIN orders ON o_custkey = c_custkey
    GROUP BY c_custkey
), scored AS (
    SELECT *,
           1 + len([cut FOR cut IN [60, 120, 240, 480] IF recency_days <= cut]) AS recency_score,
           1 + len([cut FOR cut IN [14, 11, 9, 7] IF total_transactions >= cut]) AS frequency_score,
           1 + len([cut FOR cut IN [3500000, 2700000, 2200000, 1700000] IF total_spent >= cut]) AS monetary_score
    FROM measures
)
SELECT customer_id, recency_days, total_transactions, total_spent, rfm_score, customer_segment
FROM scored
JOIN {{ _segment_of_scores }} USING (recency_score, frequency_score, monetary_score)

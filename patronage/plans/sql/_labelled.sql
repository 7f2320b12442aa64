-- Scores, segment and churn tier for the rows of the enclosing statement's `measures`.
SELECT *, CASE WHEN recency_days > 90 THEN 'High' WHEN recency_days > 60 THEN 'Medium' ELSE 'Low' END AS churn_risk
FROM (
    SELECT *,
           1 + len([cut FOR cut IN [30, 60, 90, 180] IF recency_days <= cut])::INT AS recency_score,
           1 + len([cut FOR cut IN [50, 30, 15, 5] IF total_transactions >= cut])::INT AS frequency_score,
           1 + len([cut FOR cut IN [5000, 2000, 1000, 500] IF total_spent >= cut])::INT AS monetary_score
    FROM measures
)
JOIN {{ _segment_of_scores }} USING (recency_score, frequency_score, monetary_score)
